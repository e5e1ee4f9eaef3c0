'^[\x09-\x0D ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\x09-\x0D ]*$'
