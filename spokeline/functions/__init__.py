"""Column expressions for trip fields, calendar periods, CSV lines and JSON strings."""
