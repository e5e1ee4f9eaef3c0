'\d{4}-\d\d-\d\d[ Tt]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{0,9})?)?'
