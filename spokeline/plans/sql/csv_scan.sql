SELECT * EXCLUDE (surplus, payload_fields, event_id) FROM ({{csv_records}})
