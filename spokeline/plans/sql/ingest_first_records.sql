SELECT topic, event_id, event_id::VARCHAR AS key, start_time, tripduration, from_station_name, to_station_name
FROM ({{csv_records}}), (VALUES ('Topic1'), ('Topic2')) AS topics (topic)
WHERE event_id <= 200
