SELECT event_id, event_id::VARCHAR AS key,
       raw.trip_id, raw.start_time, raw.tripduration, raw.from_station_name, raw.to_station_name
FROM (
    SELECT file_name, line_no, row_number() OVER (ORDER BY event_time, file_name, line_no) AS event_id
    FROM ({{archive_trips}})
)
JOIN trip_rows AS raw USING (file_name, line_no)
