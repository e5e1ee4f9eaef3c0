SELECT partition_no, log_offset, event_id, date, event_time, tripduration, from_station_name, to_station_name,
       count(*) OVER same_event AS copies
FROM ({{logged_trips}})
WINDOW same_event AS (PARTITION BY event_id, event_time, tripduration, from_station_name, to_station_name)
QUALIFY row_number() OVER (same_event ORDER BY appended_at, partition_no, log_offset) = 1
