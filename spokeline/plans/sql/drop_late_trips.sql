SELECT partition_no, log_offset, date, event_time, tripduration, from_station_name, to_station_name
FROM ({{logged_trips}})
WHERE seen_before IS NULL OR seen_before < day_end
