SELECT partition_no, log_offset, event_id, date, event_time, tripduration, from_station_name, to_station_name
FROM ({{logged_trips}})
