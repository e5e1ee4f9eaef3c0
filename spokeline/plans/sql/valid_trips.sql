SELECT file_name, line_no, date, event_time, tripduration, from_station_name, to_station_name
FROM ({{archive_trips}})
