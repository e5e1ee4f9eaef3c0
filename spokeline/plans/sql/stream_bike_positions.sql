SELECT bikeid, event_time AS last_start, to_station_name AS station, count(*) OVER (PARTITION BY bikeid) AS trip_count
FROM ({{logged_trips}})
WHERE regexp_matches(bikeid, {{filled}})
QUALIFY row_number() OVER (PARTITION BY bikeid ORDER BY event_time DESC, partition_no DESC, log_offset DESC) = 1
