SELECT trip_id, source, file_name, line_no, date, event_time, tripduration, from_station_name, to_station_name
FROM (
    SELECT *, 'archive' AS source FROM ({{archive_trips}})
    UNION ALL BY NAME
    SELECT *, 'new' AS source FROM ({{judged_records}}) WHERE reject_reason IS NULL
)
WHERE regexp_matches(trip_id, {{filled}})
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source DESC, file_name DESC, line_no DESC) = 1
