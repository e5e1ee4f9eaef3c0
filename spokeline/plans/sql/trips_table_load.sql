WITH records AS ({{judged_records}})
SELECT file_name, line_no, reject_reason, date, event_time, tripduration, from_station_name, to_station_name
FROM records
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT file_name, line_no, reject_reason FROM records WHERE reject_reason IS NOT NULL
