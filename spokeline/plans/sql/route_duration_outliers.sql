WITH timed AS (SELECT * FROM ({{archive_trips}}) WHERE seconds > 0),
medians AS (
    SELECT from_station_name, to_station_name, list_sort(list(seconds))[(count(*) + 1) // 2] AS median_seconds
    FROM timed
    GROUP BY from_station_name, to_station_name
    HAVING count(*) >= 10
)
SELECT file_name, line_no, from_station_name, to_station_name, seconds, median_seconds
FROM timed JOIN medians USING (from_station_name, to_station_name)
WHERE seconds > 3 * median_seconds
