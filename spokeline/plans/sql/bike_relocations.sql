SELECT left_at AS left_at_station_id, from_station_id AS found_at_station_id,
       count(*) AS relocations, count(DISTINCT bikeid) AS bikes
FROM (
    SELECT *, lag(to_station_id) OVER (PARTITION BY bikeid ORDER BY event_time, file_name, line_no) AS left_at
    FROM ({{archive_trips}})
    WHERE regexp_matches(bikeid, {{filled}})
)
WHERE regexp_matches(left_at, {{filled}}) AND regexp_matches(from_station_id, {{filled}}) AND left_at <> from_station_id
GROUP BY ALL
