WITH trips AS (
    SELECT *, date_trunc('hour', event_time) - to_hours(back) AS window_start
    FROM ({{logged_trips}}), (VALUES (0), (1), (2)) AS steps (back)
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, station) AS rank,
       station, count(*) AS trip_count
FROM ({{ends}})
WHERE window_start + INTERVAL 3 HOUR <= seen_in_all
GROUP BY window_start, station
QUALIFY rank <= 3
