SELECT date, count(*) AS trip_count
FROM ({{archive_trips}})
GROUP BY date
