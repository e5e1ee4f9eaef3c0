SELECT date, {{average}} AS average_trip_duration_seconds, count(*) AS trip_count
FROM ({{archive_trips}})
GROUP BY date
