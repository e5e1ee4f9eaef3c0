SELECT date, count(*) AS trip_count, count(*) FILTER (tripduration <> seconds) AS changed_trips,
       {{average}} AS average_trip_duration_seconds,
       floor(sum(seconds) / count(*) * 100 + 0.5) / 100 AS corrected_average_seconds
FROM ({{archive_trips}})
GROUP BY date
