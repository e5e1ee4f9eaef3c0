SELECT date, count(*) AS trip_count, {{average}} AS average_trip_duration_seconds
FROM ({{logged_trips}})
WHERE day_end + INTERVAL 48 HOUR <= seen_in_all
  AND coalesce(day_end + INTERVAL 48 HOUR > seen_in_earlier_deliveries, true)
GROUP BY date
