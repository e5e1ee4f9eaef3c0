SELECT coalesce(kind, 'all') AS rider, coalesce(day_of_week, -1)::INT AS weekday, coalesce(hour_of_day, -1)::INT AS hour,
       count(*) AS trip_count, {{average}} AS average_trip_duration_seconds
FROM (
    SELECT CASE WHEN usertype IN ('member', 'visitor') THEN usertype ELSE 'other' END AS kind,
           isodow(event_time) AS day_of_week, hour(event_time) AS hour_of_day, tripduration
    FROM ({{archive_trips}})
)
GROUP BY CUBE (kind, day_of_week, hour_of_day)
HAVING count(*) > 0
