SELECT date, count(*) AS trip_count, {{average}} AS average_trip_duration_seconds
FROM (
    SELECT DISTINCT date, event_id, event_time, tripduration, from_station_name, to_station_name
    FROM ({{judged_messages}})
    WHERE topic IN ('Topic1', 'Topic2') AND reject_reason IS NULL
)
GROUP BY date
QUALIFY date < max(date) OVER ()
