WITH departures AS (
    SELECT from_station_name AS station, event_time, seen_in_all,
           event_time > lag(event_time) OVER (PARTITION BY from_station_name ORDER BY event_time) + INTERVAL 30 MINUTE
               AS after_pause
    FROM ({{logged_trips}})
)
SELECT station, min(event_time) AS first_departure, max(event_time) AS last_departure, count(*) AS trip_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY station ORDER BY event_time) AS spell FROM departures)
GROUP BY station, spell
HAVING max(event_time) + INTERVAL 30 MINUTE <= max(seen_in_all)
