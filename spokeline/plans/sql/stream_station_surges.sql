SELECT date, from_station_name AS station, trip_count, usual_departures
FROM (
    SELECT date, from_station_name, count(*) AS trip_count
    FROM ({{logged_trips}})
    WHERE day_end <= seen_in_all
    GROUP BY ALL
)
JOIN (
    SELECT from_station_name, count(*) / count(DISTINCT date) AS usual_departures
    FROM ({{archive_trips}})
    GROUP BY from_station_name
) USING (from_station_name)
WHERE trip_count >= 2 * usual_departures
