WITH trips AS ({{archive_trips}}),
days AS (SELECT from_station_name AS station, date, count(*) AS trip_count FROM trips GROUP BY ALL)
SELECT station, days.date, trip_count, count(*) AS week_trip_count, {{average}} AS week_average_seconds
FROM days JOIN trips ON from_station_name = station AND days.date::DATE - event_time::DATE BETWEEN 0 AND 6
GROUP BY station, days.date, trip_count
