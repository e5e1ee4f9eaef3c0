SELECT date, from_station_name AS station, count(*) AS trip_count
FROM ({{archive_trips}})
GROUP BY ALL
