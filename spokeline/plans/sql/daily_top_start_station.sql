SELECT date, from_station_name AS station, count(*) AS trip_count
FROM ({{archive_trips}})
GROUP BY date, from_station_name
QUALIFY row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, from_station_name) = 1
