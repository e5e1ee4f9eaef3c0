-- Both ends of the rows of `trips`.
SELECT *, from_station_name AS station, 1 AS departs FROM trips
UNION ALL
SELECT *, to_station_name, 0 FROM trips
