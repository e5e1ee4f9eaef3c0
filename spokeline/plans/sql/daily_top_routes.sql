SELECT date, row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, from_station_name, to_station_name) AS rank,
       from_station_name, to_station_name, count(*) AS trip_count
FROM ({{archive_trips}})
GROUP BY date, from_station_name, to_station_name
QUALIFY rank <= 3
