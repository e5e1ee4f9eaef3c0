-- The four results of `trips` for each value of `date`.
WITH ranked AS (
    SELECT date, station, sum(departs)::BIGINT AS departures, count(*) AS visits,
           row_number() OVER (PARTITION BY date ORDER BY sum(departs) DESC, station) AS start_rank,
           row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, station) AS rank
    FROM ({{ends}})
    GROUP BY date, station
)
SELECT *
FROM (SELECT date, count(*) AS trip_count, {{average}} AS average_trip_duration_seconds FROM trips GROUP BY date)
JOIN (
    SELECT date,
           min(station) FILTER (start_rank = 1) AS top_start_station, max(departures) AS top_start_count,
           min(station) FILTER (rank = 1) AS station_1, min(visits) FILTER (rank = 1) AS visits_1,
           min(station) FILTER (rank = 2) AS station_2, min(visits) FILTER (rank = 2) AS visits_2,
           min(station) FILTER (rank = 3) AS station_3, min(visits) FILTER (rank = 3) AS visits_3
    FROM ranked
    GROUP BY date
) USING (date)
