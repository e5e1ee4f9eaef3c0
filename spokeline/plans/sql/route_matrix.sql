WITH routes AS (
    SELECT from_station_name, to_station_name, count(*) AS trip_count, {{average}} AS average_trip_duration_seconds
    FROM ({{archive_trips}})
    GROUP BY from_station_name, to_station_name
)
SELECT there.*, there.trip_count / sum(there.trip_count) OVER (PARTITION BY there.from_station_name) AS origin_share,
       coalesce(back.trip_count, 0) AS reverse_trip_count
FROM routes AS there
LEFT JOIN routes AS back
       ON back.from_station_name = there.to_station_name AND back.to_station_name = there.from_station_name
