WITH variants AS ({{name_variants}}),
trips AS (
    SELECT date, seconds AS tripduration,
           coalesce(origin.canonical_name, from_station_name) AS from_station_name,
           coalesce(destination.canonical_name, to_station_name) AS to_station_name
    FROM ({{archive_trips}})
    LEFT JOIN variants AS origin ON origin.station = from_station_name
    LEFT JOIN variants AS destination ON destination.station = to_station_name
)
SELECT * FROM ({{results}})
