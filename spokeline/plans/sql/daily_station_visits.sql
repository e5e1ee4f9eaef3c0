WITH trips AS ({{archive_trips}})
SELECT date, station, count(*) AS trip_count
FROM ({{ends}})
GROUP BY ALL
