WITH trips AS ({{archive_trips}})
SELECT date, row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, station) AS rank,
       station, count(*) AS trip_count
FROM ({{ends}})
GROUP BY date, station
QUALIFY rank <= 3
