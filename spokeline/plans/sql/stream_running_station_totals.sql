WITH trips AS ({{logged_trips}})
SELECT date, station, sum(departs)::BIGINT AS departures, count(*) AS visits
FROM ({{ends}})
GROUP BY date, station
