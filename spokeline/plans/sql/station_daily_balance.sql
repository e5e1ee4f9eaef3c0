WITH trips AS ({{archive_trips}}),
moves AS (
    SELECT from_station_name AS station, event_time AS moment, -1 AS step FROM trips
    UNION ALL
    SELECT to_station_name, ended, 1 FROM trips WHERE ended >= event_time
)
SELECT station, strftime(moment, '%Y-%m-%d') AS date,
       count(*) FILTER (step < 0) AS departures, count(*) FILTER (step > 0) AS arrivals, sum(step)::BIGINT AS net_flow,
       least(min(balance), 0)::BIGINT AS lowest_balance, greatest(max(balance), 0)::BIGINT AS highest_balance
FROM (SELECT *, sum(step) OVER (PARTITION BY station, moment::DATE ORDER BY moment) AS balance FROM moves)
GROUP BY 1, 2
