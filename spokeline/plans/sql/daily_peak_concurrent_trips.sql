WITH trips AS (SELECT * FROM ({{archive_trips}}) WHERE ended > event_time),
moves AS (
    SELECT event_time AS moment, 1 AS step FROM trips
    UNION ALL SELECT ended, -1 FROM trips
    UNION ALL SELECT date_trunc('day', event_time)::TIMESTAMP, 0 FROM trips
)
SELECT strftime(moment, '%Y-%m-%d') AS date, under_way::BIGINT AS peak_trips, moment AS peak_at
FROM (SELECT moment, sum(step) OVER (ORDER BY moment) AS under_way FROM moves)
WHERE moment::DATE IN (SELECT event_time::DATE FROM trips)
QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY under_way DESC, moment) = 1
