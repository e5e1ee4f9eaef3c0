WITH trips AS (
    SELECT tripduration, from_station_name, to_station_name,
           unnest(['week ' || strftime(date_trunc('week', event_time), '%Y-%m-%d'),
                   'month ' || strftime(event_time, '%Y-%m'),
                   'all all']) AS date
    FROM ({{archive_trips}})
)
SELECT split_part(date, ' ', 1) AS grain, split_part(date, ' ', 2) AS period, * EXCLUDE (date)
FROM ({{results}})
