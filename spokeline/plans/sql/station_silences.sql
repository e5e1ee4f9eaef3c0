WITH trips AS ({{archive_trips}}),
active AS (SELECT DISTINCT station, event_time::DATE AS day FROM ({{ends}}))
SELECT station, strftime(day + 1, '%Y-%m-%d') AS first_date, strftime(next_day - 1, '%Y-%m-%d') AS last_date,
       next_day - day - 1 AS silent_days
FROM (SELECT *, lead(day) OVER (PARTITION BY station ORDER BY day) AS next_day FROM active)
WHERE next_day - day > 3
