SELECT station, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       count(*) FILTER (rank = 1) AS days_first
FROM (
    SELECT *, date::DATE - (row_number() OVER (PARTITION BY station ORDER BY date))::INT AS run
    FROM ({{daily_leaders}})
)
GROUP BY station, run
