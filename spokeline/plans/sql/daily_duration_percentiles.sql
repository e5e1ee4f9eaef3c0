SELECT date, n AS trip_count, sorted[(50 * n + 99) // 100] AS p50_seconds, sorted[(90 * n + 99) // 100] AS p90_seconds,
       sorted[(99 * n + 99) // 100] AS p99_seconds, sorted[n] AS max_seconds
FROM (
    SELECT date, count(*) AS n, list_sort(list(seconds)) AS sorted
    FROM ({{archive_trips}})
    WHERE seconds > 0
    GROUP BY date
)
