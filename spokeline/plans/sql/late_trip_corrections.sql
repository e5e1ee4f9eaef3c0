WITH trips AS ({{logged_trips}})
SELECT date, late_trips, trip_count - late_trips AS on_time_trips, * EXCLUDE (date, late_trips)
FROM (SELECT date, count(*) AS late_trips FROM trips WHERE seen_before >= day_end GROUP BY date)
JOIN ({{results}}) USING (date)
