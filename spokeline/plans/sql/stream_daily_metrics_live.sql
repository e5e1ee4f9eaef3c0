WITH marked AS (
    SELECT *, coalesce(delivery = 2 AND day_end <= seen_in_earlier_deliveries, false) AS late FROM ({{logged_trips}})
),
trips AS (SELECT * FROM marked WHERE day_end <= seen_in_all AND NOT late)
SELECT * REPLACE (coalesce(late_trips, 0) AS late_trips)
FROM ({{results}})
FULL JOIN (SELECT date, count(*) AS late_trips FROM marked WHERE late GROUP BY date) USING (date)
