WITH trips AS (
    SELECT *
    FROM ({{logged_trips}})
    WHERE day_end <= seen_in_all AND coalesce(day_end > seen_in_earlier_deliveries, true)
)
SELECT * FROM ({{result_entries}})
