WITH trips AS (SELECT * FROM ({{logged_trips}}) WHERE day_end <= seen_in_all AND coalesce(seen_before < day_end, true))
SELECT * FROM ({{results}})
