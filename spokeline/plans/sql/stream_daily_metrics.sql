WITH trips AS (SELECT * FROM ({{logged_trips}}) WHERE day_end <= seen_in_all)
SELECT * FROM ({{result_entries}})
