WITH trips AS ({{logged_trips}})
SELECT * FROM ({{result_entries}})
