WITH trips AS ({{archive_trips}})
SELECT * FROM ({{results}})
