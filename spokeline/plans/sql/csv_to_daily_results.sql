WITH trips AS (SELECT * FROM ({{judged_records}}) WHERE reject_reason IS NULL QUALIFY date < max(date) OVER ())
SELECT * FROM ({{results}})
