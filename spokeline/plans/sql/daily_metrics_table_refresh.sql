WITH trips AS (
    SELECT *, false AS is_new FROM ({{archive_trips}})
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM ({{judged_records}}) WHERE reject_reason IS NULL
)
SELECT * FROM (SELECT date, bool_or(is_new) AS refreshed FROM trips GROUP BY date) JOIN ({{results}}) USING (date)
