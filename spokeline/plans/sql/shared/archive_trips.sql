WITH cells AS (SELECT * FROM trip_rows)
SELECT *,
       CASE WHEN regexp_full_match(end_time, {{local_time}})
            THEN try_cast(rtrim(upper(left(end_time, 23)), '.') AS TIMESTAMP) END AS ended
FROM ({{judged}})
WHERE reject_reason IS NULL
