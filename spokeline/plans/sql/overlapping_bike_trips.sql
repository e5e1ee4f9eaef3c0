SELECT file_name, line_no, bikeid, event_time,
       max(ended) OVER (PARTITION BY bikeid ORDER BY event_time, file_name, line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
FROM ({{archive_trips}})
WHERE regexp_matches(bikeid, {{filled}}) AND ended > event_time
QUALIFY event_time < busy_until
