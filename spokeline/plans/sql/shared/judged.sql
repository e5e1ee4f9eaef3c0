-- The rows of `cells` with their reject reason and typed trip columns.
SELECT * EXCLUDE (tripduration),
       CASE WHEN NOT coalesce(regexp_matches(start_time, {{filled}})
                          AND regexp_matches(from_station_name, {{filled}})
                          AND regexp_matches(to_station_name, {{filled}}), false) THEN 'blank_field'
            WHEN event_time IS NULL THEN 'bad_start_time' END AS reject_reason,
       left(start_time, 10) AS date,
       coalesce(isfinite(as_written), false) AS has_duration,
       CASE WHEN isfinite(as_written) THEN as_written ELSE 0 END AS tripduration,
       CASE WHEN isfinite(without_commas) THEN without_commas ELSE 0 END AS seconds
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(start_time, {{local_time}})
                THEN try_cast(rtrim(upper(left(start_time, 23)), '.') AS TIMESTAMP) END AS event_time,
           try_cast(regexp_extract(tripduration, {{decimal}}, 1) AS DOUBLE) AS as_written,
           try_cast(regexp_extract(replace(tripduration, ',', ''), {{decimal}}, 1) AS DOUBLE) AS without_commas
    FROM cells
)
