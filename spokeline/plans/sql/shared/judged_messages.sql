WITH scalars AS (
    SELECT *,
           [CASE WHEN json_type(payload -> name) NOT IN ('OBJECT', 'ARRAY') THEN payload ->> name END
            FOR name IN ['start_time', 'tripduration', 'from_station_name', 'to_station_name', 'bikeid']] AS texts
    FROM ({{payloads}})
),
cells AS (
    SELECT topic, partition_no, log_offset, appended_at, key, value, payload IS NOT NULL AS has_payload,
           (appended_at >= TIMESTAMP '2025-11-11 12:00')::INT + (appended_at >= TIMESTAMP '2025-11-21 12:00')::INT
               AS delivery,
           CASE WHEN json_type(envelope, '$.event_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(envelope ->> '$.event_id' AS BIGINT) END AS event_id,
           texts[1] AS start_time, texts[2] AS tripduration,
           texts[3] AS from_station_name, texts[4] AS to_station_name, texts[5] AS bikeid
    FROM scalars
)
SELECT * REPLACE (CASE WHEN has_payload THEN reject_reason ELSE 'bad_message' END AS reject_reason)
FROM ({{judged}})
