SELECT topic, number + 1 AS first_missing, next_number - 1 AS last_missing, next_number - number - 1 AS missing_events
FROM (
    SELECT topic, key::BIGINT AS number, lead(key::BIGINT) OVER (PARTITION BY topic ORDER BY key::BIGINT) AS next_number
    FROM trip_messages
    WHERE regexp_full_match(key, '[0-9]{1,18}')
)
WHERE next_number - number > 1
