SELECT key, len(first) AS topic1_count, len(second) AS topic2_count,
       CASE WHEN len(first) = 0 THEN 'missing_in_topic1'
            WHEN len(second) = 0 THEN 'missing_in_topic2'
            WHEN list_sort(list_distinct(first)) <> list_sort(list_distinct(second)) THEN 'different_values'
            ELSE 'different_repeats' END AS status
FROM (
    SELECT coalesce(key, '') AS key,
           coalesce(list_sort(list(coalesce('text ' || value, 'null')) FILTER (topic = 'Topic1')), []) AS first,
           coalesce(list_sort(list(coalesce('text ' || value, 'null')) FILTER (topic = 'Topic2')), []) AS second
    FROM trip_messages
    GROUP BY 1
)
WHERE first <> second
