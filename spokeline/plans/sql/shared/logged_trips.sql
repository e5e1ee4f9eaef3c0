-- The valid trips of the input topic, each with the greatest start among the trips that arrived before it.
SELECT *,
       max(event_time) OVER (ORDER BY appended_at, partition_no, log_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before,
       max(event_time) OVER (ORDER BY delivery
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_in_earlier_deliveries,
       max(event_time) OVER () AS seen_in_all,
       date::TIMESTAMP + INTERVAL 1 DAY AS day_end
FROM ({{judged_messages}})
WHERE topic = 'Topic1' AND reject_reason IS NULL
