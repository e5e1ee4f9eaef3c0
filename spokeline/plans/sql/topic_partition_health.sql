SELECT topic, partition_no, strftime(appended_at, '%Y-%m-%d') AS arrival_date, count(*) AS messages,
       coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes,
       count(reject_reason) AS rejected_messages,
       count(*) FILTER (reject_reason IS NULL AND event_time::DATE < appended_at::DATE) AS trips_of_earlier_days,
       max(epoch_us(appended_at) // 1000 - epoch_ms(event_time)) FILTER (reject_reason IS NULL) AS longest_lag_ms
FROM ({{judged_messages}})
GROUP BY 1, 2, 3
