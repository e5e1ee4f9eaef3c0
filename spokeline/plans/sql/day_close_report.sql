WITH trips AS ({{logged_trips}}),
days AS (
    SELECT date, day_end, min(appended_at) AS first_arrival, max(appended_at) AS last_arrival FROM trips GROUP BY ALL
)
SELECT days.date, first_arrival, last_arrival, later.appended_at AS closed_at,
       later.partition_no AS closing_partition_no, later.log_offset AS closing_log_offset,
       floor((epoch_us(later.appended_at) - epoch_us(days.day_end)) / 1000)::BIGINT AS close_delay_ms
FROM days LEFT JOIN trips AS later ON later.date > days.date
QUALIFY row_number() OVER (PARTITION BY days.date ORDER BY later.appended_at, later.partition_no, later.log_offset) = 1
