WITH messages AS (SELECT * FROM ({{judged_messages}}) WHERE topic = 'Topic1')
SELECT partition_no, log_offset, reject_reason,
       event_id, date, event_time, tripduration, from_station_name, to_station_name
FROM messages
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT partition_no, log_offset, reject_reason FROM messages WHERE reject_reason IS NOT NULL
