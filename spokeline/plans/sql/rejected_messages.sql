SELECT partition_no, log_offset, key, value, reject_reason
FROM ({{judged_messages}})
WHERE topic = 'Topic1' AND reject_reason IS NOT NULL
