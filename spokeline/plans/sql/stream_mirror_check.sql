WITH originals AS (SELECT * FROM trip_messages WHERE topic = 'Topic1' AND key IS NOT NULL AND value IS NOT NULL),
copies AS (SELECT * FROM trip_messages WHERE topic = 'Topic2' AND key IS NOT NULL AND value IS NOT NULL)
SELECT partition_no, log_offset, key, appended_at
FROM originals AS original
WHERE appended_at + INTERVAL 60 SECOND < (SELECT max(appended_at) FROM originals)
  AND appended_at + INTERVAL 60 SECOND < (SELECT max(appended_at) FROM copies)
  AND NOT EXISTS (
      SELECT 1
      FROM copies
      WHERE copies.key = original.key AND copies.value = original.value
        AND abs(epoch_us(copies.appended_at) - epoch_us(original.appended_at)) <= 60000000
  )
