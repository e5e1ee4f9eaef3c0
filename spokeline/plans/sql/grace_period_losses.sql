SELECT grace::BIGINT AS grace_seconds, date, count(*) AS trip_count,
       count(*) FILTER (day_end + to_seconds(grace) <= seen_before) AS dropped_trips
FROM ({{logged_trips}}), (VALUES (0), (60), (3600), (21600), (86400), (604800)) AS graces (grace)
GROUP BY grace, date
