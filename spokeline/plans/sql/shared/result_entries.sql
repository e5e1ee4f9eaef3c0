-- The decoded result messages of `trips`.
WITH results AS ({{results}})
SELECT 'trip-avg-duration-by-day' AS topic, date, 1::BIGINT AS rank, NULL::VARCHAR AS station,
       trip_count, average_trip_duration_seconds
FROM results
UNION ALL SELECT 'trip-count-by-day', date, 1, NULL, trip_count, NULL FROM results
UNION ALL SELECT 'trip-top-start-station-by-day', date, 1, top_start_station, top_start_count, NULL FROM results
UNION ALL SELECT 'trip-top3-stations-by-day', date, 1, station_1, visits_1, NULL FROM results
UNION ALL SELECT 'trip-top3-stations-by-day', date, 2, station_2, visits_2, NULL FROM results WHERE visits_2 > 0
UNION ALL SELECT 'trip-top3-stations-by-day', date, 3, station_3, visits_3, NULL FROM results WHERE visits_3 > 0
