WITH trips AS ({{archive_trips}}),
spellings AS (
    SELECT station, count(*) AS visits,
           lower(trim(regexp_replace(nfc_normalize(station), '[\x09-\x0D\x1C-\x1F\p{Z}]+', ' ', 'g'), ' ')) AS normal_name
    FROM ({{ends}})
    GROUP BY station
)
SELECT station, normal_name,
       first_value(station) OVER (PARTITION BY normal_name ORDER BY visits DESC, station) AS canonical_name,
       visits, (sum(visits) OVER (PARTITION BY normal_name))::BIGINT AS group_visits
FROM spellings
QUALIFY count(*) OVER (PARTITION BY normal_name) > 1
