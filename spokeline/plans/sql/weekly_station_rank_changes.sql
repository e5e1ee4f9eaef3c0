WITH trips AS ({{archive_trips}}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY monday ORDER BY visits DESC, station) AS rank
    FROM (SELECT date_trunc('week', event_time)::DATE AS monday, station, count(*) AS visits FROM ({{ends}}) GROUP BY ALL)
)
SELECT strftime(this.monday, '%Y-%m-%d') AS week_start, this.station, this.visits, this.rank,
       earlier.rank AS previous_rank, earlier.rank - this.rank AS places_gained
FROM ranked AS this
LEFT JOIN ranked AS earlier ON earlier.station = this.station AND earlier.monday = this.monday - 7
