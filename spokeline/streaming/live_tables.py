"""Streaming jobs that keep catalog tables up to date. Late trips are never dropped.

All writes are idempotent: totals are stored by batch name, and landed messages are deduplicated by
partition and offset. A restart or a retried batch therefore creates no duplicates. The streams keep no
state outside their tables, and the cost of a batch is proportional to its own size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeline.analytics.events import validate_messages, parse_trips
from spokeline.analytics.trips import (
    TRIP_COLUMNS,
    TRIP_COLUMNS_DDL,
    explode_trip_endpoints,
)
from spokeline.functions.cells import is_filled
from spokeline.jobs.recompute import get_quarantine_table
from spokeline.scratch import cached
from spokeline.sources.tables import Namespace, Table
from spokeline.sources.topics import INPUT_TOPIC, POSITION_COLUMNS, TopicSource
from spokeline.streaming.increments import IncrementalTable
from spokeline.streaming.runtime import Batch, StreamJob


class TripLandingTables:
    """Ingests a topic exactly once: valid trips are partitioned by date, and invalid messages are quarantined."""

    def __init__(
        self,
        namespace: Namespace,
        name: str = "landed_trips",
        quarantine_name: str = "rejected_messages",
    ):
        schema = f"partition_no BIGINT, log_offset BIGINT, event_id BIGINT, {TRIP_COLUMNS_DDL}"
        self.trips = Table(namespace, name, schema, partition_by="date")
        self.quarantine = get_quarantine_table(namespace, quarantine_name)

    def follow(
        self, source: TopicSource, job: StreamJob, input_topic: str = INPUT_TOPIC
    ) -> StreamingQuery:
        self.trips.create()
        self.quarantine.create()
        is_rejected = F.col("reject_reason").isNotNull()
        raw_columns = [
            F.when(is_rejected, F.col(name)).alias(name) for name in ("key", "value")
        ]
        validated_df = validate_messages(source.stream(input_topic))
        return job.start(
            validated_df.select(
                *POSITION_COLUMNS,
                "reject_reason",
                "event_id",
                *TRIP_COLUMNS,
                *raw_columns,
            ),
            self._land,
        )

    def scan(self) -> DataFrame:
        """Return the union of the trips and quarantine tables, with one row per message."""
        messages_df = self.trips.scan().unionByName(
            self.quarantine.scan(), allowMissingColumns=True
        )
        return messages_df.select(
            *POSITION_COLUMNS, "reject_reason", "event_id", *TRIP_COLUMNS
        )

    def _land(self, batch: Batch) -> None:
        with cached(batch.rows) as validated_df:
            self.trips.insert_missing(
                validated_df.filter("reject_reason IS NULL"), POSITION_COLUMNS
            )
            self.quarantine.insert_missing(
                validated_df.filter("reject_reason IS NOT NULL"), POSITION_COLUMNS
            )


class StationTotals:
    """Maintains departure and visit counts per station and date."""

    def __init__(
        self, namespace: Namespace, name: str = "station_totals", fan_in: int = 16
    ):
        schema = "date STRING, station STRING, departures BIGINT, visits BIGINT"
        self.increments = IncrementalTable(
            namespace, name, schema, self._add_up, fan_in
        )

    def follow(
        self, source: TopicSource, job: StreamJob, input_topic: str = INPUT_TOPIC
    ) -> StreamingQuery:
        self.increments.table.create()
        endpoints_df = explode_trip_endpoints(parse_trips(source.stream(input_topic)))
        counts_df = endpoints_df.selectExpr(
            "date", "station", "BIGINT(departs) AS departures", "1L AS visits"
        )
        return job.start(counts_df, self.increments.add)

    def scan(self) -> DataFrame:
        return self.increments.scan()

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("date", "station").agg(
            *[F.sum(name).alias(name) for name in ("departures", "visits")]
        )


class BikePositions:
    """Tracks the destination of each bike's latest trip. An out-of-order trip only increments the trip count."""

    def __init__(
        self, namespace: Namespace, name: str = "bike_positions", fan_in: int = 16
    ):
        latest_trip_ddl = "last_start TIMESTAMP, partition_no BIGINT, log_offset BIGINT, station STRING"
        schema = f"bikeid STRING, {latest_trip_ddl}, trip_count BIGINT"
        self.increments = IncrementalTable(
            namespace, name, schema, self._latest, fan_in
        )

    def follow(
        self, source: TopicSource, job: StreamJob, input_topic: str = INPUT_TOPIC
    ) -> StreamingQuery:
        self.increments.table.create()
        trips_df = parse_trips(
            source.stream(input_topic), extra_cells=["bikeid"]
        ).filter(is_filled(F.col("bikeid")))
        trip_exprs = (
            "event_time AS last_start",
            *POSITION_COLUMNS,
            "to_station_name AS station",
        )
        return job.start(
            trips_df.selectExpr("bikeid", *trip_exprs, "1L AS trip_count"),
            self.increments.add,
        )

    def scan(self) -> DataFrame:
        return self.increments.scan().drop(*POSITION_COLUMNS)

    @staticmethod
    def _latest(trips_df: DataFrame) -> DataFrame:
        latest_trip = F.max(F.struct("last_start", *POSITION_COLUMNS, "station")).alias(
            "latest"
        )
        bikes_df = trips_df.groupBy("bikeid").agg(
            latest_trip, F.sum("trip_count").alias("trip_count")
        )
        return bikes_df.select("bikeid", "latest.*", "trip_count")
