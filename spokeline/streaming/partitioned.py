"""Daily metrics with lateness evaluated per message, independently in each partition of the date key.

A trip dated far in the future only closes days in its own partition. Spark's global watermark cannot
express this, so each micro-batch applies the exact batch lateness rule and writes its totals to a
partition of a regular table. The open days are derived from that table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeline.analytics import lateness, metrics, results
from spokeline.analytics.events import parse_trips
from spokeline.analytics.results import RESULT_TOPICS, ResultTopics
from spokeline.analytics.trips import ROUTE_COLUMNS
from spokeline.functions.key_hash import partition_for_key
from spokeline.scratch import cached, checkpoint, broadcast_if_small
from spokeline.sources.tables import Namespace, Table
from spokeline.sources.topics import INPUT_TOPIC, Broker, TopicSource
from spokeline.streaming.runtime import Batch, StreamJob

DATE_PARTITIONS = 2

_DAY_KEYS = ("date_partition", "date")


class PartitionedDailyMetrics:
    """Publishes each day's metrics once, in the batch where a later-dated trip reaches the same partition.

    A trip is dropped if a later-dated trip reached its partition first, even within the same batch, so
    results do not depend on batch boundaries. The `totals` table is tied to one job and one value of
    `partitions`. It stores one row per batch, day and station, and retains it after the day closes.
    """

    def __init__(
        self,
        namespace: Namespace,
        partitions: int = DATE_PARTITIONS,
        name: str = "open_days",
    ):
        if partitions < 1:
            raise ValueError("There must be at least one partition")
        schema = (
            f"date_partition BIGINT, date STRING, {metrics.TOTALS_DDL}, batch STRING"
        )
        self.totals = Table(namespace, name, schema, partition_by="batch")
        self._partitions = partitions

    def follow(
        self,
        source: TopicSource,
        sink: Broker,
        job: StreamJob,
        input_topic: str = INPUT_TOPIC,
        topics: ResultTopics = RESULT_TOPICS,
        thousands_separator: str = "",
    ) -> StreamingQuery:
        def write_batch(batch: Batch) -> None:
            written_batch_ids = [
                batch.number_of(name) for name in self.totals.partitions()
            ]
            previous_totals_df = self.totals.scan(batch.rows.sparkSession).filter(
                F.col("batch") < batch.name
            )
            open_totals_df = checkpoint(_aggregate_latest_dates(previous_totals_df))
            batch_totals_df = self._kept_totals(batch.rows, open_totals_df)
            # Results are published before the table write, so a batch already in the table can skip publishing.
            if batch.number not in written_batch_ids:
                closed_totals_df = _with_latest_date(
                    open_totals_df.unionByName(batch_totals_df)
                ).filter("date < newest")
                sink.publish(
                    results.to_messages(
                        metrics.summarize(
                            metrics.roll_up_totals(closed_totals_df, "date")
                        ),
                        topics,
                    ),
                    batch.name,
                )
            self.totals.replace_partitions(
                batch_totals_df.withColumn("batch", F.lit(batch.name))
            )

        self.totals.create()
        trips_df = parse_trips(
            source.stream(input_topic), thousands_separator=thousands_separator
        )
        return job.start(
            trips_df.select(
                "date", "tripduration", *ROUTE_COLUMNS, *lateness.ARRIVAL_ORDER_COLUMNS
            ),
            write_batch,
        )

    def _kept_totals(self, trips_df: DataFrame, open_totals_df: DataFrame) -> DataFrame:
        """Compute station totals, excluding trips whose day was closed by an earlier batch or message."""
        with cached(trips_df):
            open_dates_df = broadcast_if_small(
                trips_df.select("date")
                .distinct()
                .withColumn(
                    "date_partition", partition_for_key(F.col("date"), self._partitions)
                )
                .join(_get_latest_dates(open_totals_df), "date_partition", "left")
                .filter("newest IS NULL OR date >= newest")
                .drop("newest")
            )
            on_time_df = lateness.drop_late_trips(
                trips_df.join(open_dates_df, "date"), per=["date_partition"]
            )
        return checkpoint(metrics.compute_station_totals(on_time_df, *_DAY_KEYS))


def _get_latest_dates(totals_df: DataFrame) -> DataFrame:
    """Return one row per partition with its latest date."""
    return F.broadcast(
        totals_df.groupBy("date_partition").agg(F.max("date").alias("newest"))
    )


def _with_latest_date(totals_df: DataFrame) -> DataFrame:
    return totals_df.join(_get_latest_dates(totals_df), "date_partition")


def _aggregate_latest_dates(totals_df: DataFrame) -> DataFrame:
    return metrics.roll_up_totals(
        _with_latest_date(totals_df).filter("date = newest"), *_DAY_KEYS
    )
