"""Queries that run a streaming job over the stored log and return what it published or stored.

The log is either processed all at once, so no data is late, or replayed in deliveries split by arrival time.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.analytics import metrics, results, stations
from spokeline.analytics.results import RESULT_TOPICS
from spokeline.functions.key_hash import partition_for_key
from spokeline.plans.workspace import Workspace
from spokeline.streaming import activity, daily, mirror
from spokeline.streaming.live_tables import (
    BikePositions,
    TripLandingTables,
    StationTotals,
)
from spokeline.streaming.partitioned import DATE_PARTITIONS, PartitionedDailyMetrics
from spokeline.streaming.replay import replay_deliveries
from spokeline.streaming.supervisor import LiveDailyMetrics

# Arrival-time boundaries between consecutive deliveries.
DELIVERY_CUTOFFS = (
    datetime(2025, 11, 11, 12, tzinfo=timezone.utc),
    datetime(2025, 11, 21, 12, tzinfo=timezone.utc),
)


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average duration, trip count, top start station and busiest stations per closed daily window."""
    workspace = Workspace(spark, data_dir)
    broker = workspace.new_broker()
    daily.daily_metrics(
        workspace.log, broker, workspace.new_job("daily-metrics")
    ).awaitTermination()
    return results.decode_result_entries(broker.read(*RESULT_TOPICS))


def stream_daily_metrics_restart(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Publish daily metrics, restarting after each delivery. Open windows are recovered and late trips are dropped."""
    workspace = Workspace(spark, data_dir)
    broker = workspace.new_broker()
    job = workspace.new_job("daily-metrics")
    for _ in replay_deliveries(workspace.log, broker, cuts):
        daily.daily_metrics(broker, broker, job).awaitTermination()
    return results.decode_result_entries(broker.read(*RESULT_TOPICS))


def stream_daily_metrics_per_partition(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = DELIVERY_CUTOFFS,
    partitions: int = DATE_PARTITIONS,
) -> DataFrame:
    """Publish daily metrics for a log with clock skew. A far-future trip closes only its own partition's windows."""
    workspace = Workspace(spark, data_dir)
    broker = workspace.new_broker()
    job = workspace.new_job("daily-metrics")
    stream = PartitionedDailyMetrics(workspace.new_namespace(), partitions)
    for _ in replay_deliveries(workspace.clock_log, broker, cuts):
        stream.follow(broker, broker, job).awaitTermination()
    published = results.decode_result_entries(broker.read(*RESULT_TOPICS))
    partition_col = partition_for_key(F.col("date"), partitions).alias("date_partition")
    return published.select(
        "topic", "date", partition_col, *published.drop("topic", "date").columns
    )


def stream_daily_metrics_live(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = DELIVERY_CUTOFFS[1:]
) -> DataFrame:
    """Run the supervised daily metrics stream as messages arrive, and return one row per day with `late_trips`.

    If all of a day's trips arrived late, only that count is populated.
    """
    workspace = Workspace(spark, data_dir)
    broker = workspace.new_broker()
    deliveries = replay_deliveries(workspace.log, broker, cuts)
    next(deliveries)
    with LiveDailyMetrics(
        broker, broker, workspace.new_job("daily-metrics")
    ) as supervisor:
        supervisor.catch_up()
        for _ in deliveries:
            supervisor.catch_up()
    late_counts = (
        daily.LATE_TRIPS.read(broker)
        .groupBy("date")
        .agg(F.sum("late_trips").alias("late_trips"))
    )
    published = metrics.flatten(
        results.assemble_daily_results(broker.read(*RESULT_TOPICS))
    )
    return published.join(late_counts, "date", "full").fillna({"late_trips": 0})


def stream_daily_count_with_grace(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Publish daily counts and averages after a 48-hour grace period, to include moderately late trips."""
    workspace = Workspace(spark, data_dir)
    broker = workspace.new_broker()
    job = workspace.new_job("day-totals")
    for _ in replay_deliveries(workspace.log, broker, cuts):
        daily.publish_daily_totals(
            broker, broker, job, grace="48 hours"
        ).awaitTermination()
    return daily.DAILY_TOTALS.read(broker)


def stream_both_topics_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily counts and averages, deduplicating events across both topics."""
    workspace = Workspace(spark, data_dir)
    broker = workspace.new_broker()
    daily.publish_distinct_daily_totals(
        workspace.log, broker, workspace.new_job("distinct-day-totals")
    ).awaitTermination()
    return daily.DISTINCT_DAILY_TOTALS.read(broker)


def stream_station_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a station's departures in a closed daily window reach twice its daily mean in the archive."""
    workspace = Workspace(spark, data_dir)
    broker = workspace.new_broker()
    baseline = stations.compute_mean_daily_departures(workspace.archive_trips)
    daily.publish_station_surges(
        workspace.log, broker, workspace.new_job("station-surges"), baseline
    ).awaitTermination()
    return daily.SURGES.read(broker)


def stream_sliding_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three busiest stations over a three-hour window that slides every hour."""
    workspace = Workspace(spark, data_dir)
    broker = workspace.new_broker()
    activity.publish_sliding_top_stations(
        workspace.log, broker, workspace.new_job("sliding-top-stations")
    ).awaitTermination()
    return activity.SLIDING_TOP_STATIONS.read(broker)


def stream_station_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each station's sessions of continuous activity as they close."""
    workspace = Workspace(spark, data_dir)
    broker = workspace.new_broker()
    activity.publish_station_sessions(
        workspace.log, broker, workspace.new_job("busy-spells")
    ).awaitTermination()
    return activity.STATION_SESSIONS.read(broker)


def stream_mirror_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on messages that are not mirrored to the second topic within a minute."""
    workspace = Workspace(spark, data_dir)
    broker = workspace.new_broker()
    mirror.start_mirror_check(
        workspace.log, broker, workspace.new_job("mirror-check")
    ).awaitTermination()
    return mirror.MIRROR_ALERTS.read(broker)


def stream_trips_to_table(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Stream the input topic into the trips and quarantine tables, restarting after each delivery."""
    return _run_live_table(Workspace(spark, data_dir), TripLandingTables, cuts)


def stream_running_station_totals(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Maintain a table of daily departures and visits per station, including the day in progress and late trips."""
    return _run_live_table(Workspace(spark, data_dir), StationTotals, cuts)


def stream_bike_positions(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Maintain a table of each bike's last known location from trips that arrive out of order."""
    return _run_live_table(Workspace(spark, data_dir), BikePositions, cuts)


def _run_live_table(
    data: Workspace,
    kind: type[TripLandingTables | StationTotals | BikePositions],
    cuts: Sequence[datetime],
) -> DataFrame:
    broker = data.new_broker()
    job = data.new_job("live-table")
    table = kind(data.new_namespace())
    for _ in replay_deliveries(data.log, broker, cuts):
        table.follow(broker, job).awaitTermination()
    return table.scan()
