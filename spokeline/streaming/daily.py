"""Streaming jobs that publish each UTC day's results once, when its window closes.

A day closes once a trip starting at least `grace` after its end has been read. Late trips for a closed
day are dropped, and the latest day stays open. The watermark only advances at the end of a micro-batch,
so results do not depend on row order within a batch or on the time between batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeline.analytics import metrics, results
from spokeline.analytics.events import parse_trips
from spokeline.analytics.lateness import EVENT_DEDUP_KEY
from spokeline.analytics.results import RESULT_TOPICS, ResultTopics
from spokeline.analytics.trips import explode_trip_endpoints
from spokeline.scratch import cached, broadcast_if_small
from spokeline.sources.topics import EVENT_TOPICS, INPUT_TOPIC, Broker, TopicSource
from spokeline.streaming.runtime import (
    NO_GRACE,
    Batch,
    ResultTopic,
    StreamJob,
    window_to_date,
    day_window,
    with_watermarked_clock,
)

_DAILY_TOTALS_SCHEMA = (
    "date STRING, trip_count BIGINT, average_trip_duration_seconds DOUBLE"
)

DAILY_TOTALS = ResultTopic("trip-totals-by-day", "date", _DAILY_TOTALS_SCHEMA)
DISTINCT_DAILY_TOTALS = ResultTopic(
    "trip-distinct-totals-by-day", "date", _DAILY_TOTALS_SCHEMA
)
LATE_TRIPS = ResultTopic(
    "trip-late-by-day", "date", "date STRING, batch BIGINT, late_trips BIGINT"
)
SURGES = ResultTopic(
    "station-surges",
    "station",
    "date STRING, station STRING, trip_count BIGINT, usual_departures DOUBLE",
)

# Totals for closed days, plus one row with a null station for every trip in the batch. The CTE makes both branches
# share one streaming source. A DataFrame union would create two, whose micro-batch boundaries could differ.
_CLOSED_AND_ARRIVED_SQL = f"""
    WITH ends AS (SELECT * FROM {{ends}})
    SELECT window, station, {", ".join(metrics.STATION_TOTALS_EXPRS)} FROM ends GROUP BY window(clock, '1 day'), station
    UNION ALL
    SELECT struct(clock AS start, clock AS end), NULL, 1, NULL, NULL FROM ends WHERE departs
"""


def daily_metrics(
    source: TopicSource,
    sink: Broker,
    job: StreamJob,
    input_topic: str = INPUT_TOPIC,
    topics: ResultTopics = RESULT_TOPICS,
    grace: str = NO_GRACE,
    thousands_separator: str = "",
    late_feed: ResultTopic | None = None,
) -> StreamingQuery:
    """Publish each closed day's four metrics to their respective topics, skipping messages without a valid trip.

    State is limited to one row per open day and station. When a day closes, all its rows are emitted in
    the same micro-batch, where the batch logic ranks them.

    If set, `late_feed` receives each batch's exact count of dropped late trips by date, in the same write as
    the results. Spark does not expose the rows that it drops, so this reads each batch a second time.
    """
    trips_df = with_watermarked_clock(
        parse_trips(
            source.stream(input_topic), thousands_separator=thousands_separator
        ),
        grace,
    )

    def build_result_messages(totals_df: DataFrame) -> DataFrame:
        return results.to_messages(metrics.summarize(totals_df), topics)

    def publish_with_late_counts(batch: Batch) -> None:
        is_late = F.col("station").isNull() & (
            F.to_date("date") < job.first_open_date(batch)
        )
        with cached(
            metrics.roll_up_totals(
                batch.rows.filter(F.col("station").isNotNull() | is_late), "date"
            )
        ) as totals_df:
            if totals_df.count():
                late_counts_df = totals_df.filter(is_late).selectExpr(
                    "date", f"{batch.number}L AS batch", "departures AS late_trips"
                )
                messages_df = build_result_messages(
                    totals_df.filter("station IS NOT NULL")
                ).union(late_feed.to_messages(late_counts_df))
                sink.publish(messages_df, batch.name)

    if late_feed is None:
        return job.publish(
            window_to_date(metrics.compute_station_totals(trips_df, day_window())),
            sink,
            build_result_messages,
        )
    return job.start(
        window_to_date(
            trips_df.sparkSession.sql(
                _CLOSED_AND_ARRIVED_SQL, ends=explode_trip_endpoints(trips_df)
            )
        ),
        publish_with_late_counts,
    )


def publish_daily_totals(
    source: TopicSource,
    sink: Broker,
    job: StreamJob,
    grace: str = "48 hours",
    input_topic: str = INPUT_TOPIC,
    output_topic: ResultTopic = DAILY_TOTALS,
) -> StreamingQuery:
    """Publish each day's trip count and average duration once its grace period has passed."""
    trips_df = with_watermarked_clock(parse_trips(source.stream(input_topic)), grace)
    return job.publish(
        window_to_date(metrics.average_duration(trips_df, day_window())),
        sink,
        output_topic.to_messages,
    )


def publish_distinct_daily_totals(
    source: TopicSource,
    sink: Broker,
    job: StreamJob,
    grace: str = NO_GRACE,
    input_topics: Sequence[str] = EVENT_TOPICS,
    output_topic: ResultTopic = DISTINCT_DAILY_TOTALS,
) -> StreamingQuery:
    """Publish the same totals as `publish_daily_totals`, deduplicating events across multiple topics.

    Each event stays in state until its day closes. Deduplication uses an aggregation, which unlike
    `dropDuplicates` combines duplicates before the shuffle, so a retry storm does not cause task skew.
    """
    trips_df = with_watermarked_clock(parse_trips(source.stream(*input_topics)), grace)
    deduplicated_df = window_to_date(
        trips_df.groupBy(day_window(), *EVENT_DEDUP_KEY).count()
    ).select("date", "tripduration")
    return job.publish(
        deduplicated_df,
        sink,
        output_topic.to_messages,
        condense=metrics.average_duration,
    )


def publish_station_surges(
    source: TopicSource,
    sink: Broker,
    job: StreamJob,
    baseline_df: DataFrame,
    surge_factor: float = 2.0,
    grace: str = NO_GRACE,
    input_topic: str = INPUT_TOPIC,
    output_topic: ResultTopic = SURGES,
) -> StreamingQuery:
    """Alert when a station's departures on a closed day reach `surge_factor` times its `usual_departures` baseline."""
    baseline_lookup_df = broadcast_if_small(baseline_df)
    trips_df = with_watermarked_clock(parse_trips(source.stream(input_topic)), grace)

    def build_alert_messages(departures_df: DataFrame) -> DataFrame:
        is_surge = F.col("trip_count") >= surge_factor * F.col("usual_departures")
        return output_topic.to_messages(
            departures_df.join(baseline_lookup_df, "station").filter(is_surge)
        )

    return job.publish(
        window_to_date(metrics.count_station_departures(trips_df, day_window())),
        sink,
        build_alert_messages,
    )
