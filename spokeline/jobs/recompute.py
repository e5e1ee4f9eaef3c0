"""Batch jobs that reprocess a stored topic to handle messages the streaming job skipped or dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.analytics import lateness, metrics, results
from spokeline.analytics.events import validate_messages, parse_trips
from spokeline.analytics.results import RESULT_TOPICS, ResultTopics
from spokeline.analytics.trips import ROUTE_COLUMNS
from spokeline.scratch import checkpoint, broadcast_if_small
from spokeline.sources.tables import Namespace, Table
from spokeline.sources.topics import INPUT_TOPIC, POSITION_COLUMNS, Broker, TopicSource


def backfill(
    source: TopicSource,
    sink: Broker,
    input_topic: str = INPUT_TOPIC,
    topics: ResultTopics = RESULT_TOPICS,
    thousands_separator: str = "",
) -> None:
    """Publish the four daily results for every date in the topic, including late trips and the latest date."""
    trips = parse_trips(
        source.read(input_topic), thousands_separator=thousands_separator
    )
    sink.publish(results.to_messages(metrics.compute_daily_results(trips), topics))


def correct_late_days(
    source: TopicSource,
    sink: Broker,
    input_topic: str = INPUT_TOPIC,
    topics: ResultTopics = RESULT_TOPICS,
    thousands_separator: str = "",
) -> DataFrame:
    """Publish complete results only for dates with late-arriving trips, assuming no grace period.

    Returns those dates with their `late_trips` and `on_time_trips` counts.
    """
    parsed_trips = parse_trips(
        source.read(input_topic), thousands_separator=thousands_separator
    )
    trips = lateness.flag_late_trips(
        parsed_trips.select(
            "date", "tripduration", *ROUTE_COLUMNS, *lateness.ARRIVAL_ORDER_COLUMNS
        )
    )
    affected_dates = broadcast_if_small(
        trips.groupBy("date")
        .agg(
            F.count_if("late").alias("late_trips"),
            F.count_if(~F.col("late")).alias("on_time_trips"),
        )
        .filter(F.col("late_trips") > 0)
    )
    sink.publish(
        results.to_messages(
            metrics.compute_daily_results(
                trips.join(affected_dates, "date", "left_semi")
            ),
            topics,
        )
    )
    return affected_dates


def get_quarantine_table(
    namespace: Namespace, name: str = "rejected_messages"
) -> Table:
    """Return the quarantine table for a single topic's invalid trip messages."""
    return Table(
        namespace,
        name,
        "partition_no BIGINT, log_offset BIGINT, key STRING, value STRING, reject_reason STRING",
    )


def quarantine_rejected(
    source: TopicSource, namespace: Namespace, input_topic: str = INPUT_TOPIC
) -> DataFrame:
    """Quarantine invalid messages unchanged, with their `reject_reason`, and return the full quarantine table."""
    quarantine = get_quarantine_table(namespace).create()
    rejected_messages = validate_messages(source.read(input_topic)).filter(
        F.col("reject_reason").isNotNull()
    )
    quarantine.insert_missing(
        checkpoint(
            rejected_messages.select(*POSITION_COLUMNS, "key", "value", "reject_reason")
        ),
        POSITION_COLUMNS,
    )
    return quarantine.scan()
