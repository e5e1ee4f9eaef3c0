"""Publish trip records as JSON events with sequence numbers."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokeline.analytics.events import build_event_columns
from spokeline.analytics.trips import TRIP_ORDER, filter_valid_records
from spokeline.operators.ordered import with_row_number
from spokeline.sources.csv_files import CsvFormat
from spokeline.sources.dataset import TRIP_CELLS
from spokeline.sources.topics import EVENT_TOPICS, INPUT_TOPIC, Broker

log = logging.getLogger(__name__)


def ingest_csv(
    spark: SparkSession,
    input_path: str,
    broker: Broker,
    topics: Sequence[str] = EVENT_TOPICS,
    max_records: int = 0,
    clock: datetime | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> int:
    """Publish every CSV record, valid or not, to each topic, and return the number of events sent.

    Events are numbered from 1 and sent in file name and line order. A positive `max_records` limits
    the record count. A missing input raises FileNotFoundError before anything is published.
    """
    records = csv_format.read(spark, input_path).sequenced_records(
        max_records=max_records
    )
    events = records.select(
        "sequence_no",
        *build_event_columns(F.col("sequence_no"), F.col("payload"), clock)
    )
    return publish_events(events, broker, topics)


def publish_archive(
    records: DataFrame,
    broker: Broker,
    topics: Sequence[str] = (INPUT_TOPIC,),
    clock: datetime | None = None,
) -> int:
    """Publish the valid archive records with their raw field values, numbered and sent in start time order.

    No trip arrives late, even for a consumer with no grace period. Returns the number of events.
    """
    sequenced_records = with_row_number(
        filter_valid_records(records), "sequence_no", TRIP_ORDER
    )
    events = sequenced_records.select(
        "sequence_no",
        *build_event_columns(F.col("sequence_no"), F.struct(*TRIP_CELLS), clock)
    )
    return publish_events(events, broker, topics)


def publish_events(
    events: DataFrame,
    broker: Broker,
    topics: Sequence[str],
    batch_id: str | None = None,
) -> int:
    """Fan out events to every topic in a single write, ordered by `sequence_no`, and return the event count."""
    if not topics:
        raise ValueError("Name at least one topic to publish to")
    observation = Observation()
    observed_events = events.observe(observation, F.count("*").alias("events"))
    broker.publish(
        observed_events.withColumn("topic", F.explode(F.lit(list(topics)))), batch_id
    )
    log.info("Sent %d events to %s", observation.get["events"], ", ".join(topics))
    return observation.get["events"]
