"""Replay a stored message log to a streaming job in its original arrival order."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.sources.topics import INPUT_TOPIC, Broker, TopicSource


def replay_deliveries(
    source: TopicSource,
    broker: Broker,
    cuts: Sequence[datetime],
    topics: Sequence[str] = (INPUT_TOPIC,),
) -> Iterator[int]:
    """Republish the source's messages unchanged, one arrival-time interval per iteration.

    `cuts` lists the interval boundaries in ascending order. Running a job after each iteration shows
    what it would have published, and dropped as late, had it run at those times.
    """
    for batch_id, batch_df in enumerate(
        split_by_arrival_time(source.read(*topics), cuts)
    ):
        broker.publish(batch_df, f"delivery-{batch_id}")
        yield batch_id


def split_by_arrival_time(
    messages_df: DataFrame, cuts: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Split messages into [start, end) intervals at the ascending `cuts`. The first and last are unbounded."""
    arrival_time = F.col("appended_at")
    for start, end in pairwise([None, *cuts, None]):
        interval_df = (
            messages_df if start is None else messages_df.filter(arrival_time >= start)
        )
        yield interval_df if end is None else interval_df.filter(arrival_time < end)
