"""Alert on messages that are not replicated to the mirror topic in time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeline.analytics.audits import fingerprint
from spokeline.sources.topics import (
    INPUT_TOPIC,
    MIRROR_TOPIC,
    POSITION_COLUMNS,
    Broker,
    TopicSource,
)
from spokeline.streaming.runtime import ResultTopic, StreamJob

MIRROR_ALERTS = ResultTopic(
    "trip-mirror-alerts",
    "key",
    "partition_no BIGINT, log_offset BIGINT, key STRING, appended_at TIMESTAMP",
)

# A stream-stream join drops rows exactly at the watermark, and arrival times can tie. The watermarked
# `clock` column therefore uses two ticks per millisecond, so the watermark falls between two arrival times.
_TICKS_PER_MILLISECOND = 2


def start_mirror_check(
    source: TopicSource,
    sink: Broker,
    job: StreamJob,
    tolerance: timedelta = timedelta(seconds=60),
    input_topic: str = INPUT_TOPIC,
    mirror_topic: str = MIRROR_TOPIC,
    alert_topic: ResultTopic = MIRROR_ALERTS,
    watermark_delay: timedelta = timedelta(0),
) -> StreamingQuery:
    """Publish one alert per input message that has no matching mirror message within `tolerance`.

    Uses a stream-stream left outer join. A message is finalized and evicted from state once both topics
    have advanced more than `tolerance` plus `watermark_delay` past it, at millisecond precision.
    `watermark_delay` is the allowed lag between a topic's partitions; Spark reports messages that lag
    further as rows dropped by the watermark. Messages with a null key or value are ignored.

    Mirror messages with the same timestamp are deduplicated first, and the join key includes a time
    bucket, so repeated messages are only compared with nearby copies and are spread across many tasks.
    """
    if tolerance <= timedelta(0):
        raise ValueError("The tolerance must be positive")
    tolerance_micros = tolerance // timedelta(microseconds=1)
    input_df = _prepare_for_stream_join(
        source.stream(input_topic), watermark_delay
    ).withColumn("slot", F.expr(f"at DIV {2 * tolerance_micros}"))
    time_buckets_expr = f"sequence((at - {tolerance_micros}) DIV {2 * tolerance_micros}, (at + {tolerance_micros}) DIV {2 * tolerance_micros})"
    mirror_df = (
        _prepare_for_stream_join(source.stream(mirror_topic), watermark_delay)
        .select("key", "fingerprint", "at", "clock")
        .distinct()
        .withColumn("slot", F.explode(F.expr(time_buckets_expr)))
    )
    tolerance_interval = f"INTERVAL {_to_ticks(tolerance)} MILLISECONDS"
    join_conditions = [
        *(f"copy.{name} = original.{name}" for name in ("key", "fingerprint", "slot")),
        f"copy.clock >= original.clock - {tolerance_interval}",
        f"copy.clock <= original.clock + {tolerance_interval}",
        f"abs(copy.at - original.at) <= {tolerance_micros}",
    ]
    alerts_df = (
        input_df.alias("original")
        .join(mirror_df.alias("copy"), F.expr(" AND ".join(join_conditions)), "left")
        .filter("copy.at IS NULL")
        .selectExpr(
            *POSITION_COLUMNS,
            "original.key",
            "timestamp_micros(original.at) AS appended_at",
        )
    )
    return job.publish(alerts_df, sink, alert_topic.to_messages)


def _prepare_for_stream_join(
    messages_df: DataFrame, watermark_delay: timedelta
) -> DataFrame:
    return (
        messages_df.dropna(subset=["key", "value"])
        .select(
            *POSITION_COLUMNS,
            "key",
            fingerprint(F.col("value")).alias("fingerprint"),
            F.unix_micros("appended_at").alias("at"),
            F.timestamp_millis(
                F.unix_millis("appended_at") * _TICKS_PER_MILLISECOND
            ).alias("clock"),
        )
        .withWatermark("clock", f"{_to_ticks(watermark_delay) + 1} milliseconds")
    )


def _to_ticks(duration: timedelta) -> int:
    return -(-duration // timedelta(milliseconds=1)) * _TICKS_PER_MILLISECOND
