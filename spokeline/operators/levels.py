"""Daily statistics for a running total, such as the number of bikes at a station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.periods import timestamp_to_date

_BUCKET_MILLIS = 15 * 60 * 1000


def compute_daily_levels(events: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Summarize the running total per group and date from events with a `time` and a `step` (+1 or -1).

    The total resets to 0 on each date, and steps with the same timestamp apply together. The result has
    the increment and decrement counts (`ups`, `downs`), the `lowest` and `highest` total after any
    timestamp, the earliest time of the peak (`highest_at`) and the first event time (`first_at`).

    Steps are aggregated by timestamp, then by 15-minute bucket, then by date. Timestamps have
    millisecond precision, so no window partition exceeds 900,000 rows regardless of skew.
    """
    step = F.col("step")
    time = F.col("time")
    net_change = F.sum("step")
    timestamp_stats = (
        events.groupBy(*group_by, "time")
        .agg(
            F.count_if(step > 0).alias("ups"),
            F.count_if(step < 0).alias("downs"),
            net_change.alias("lowest"),
        )
        .withColumns({"highest": F.col("lowest"), "highest_at": time, "first_at": time})
        .withColumn("stretch", F.floor(F.unix_millis(time) / _BUCKET_MILLIS))
    )
    bucket_stats = _merge_consecutive_segments(timestamp_stats, [*group_by, "stretch"])
    return _merge_consecutive_segments(
        bucket_stats.withColumn("date", timestamp_to_date(F.col("first_at"))),
        [*group_by, "date"],
    )


def _merge_consecutive_segments(
    segments: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Merge consecutive segments, each with totals relative to its own start, into one per `group_by` key."""
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("first_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_total = F.coalesce(
        F.sum(F.col("ups") - F.col("downs")).over(preceding_window), F.lit(0)
    )
    peak = F.min(F.struct(-F.col("highest"), "highest_at"))
    return (
        segments.withColumn("opening", opening_total)
        .withColumns(
            {name: F.col("opening") + F.col(name) for name in ("lowest", "highest")}
        )
        .groupBy(*group_by)
        .agg(
            F.sum("ups").alias("ups"),
            F.sum("downs").alias("downs"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            peak["highest_at"].alias("highest_at"),
            F.min("first_at").alias("first_at"),
        )
    )
