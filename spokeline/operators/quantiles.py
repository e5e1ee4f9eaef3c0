"""Exact percentiles computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.operators.ordered import group_sum, sum_before, with_running_aggregates
from spokeline.scratch import checkpoint


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Return one row per group with its `row_count` n and a column for each named percentile p (1 to 100).

    Uses the nearest-rank method: the value at rank ceil(p * n / 100) in ascending order, without
    interpolation. Equal values are counted before the shuffle, and ranks come from a running sum
    over those counts.
    """
    histogram = checkpoint(
        df.groupBy(*group_by, value_col).agg(F.count("*").alias("equal"))
    )
    cumulative_df = with_running_aggregates(
        histogram,
        group_by,
        [value_col],
        below=sum_before("equal"),
        size=group_sum("equal"),
    )
    scaled_rank = (F.col("below") + F.col("equal")) * 100
    return cumulative_df.groupBy(*group_by).agg(
        F.sum("equal").alias("row_count"),
        *[
            F.min(F.when(scaled_rank >= F.col("size") * p, F.col(value_col))).alias(
                name
            )
            for name, p in percentiles.items()
        ],
    )
