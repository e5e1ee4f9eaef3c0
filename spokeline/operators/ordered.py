"""Skew-tolerant row numbers and running aggregates over ordered groups.

A standard window sorts each group in a single task. These operators instead range-partition the rows
by (group, order) into slices of similar size, so a skewed group spans many slices. Each slice is
processed independently, then adjusted using a one-row summary of the other slices in its group.

Group columns must not be null, and the sort columns must define a total order within each group.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokeline.scratch import checkpoint, broadcast_if_small, checkpoint_with_size

WINDOW_LIMIT_SETTING = "spark.spokeline.maxWindowRows"
DEFAULT_WINDOW_LIMIT = 50_000

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate that can be computed by merging partial results from a group's slices."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(col_name: str) -> RunningAggregate:
    """Sum a column over the group's preceding rows; 0 for the first row."""
    return RunningAggregate(
        F.col(col_name),
        over=lambda value, window: F.sum(value).over(_preceding_frame(window)),
        summarize=lambda value, sort_key: F.sum(value),
        merge=lambda local, preceding: F.coalesce(local, F.lit(0))
        + F.coalesce(preceding, F.lit(0)),
    )


def group_sum(col_name: str) -> RunningAggregate:
    """Sum a column over the whole group."""
    return RunningAggregate(
        F.col(col_name),
        over=lambda value, window: F.sum(value).over(_unbounded_frame(window)),
        summarize=lambda value, sort_key: F.sum(value),
        merge=lambda local, total: F.coalesce(total, local),
    )


def max_before(col_name: str) -> RunningAggregate:
    """Compute a column's maximum over the group's preceding rows; null for the first row."""
    return RunningAggregate(
        F.col(col_name),
        over=lambda value, window: F.max(value).over(_preceding_frame(window)),
        summarize=lambda value, sort_key: F.max(value),
        merge=F.greatest,
    )


def previous(col_name: str) -> RunningAggregate:
    """Lag a column by one row within the group; null for the first row."""
    return RunningAggregate(
        # Wrap the value in a struct to distinguish a null value from a missing row.
        F.struct(F.col(col_name).alias("value")),
        over=lambda value, window: F.lag(value).over(window),
        summarize=F.max_by,
        merge=lambda local, preceding: F.coalesce(local, preceding)["value"],
    )


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add a running aggregate column for each keyword argument.

    Example: `with_running_aggregates(trips, ["bike"], ["start"], busy=max_before("end"))`.

    Group sizes are counted first. Only groups above `spark.spokeline.maxWindowRows` are sliced; the
    rest use a standard window with a single shuffle.
    """
    conf = rows.sparkSession.conf
    max_rows = int(conf.get(WINDOW_LIMIT_SETTING, str(DEFAULT_WINDOW_LIMIT)))
    skewed_keys = checkpoint_with_size(
        rows.groupBy(*group_by)
        .agg(F.expr("count(*) AS _rows"))
        .filter(f"_rows > {max_rows}")
    )
    if not skewed_keys.row_count:
        return _aggregate_with_windows(rows, group_by, order_by, columns)

    skewed_row_count = skewed_keys.rows.agg(F.sum("_rows")).first()[0]
    num_slices = min(
        math.ceil(skewed_row_count / max_rows),
        int(conf.get("spark.sql.shuffle.partitions")),
    )
    if not group_by:
        return _aggregate_with_slices(rows, group_by, order_by, columns, num_slices)
    skewed_df, non_skewed_df = (
        rows.join(skewed_keys.hinted(), list(group_by), how)
        for how in ("left_semi", "left_anti")
    )
    return (
        _aggregate_with_slices(skewed_df, group_by, order_by, columns, num_slices)
        .unionByName(
            _aggregate_with_windows(non_skewed_df, group_by, order_by, columns)
        )
        .select(*rows.columns, *columns)
    )


def with_row_number(
    rows: DataFrame,
    col_name: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers, per group or globally, in one shuffle."""
    sort_cols = [*group_by, *order_by]
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sliced_df = _checkpoint_slices(
        sorted_df.withColumn(col_name, F.monotonically_increasing_id())
    )
    slice_keys = [_SLICE, *group_by]
    preceding_count = F.sum("_rows").over(
        _preceding_frame(Window.partitionBy(*group_by).orderBy(_SLICE))
    )
    offsets = (
        sliced_df.groupBy(*slice_keys)
        .agg(F.count("*").alias("_rows"), F.min(col_name).alias("_first"))
        .select(
            *slice_keys,
            (F.coalesce(preceding_count, F.lit(0)) + 1 - F.col("_first")).alias(
                "_shift"
            ),
        )
    )
    return sliced_df.join(broadcast_if_small(offsets), slice_keys).select(
        *rows.columns, (F.col(col_name) + F.col("_shift")).alias(col_name)
    )


def _aggregate_with_windows(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return rows.withColumns(
        {
            name: agg.merge(agg.over(agg.value, window), F.lit(None))
            for name, agg in columns.items()
        }
    )


def _aggregate_with_slices(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, RunningAggregate],
    num_slices: int,
) -> DataFrame:
    sliced_df = _checkpoint_slices(
        rows.repartitionByRange(num_slices, *group_by, *order_by)
    )
    slice_keys = [_SLICE, *group_by]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    group_window = Window.partitionBy(*group_by).orderBy(_SLICE)
    cross_slice_aggs = F.struct(
        *[
            agg.over(F.col(name), group_window).alias(name)
            for name, agg in columns.items()
        ]
    )
    # Only a slice's first and last groups can span other slices, so this has at most two rows per slice.
    boundary_summaries = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            *[
                agg.summarize(agg.value, F.struct(*order_by)).alias(name)
                for name, agg in columns.items()
            ]
        )
        .select(
            *slice_keys,
            cross_slice_aggs.alias("_carried"),
            F.count("*").over(_unbounded_frame(group_window)).alias("_slices"),
        )
        .filter(F.col("_slices") > 1)
    )
    merged_cols = [
        agg.merge(F.col(name), F.col("_carried")[name]).alias(name)
        for name, agg in columns.items()
    ]
    # Partition by slice ID, as hash partitioning could send several slices of a skewed group to one task.
    return (
        sliced_df.repartitionById(num_slices, _SLICE)
        .withColumns(
            {name: agg.over(agg.value, slice_window) for name, agg in columns.items()}
        )
        .join(F.broadcast(boundary_summaries), slice_keys, "left")
        .select(*rows.columns, *merged_cols)
    )


def _checkpoint_slices(partitioned_df: DataFrame) -> DataFrame:
    """Add slice IDs and checkpoint, so that every consumer sees the same sampled range boundaries."""
    return checkpoint(partitioned_df.withColumn(_SLICE, F.spark_partition_id()))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
