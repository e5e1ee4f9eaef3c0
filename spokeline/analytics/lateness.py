"""Exact late-data detection for trips parsed from a stored topic.

Arrival order is defined by `appended_at`, `partition_no` and `log_offset`. A running maximum over that
order would need a global sort. These functions instead find the arrival that closes each date and
compare every trip with it. Intermediate tables have only a few rows per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.analytics.metrics import compute_daily_results
from spokeline.analytics.trips import ROUTE_COLUMNS
from spokeline.functions.periods import MILLIS_PER_DAY, SECONDS_PER_DAY, day_end_millis
from spokeline.scratch import checkpoint, broadcast_if_small

ARRIVAL_ORDER_COLUMNS = ("appended_at", "partition_no", "log_offset")
# Parsed messages that match on these columns are duplicates of the same event.
EVENT_DEDUP_KEY = ("event_id", "event_time", "tripduration", *ROUTE_COLUMNS)
# Default grace periods to compare: none, a minute, an hour, six hours, a day and a week.
GRACE_SECONDS = (0, 60, 3600, 21600, 86400, 604800)


def compute_day_closures(trips: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each date's `first` arrival, `last_arrival` time and closing arrival (`closed_by`).

    With no grace period, a date is closed by the first-arriving trip of any later date. Scans `trips` twice.
    """
    later_dates = (
        Window.partitionBy(*per)
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _get_first_arrivals(trips, [*per, "date"]).withColumn(
        "closed_by", F.min("first").over(later_dates)
    )


def flag_late_trips(trips: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add a `late` flag, true if a trip of a later date arrived first within the same `per` partition.

    The flag is null for rows without a date. The input is checkpointed so that it is parsed only once;
    pass only the required columns.
    """
    trips = checkpoint(trips)
    closures = broadcast_if_small(
        compute_day_closures(trips, per).select(*per, "date", "closed_by")
    )
    is_late = F.when(F.col("date").isNotNull(), _arrives_after(F.col("closed_by")))
    return trips.join(closures, [*per, "date"], "left").select(
        *trips.columns, is_late.alias("late")
    )


def drop_late_trips(trips: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Keep only trips that arrived before their date closed."""
    return flag_late_trips(trips, per).filter(~F.col("late")).drop("late")


def compute_zero_grace_results(trips: DataFrame) -> DataFrame:
    """Compute daily results as a per-message consumer would, excluding late trips and the still-open last day."""
    on_time = drop_late_trips(
        trips.select("date", "tripduration", *ROUTE_COLUMNS, *ARRIVAL_ORDER_COLUMNS)
    )
    daily_results = checkpoint(compute_daily_results(on_time))
    return daily_results.filter(
        F.col("date") < daily_results.agg(F.max("date")).scalar()
    )


def build_day_closure_report(trips: DataFrame) -> DataFrame:
    """Report each date's closing time, closing message, and first and last arrival times."""
    closed_at = F.col("closed_by.appended_at")
    return compute_day_closures(
        checkpoint(trips.select("date", *ARRIVAL_ORDER_COLUMNS))
    ).select(
        "date",
        F.col("first.appended_at").alias("first_arrival"),
        "last_arrival",
        closed_at.alias("closed_at"),
        F.col("closed_by.partition_no").alias("closing_partition_no"),
        F.col("closed_by.log_offset").alias("closing_log_offset"),
        (F.unix_millis(closed_at) - day_end_millis(F.col("date"))).alias(
            "close_delay_ms"
        ),
    )


def count_dropped_by_grace_period(
    trips: DataFrame, grace_seconds: Sequence[int] = GRACE_SECONDS
) -> DataFrame:
    """Count total trips and trips that would be dropped, per grace period and date.

    A trip's deadline is the midnight ending its date plus the grace period. The trip is dropped if
    an earlier arrival has an event time at or after that deadline.
    """
    grace_periods = sorted(set(grace_seconds))
    trips = checkpoint(trips.select("date", "event_time", *ARRIVAL_ORDER_COLUMNS))
    dropped_counts = [
        F.count_if(_arrives_after(F.col(f"closed_{i}")))
        for i in range(len(grace_periods))
    ]
    dropped_by_grace = [
        F.struct(
            F.lit(grace).cast("long").alias("grace_seconds"),
            count.alias("dropped_trips"),
        )
        for grace, count in zip(grace_periods, dropped_counts, strict=True)
    ]
    return (
        trips.join(
            broadcast_if_small(_compute_deadline_closures(trips, grace_periods)), "date"
        )
        .groupBy("date")
        .agg(
            F.count("*").alias("trip_count"), F.array(*dropped_by_grace).alias("losses")
        )
        .select("date", "trip_count", F.inline("losses"))
        .select("grace_seconds", "date", "trip_count", "dropped_trips")
    )


def deduplicate_events(trips: DataFrame) -> DataFrame:
    """Return one row per event, with the partition and offset of its first arrival and its number of `copies`."""
    return (
        trips.groupBy(*EVENT_DEDUP_KEY, "date")
        .agg(
            F.min(_build_arrival_struct()).alias("first"), F.count("*").alias("copies")
        )
        .select(
            "first.partition_no",
            "first.log_offset",
            "event_id",
            "date",
            *EVENT_DEDUP_KEY[1:],
            "copies",
        )
    )


def _compute_deadline_closures(
    trips: DataFrame, grace_periods: Sequence[int]
) -> DataFrame:
    """Compute `closed_i` per date: the first arrival whose event time reaches the deadline for grace period i.

    Deadlines fall on only a few times of day. Flooring event times to those boundaries preserves every
    comparison with a deadline and leaves only a few time slots per day.
    """
    start_ms = F.unix_millis("event_time")
    offsets_ms = {grace % SECONDS_PER_DAY * 1000 for grace in grace_periods}
    slot = F.array_max(
        F.array(
            *[
                start_ms - F.pmod(start_ms - offset, MILLIS_PER_DAY)
                for offset in sorted(offsets_ms)
            ]
        )
    )
    slot_arrivals = _get_first_arrivals(
        trips.withColumn("slot", slot), ["date", "slot"]
    )

    def build_time_marker(time: Column, grace_index: int | None) -> Column:
        return F.struct(
            time.alias("time"), F.lit(grace_index).cast("int").alias("grace")
        )

    deadlines = [
        build_time_marker(day_end_millis(F.col("date")) + grace * 1000, i)
        for i, grace in enumerate(grace_periods)
    ]
    at_or_after_window = Window.orderBy(F.desc("time")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        slot_arrivals.select(
            "date",
            "first",
            F.inline(F.array(build_time_marker(F.col("slot"), None), *deadlines)),
        )
        .withColumn(
            "closed",
            F.min(F.when(F.col("grace").isNull(), F.col("first"))).over(
                at_or_after_window
            ),
        )
        .groupBy("date")
        .agg(
            *[
                F.min(F.when(F.col("grace") == i, F.col("closed"))).alias(f"closed_{i}")
                for i in range(len(grace_periods))
            ]
        )
    )


def _get_first_arrivals(trips: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each group's `first` arrival and `last_arrival` time.

    Taking the minimum arrival struct directly would sort all trips. Instead, timestamps are aggregated
    first, and partition and offset are used only to break ties.
    """
    arrival_bounds = trips.groupBy(*group_cols).agg(
        F.min("appended_at").alias("appended_at"),
        F.max("appended_at").alias("last_arrival"),
    )
    earliest = trips.join(
        broadcast_if_small(arrival_bounds), [*group_cols, "appended_at"]
    )
    return earliest.groupBy(*group_cols, "last_arrival").agg(
        F.min(_build_arrival_struct()).alias("first")
    )


def _build_arrival_struct() -> Column:
    return F.struct(*ARRIVAL_ORDER_COLUMNS)


def _arrives_after(closing_arrival: Column) -> Column:
    return closing_arrival.isNotNull() & (_build_arrival_struct() > closing_arrival)
