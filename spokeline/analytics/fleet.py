"""Fleet analytics: overlapping trips, bike relocations and peak concurrency.

These functions expect valid trips that retain their raw `bikeid`, `end_time` and station id columns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.analytics.trips import TRIP_ORDER
from spokeline.functions.cells import is_filled, read_time
from spokeline.operators.levels import compute_daily_levels
from spokeline.operators.ordered import max_before, previous, with_running_aggregates
from spokeline.operators.projection import with_column_computed_once
from spokeline.scratch import checkpoint


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return trips that start before `busy_until`, the latest end time of the same bike's earlier trips."""
    bike_trips = _with_valid_end_time(trips.filter(is_filled(F.col("bikeid")))).select(
        "bikeid", *TRIP_ORDER, "end"
    )
    return (
        with_running_aggregates(
            checkpoint(bike_trips), ["bikeid"], TRIP_ORDER, busy_until=max_before("end")
        )
        .filter(F.col("event_time") < F.col("busy_until"))
        .select("file_name", "line_no", "bikeid", "event_time", "busy_until")
    )


def count_relocations(trips: DataFrame) -> DataFrame:
    """Count relocations per station id pair, where a bike ends a trip at one and starts its next at the other."""
    previous_destination = F.col("left_at_station_id")
    origin = F.col("found_at_station_id")
    bike_trips = trips.filter(is_filled(F.col("bikeid"))).select(
        "bikeid",
        *TRIP_ORDER,
        F.col("from_station_id").alias("found_at_station_id"),
        "to_station_id"
    )
    return (
        with_running_aggregates(
            checkpoint(bike_trips),
            ["bikeid"],
            TRIP_ORDER,
            left_at_station_id=previous("to_station_id"),
        )
        .filter(
            is_filled(previous_destination)
            & is_filled(origin)
            & (previous_destination != origin)
        )
        .groupBy(previous_destination, origin)
        .agg(
            F.count("*").alias("relocations"), F.count_distinct("bikeid").alias("bikes")
        )
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips and when the peak began, for each date on which a trip starts.

    A trip is active over the half-open interval [start, end), which may span several dates.
    """
    deltas = F.stack(
        F.lit(2), F.col("event_time"), F.lit(1), F.col("end"), F.lit(-1)
    ).alias("time", "step")
    daily_levels = compute_daily_levels(_with_valid_end_time(trips).select(deltas))
    # The unpartitioned window is safe because there is only one row per calendar day.
    earlier_days = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    opening_count = F.coalesce(
        F.sum(F.col("ups") - F.col("downs")).over(earlier_days), F.lit(0)
    )
    midnight = F.col("date").cast("timestamp")
    peaks_at_midnight = (F.col("first_at") > midnight) & (F.col("highest") <= 0)
    return (
        daily_levels.withColumn("carried_in", opening_count)
        .filter(F.col("ups") > 0)
        .select(
            "date",
            (
                F.col("carried_in")
                + F.when(peaks_at_midnight, 0).otherwise(F.col("highest"))
            ).alias("peak_trips"),
            F.when(peaks_at_midnight, midnight)
            .otherwise(F.col("highest_at"))
            .alias("peak_at"),
        )
    )


def _with_valid_end_time(trips: DataFrame) -> DataFrame:
    """Parse `end_time` into `end`, keeping only trips where it is valid and later than the start."""
    return with_column_computed_once(trips, "end", read_time(F.col("end_time"))).filter(
        F.col("end") > F.col("event_time")
    )
