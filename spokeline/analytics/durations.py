"""Trip duration analysis: percentiles, outliers and the impact of misparsed thousands separators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.analytics.trips import ROUTE_COLUMNS, parse_valid_trips
from spokeline.functions.averages import rounded_mean
from spokeline.functions.cells import read_duration
from spokeline.operators.quantiles import exact_percentiles
from spokeline.scratch import broadcast_if_small


def compute_daily_percentiles(timed_trips: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum duration per date from `parse_timed_trips` output."""
    percentiles = exact_percentiles(
        timed_trips,
        ["date"],
        "seconds",
        p50_seconds=50,
        p90_seconds=90,
        p99_seconds=99,
        max_seconds=100,
    )
    return percentiles.withColumnRenamed("row_count", "trip_count")


def compute_route_medians(timed_trips: DataFrame, min_trips: int) -> DataFrame:
    """Compute the exact lower median (`median_seconds`) of each route with at least `min_trips` timed trips."""
    medians = exact_percentiles(
        timed_trips, ROUTE_COLUMNS, "seconds", median_seconds=50
    )
    return medians.filter(F.col("row_count") >= min_trips).drop("row_count")


def find_route_outliers(
    timed_trips: DataFrame, factor: float = 3.0, min_trips: int = 10
) -> DataFrame:
    """Return trips whose duration exceeds `factor` times their route's `median_seconds`."""
    with_median = timed_trips.join(
        broadcast_if_small(compute_route_medians(timed_trips, min_trips)),
        list(ROUTE_COLUMNS),
    )
    return with_median.filter(F.col("seconds") > factor * F.col("median_seconds"))


def measure_separator_impact(
    raw_trips: DataFrame, thousands_separator: str = ","
) -> DataFrame:
    """Compare each date's published average with the average after reparsing with `thousands_separator`."""
    raw_duration = F.col("cell")
    default = F.col("tripduration")
    corrected = F.col("corrected")
    reparsed = F.when(
        raw_duration.contains(thousands_separator),
        read_duration(raw_duration, thousands_separator),
    )
    return (
        parse_valid_trips(raw_trips.withColumn("cell", F.col("tripduration")))
        .withColumn("corrected", reparsed.otherwise(default))
        .groupBy("date")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(default != corrected).alias("changed_trips"),
            rounded_mean(F.sum(default), F.count("*")).alias(
                "average_trip_duration_seconds"
            ),
            rounded_mean(F.sum(corrected), F.count("*")).alias(
                "corrected_average_seconds"
            ),
        )
    )
