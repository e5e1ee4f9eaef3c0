"""Approximate aggregations that use fixed-size sketches to avoid the large shuffles of exact computation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.analytics.trips import ROUTE_COLUMNS
from spokeline.functions.cells import is_filled
from spokeline.functions.periods import explode_periods

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is about 1 / accuracy.
QUANTILE_ACCURACY = 2000

_DISTINCT_COUNT_COLUMNS = ("stations", "routes", "bikes")
_MERGE_GROUPS = 256


def build_daily_sketches(trips: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of each date's stations, routes and bikes, along with its exact `trip_count`."""
    bike_id = F.when(is_filled(F.col("bikeid")), F.col("bikeid"))
    origin_sketch, destination_sketch = (
        F.hll_sketch_agg(name, HLL_PRECISION) for name in ROUTE_COLUMNS
    )
    return trips.groupBy("date").agg(
        F.count("*").alias("trip_count"),
        F.hll_union(origin_sketch, destination_sketch).alias("stations"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_COLUMNS), HLL_PRECISION).alias("routes"),
        F.hll_sketch_agg(bike_id, HLL_PRECISION).alias("bikes"),
    )


def estimate_distinct_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations, routes and bikes per day, per week and overall from `build_daily_sketches` output."""
    return (
        daily_sketches.select("*", explode_periods(F.col("date"), "day", "week", "all"))
        .groupBy("grain", "period")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ],
        )
    )


def estimate_station_quantiles(timed_trips: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 duration per start station from `parse_timed_trips` output."""
    quantiles = F.percentile_approx("seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return timed_trips.groupBy(F.col("from_station_name").alias("station")).agg(
        F.count("*").alias("trip_count"),
        quantiles[0].alias("p50_seconds"),
        quantiles[1].alias("p90_seconds"),
        quantiles[2].alias("p99_seconds"),
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: every route with at least `min_share` of all trips, and none with under half that share.

    Frequent-items sketches are built in one pass and merged in two stages, so the long tail of rare
    routes is never shuffled. A sketch that tracks m items overcounts by at most 3.5 / m of all trips
    and never undercounts, so estimates are within half of `min_share`.
    """
    max_items_tracked = math.ceil(8 / min_share)
    top_k = math.ceil(2 / min_share)
    route = F.to_json(F.array(*ROUTE_COLUMNS))
    total = F.col("total_trips")
    partial_sketches = (
        trips.select(
            route.alias("route"), (F.spark_partition_id() % _MERGE_GROUPS).alias("part")
        )
        .groupBy("part")
        .agg(
            F.count("*").alias("trips"),
            F.expr(f"approx_top_k_accumulate(route, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input returns no rows instead of an empty sketch.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("trips").alias("total_trips"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    station_names = F.from_json("item", "ARRAY<STRING>")
    return (
        merged.select(
            total, F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(F.col("count") / total >= min_share)
        .select(
            station_names[0].alias(ROUTE_COLUMNS[0]),
            station_names[1].alias(ROUTE_COLUMNS[1]),
            F.col("count").alias("estimated_trips"),
            total,
        )
    )
