"""The four daily metrics: trip count, average duration, top start station and busiest stations.

A trip counts as a *departure* from its start station and a *visit* to each of its two endpoints.
Ties are broken by station name in ascending code point order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.analytics.trips import normalize_rider_type, explode_trip_endpoints
from spokeline.functions.averages import rounded_mean
from spokeline.functions.periods import explode_periods
from spokeline.operators.ranking import top_n_per_group

TOP_PLACES = 3
TOTALS_DDL = "station STRING, departures BIGINT, visits BIGINT, seconds DOUBLE"
STATION_TOTALS_EXPRS = (
    "count_if(departs) AS departures",
    "count(*) AS visits",
    "sum(IF(departs, tripduration, 0)) AS seconds",
)

_TOP_N_BUCKETS = 256


def trip_count(trips: DataFrame) -> DataFrame:
    """Count trips per date."""
    return trips.groupBy("date").agg(F.count("*").alias("trip_count"))


def average_duration(trips: DataFrame, *periods: Column | str) -> DataFrame:
    """Compute the average duration and trip count per period (default: per date)."""
    return trips.groupBy(*(periods or ["date"])).agg(
        rounded_mean(F.sum("tripduration"), F.count("*")).alias(
            "average_trip_duration_seconds"
        ),
        F.count("*").alias("trip_count"),
    )


def count_station_departures(
    trips: DataFrame, period: Column | str = "date"
) -> DataFrame:
    """Count departures per period and station, as `trip_count`."""
    return trips.groupBy(period, F.col("from_station_name").alias("station")).agg(
        F.count("*").alias("trip_count")
    )


def count_station_visits(trips: DataFrame, period: Column | str = "date") -> DataFrame:
    """Count visits per period and station, as `trip_count`."""
    return (
        explode_trip_endpoints(trips)
        .groupBy(period, "station")
        .agg(F.count("*").alias("trip_count"))
    )


def top_stations(
    counts: DataFrame, places: int = TOP_PLACES, period: str = "date"
) -> DataFrame:
    """Return each period's top rows of `count_station_departures` or `count_station_visits`, with their `rank`."""
    ranked = top_n_per_group(
        counts, [period], [F.desc("trip_count"), "station"], places
    )
    return ranked.select(period, "rank", "station", "trip_count")


def compute_station_totals(trips: DataFrame, *periods: Column | str) -> DataFrame:
    """Aggregate `departures`, `visits` and the total `seconds` of departing trips per period and station.

    All four metrics derive from these totals, which are additive across inputs. Streaming queries keep
    them as state, and tables store them for refreshes.
    """
    return (
        explode_trip_endpoints(trips)
        .groupBy(*periods, "station")
        .agg(*map(F.expr, STATION_TOTALS_EXPRS))
    )


def roll_up_totals(totals: DataFrame, *periods: str) -> DataFrame:
    """Roll up `compute_station_totals` output to coarser periods."""
    sums = [F.sum(name).alias(name) for name in ("departures", "visits", "seconds")]
    return totals.groupBy(*periods, "station").agg(*sums)


def summarize(totals: DataFrame, periods: Sequence[str] = ("date",)) -> DataFrame:
    """Compute the four metrics per period in a single pass over `compute_station_totals` output.

    Each period's stations are hashed into a fixed number of buckets, and only the top N of each bucket
    are collected, so no task holds all stations of a period.
    """
    bucket_window = f"PARTITION BY {', '.join(periods)}, pmod(xxhash64(station), {_TOP_N_BUCKETS}) ORDER BY visits DESC, station"
    candidates = f"collect_list(struct(-visits AS lead, station)) FILTER (WHERE place <= {TOP_PLACES})"
    busiest = f"slice(sort_array({candidates}), 1, {TOP_PLACES})"
    return (
        totals.selectExpr("*", f"row_number() OVER ({bucket_window}) AS place")
        .groupBy(*periods)
        .agg(
            F.expr("sum(departures) AS trip_count"),
            rounded_mean(F.sum("seconds"), F.sum("departures")).alias(
                "average_trip_duration_seconds"
            ),
            F.expr("min(struct(-departures, station)).station AS top_start_station"),
            F.expr("max(departures) AS top_start_count"),
            F.expr(
                f"transform({busiest}, top -> struct(top.station, -top.lead AS trip_count)) AS top_3_stations"
            ),
        )
    )


def compute_daily_results(trips: DataFrame) -> DataFrame:
    """Compute the four metrics, one row per date."""
    return summarize(compute_station_totals(trips, "date"))


def compute_period_results(
    trips: DataFrame, grains: Sequence[str] = ("week", "month", "all")
) -> DataFrame:
    """Compute the four metrics per `grain` and `period`, over all trips in the period."""
    by_period = compute_station_totals(trips, "date").select(
        "*", explode_periods(F.col("date"), *grains)
    )
    return summarize(roll_up_totals(by_period, "grain", "period"), ["grain", "period"])


def flatten(results: DataFrame) -> DataFrame:
    """Flatten `top_3_stations` into `station_1`, `visits_1` and so on; missing ranks are null."""
    rank_exprs = [
        f"get(top_3_stations, {index}).{field} AS {prefix}_{index + 1}"
        for index in range(TOP_PLACES)
        for field, prefix in (("station", "station"), ("trip_count", "visits"))
    ]
    return results.selectExpr("* EXCEPT (top_3_stations)", *rank_exprs)


def compute_demand_profile(trips: DataFrame) -> DataFrame:
    """Compute trip count and average duration by rider type, weekday (1 is Monday) and hour, with all subtotals.

    Rolled-up dimensions are labeled 'all' or -1. Trips are pre-aggregated into at most 504 groups,
    so the cube does not replicate every trip across its eight grouping sets.
    """
    base_aggregates = trips.groupBy(
        normalize_rider_type(otherwise="other").alias("rider"),
        (F.weekday("event_time") + 1).alias("weekday"),
        F.hour("event_time").alias("hour"),
    ).agg(F.count("*").alias("trips"), F.sum("tripduration").alias("seconds"))
    return (
        base_aggregates.cube("rider", "weekday", "hour")
        .agg(
            F.sum("trips").alias("trip_count"),
            rounded_mean(F.sum("seconds"), F.sum("trips")).alias(
                "average_trip_duration_seconds"
            ),
        )
        .fillna({"rider": "all", "weekday": -1, "hour": -1})
    )
