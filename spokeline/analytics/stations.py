"""Station analytics: trends, rankings, inactivity gaps, bike balances and name variants.

Trips are pre-aggregated to one row per station and day or week. A window partitioned by station
therefore holds at most one row per calendar day, regardless of the station's trip volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.analytics.metrics import count_station_visits, top_stations
from spokeline.analytics.trips import explode_trip_endpoints
from spokeline.functions.averages import rounded_mean
from spokeline.functions.cells import normal_name, read_time
from spokeline.functions.periods import to_epoch_day, from_epoch_day, week_start
from spokeline.operators.levels import compute_daily_levels
from spokeline.operators.ordered import with_row_number
from spokeline.scratch import checkpoint, broadcast_if_small


def compute_rolling_departures(trips: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute daily departures per station, plus their count and average duration over the trailing `window_days`.

    A station has rows only for dates with at least one departure.
    """
    rolling_window = (
        Window.partitionBy("station")
        .orderBy(to_epoch_day(F.col("date")))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_count = F.sum("trip_count").over(rolling_window)
    return (
        trips.groupBy(F.col("from_station_name").alias("station"), "date")
        .agg(F.count("*").alias("trip_count"), F.sum("tripduration").alias("seconds"))
        .select(
            "station",
            "date",
            "trip_count",
            rolling_count.alias("week_trip_count"),
            rounded_mean(F.sum("seconds").over(rolling_window), rolling_count).alias(
                "week_average_seconds"
            ),
        )
    )


def compute_mean_daily_departures(trips: DataFrame) -> DataFrame:
    """Compute each station's mean daily departures, excluding dates with no departures."""
    daily_counts = trips.groupBy(
        F.col("from_station_name").alias("station"), "date"
    ).count()
    return daily_counts.groupBy("station").agg(
        (F.sum("count") / F.count("*")).alias("usual_departures")
    )


def find_top_station_streaks(trips: DataFrame) -> DataFrame:
    """Find streaks of consecutive days on which a station is among the three busiest."""
    daily_top_stations = top_stations(count_station_visits(trips))
    # Gaps and islands: the epoch day minus the row number is constant within a streak.
    streak_id = to_epoch_day(F.col("date")) - F.row_number().over(
        Window.partitionBy("station").orderBy("date")
    )
    return (
        daily_top_stations.withColumn("run", streak_id)
        .groupBy("station", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("days"),
            F.count_if(F.col("rank") == 1).alias("days_first"),
        )
        .drop("run")
    )


def compute_weekly_rank_changes(trips: DataFrame) -> DataFrame:
    """Rank stations by weekly visits and compute the week-over-week rank change."""
    weekly_visits = (
        count_station_visits(trips)
        .groupBy(week_start(F.col("date")).alias("week_start"), "station")
        .agg(F.sum("trip_count").alias("visits"))
    )
    ranked = with_row_number(
        weekly_visits, "rank", [F.desc("visits"), "station"], group_by=["week_start"]
    )
    previous_week = (
        Window.partitionBy("station")
        .orderBy(to_epoch_day(F.col("week_start")))
        .rangeBetween(-7, -7)
    )
    return ranked.withColumn(
        "previous_rank", F.max("rank").over(previous_week)
    ).withColumn("places_gained", F.col("previous_rank") - F.col("rank"))


def find_inactivity_gaps(trips: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least `min_days` without a visit between two active days of a station."""
    day = F.col("day")
    last_active = F.col("last_active")
    return (
        count_station_visits(trips)
        .withColumn("day", to_epoch_day(F.col("date")))
        .withColumn(
            "last_active", F.lag(day).over(Window.partitionBy("station").orderBy(day))
        )
        .select(
            "station",
            from_epoch_day(last_active + 1).alias("first_date"),
            from_epoch_day(day - 1).alias("last_date"),
            (day - last_active - 1).alias("silent_days"),
        )
        .filter(F.col("silent_days") >= min_days)
    )


def compute_daily_balance(trips: DataFrame) -> DataFrame:
    """Compute each station's daily net flow and min/max running balance, starting from 0 at midnight.

    Arrivals count on the date of `end_time`, and are skipped if it is unparseable or precedes the start.
    """
    deltas = (
        explode_trip_endpoints(trips.withColumn("end", read_time(F.col("end_time"))))
        .filter(F.col("departs") | (F.col("end") >= F.col("event_time")))
        .select(
            "station",
            F.when(F.col("departs"), F.col("event_time"))
            .otherwise(F.col("end"))
            .alias("time"),
            F.when(F.col("departs"), -1).otherwise(1).alias("step"),
        )
    )
    return compute_daily_levels(deltas, ["station"]).select(
        "station",
        "date",
        F.col("downs").alias("departures"),
        F.col("ups").alias("arrivals"),
        (F.col("ups") - F.col("downs")).alias("net_flow"),
        F.least("lowest", F.lit(0)).alias("lowest_balance"),
        F.greatest("highest", F.lit(0)).alias("highest_balance"),
    )


def find_name_variants(totals: DataFrame) -> DataFrame:
    """Find names in `compute_station_totals` output that differ only in case, whitespace or Unicode form.

    The variant with the most visits is the `canonical_name`.
    """
    visits = totals.groupBy("station").agg(F.sum("visits").alias("visits"))
    normalized = checkpoint(
        visits.withColumn("normal_name", normal_name(F.col("station")))
    )
    variant_groups = (
        normalized.groupBy("normal_name")
        .agg(
            F.min(F.struct(-F.col("visits"), "station"))["station"].alias(
                "canonical_name"
            ),
            F.sum("visits").alias("group_visits"),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("spellings") > 1)
    )
    return normalized.join(broadcast_if_small(variant_groups), "normal_name").select(
        "station", "normal_name", "canonical_name", "visits", "group_visits"
    )


def with_canonical_names(totals: DataFrame) -> DataFrame:
    """Replace each `station` name with its canonical name, the variant with the most `visits`."""
    totals = checkpoint(totals)
    name_mapping = (
        find_name_variants(totals)
        .filter("station <> canonical_name")
        .select("station", "canonical_name")
    )
    joined = totals.join(broadcast_if_small(name_mapping), "station", "left")
    return joined.withColumn("station", F.coalesce("canonical_name", "station")).drop(
        "canonical_name"
    )
