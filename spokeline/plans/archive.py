"""Batch reports over the archive of raw trip records."""

from pyspark.sql import DataFrame, SparkSession

from spokeline.analytics import (
    durations,
    fleet,
    metrics,
    network,
    results,
    routes,
    sketches,
    stations,
)
from spokeline.analytics.trips import TRIP_COLUMNS
from spokeline.plans.workspace import Workspace
from spokeline.scratch import materialize_to_parquet


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with their date, event time and duration in seconds."""
    return Workspace(spark, data_dir).archive_trips.select(
        "file_name", "line_no", *TRIP_COLUMNS
    )


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four daily metrics in a single scan, with one row per day."""
    return metrics.flatten(
        metrics.compute_daily_results(Workspace(spark, data_dir).archive_trips)
    )


def cleaned_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four daily metrics after normalizing station names and stripping thousands separators."""
    totals = metrics.compute_station_totals(
        Workspace(spark, data_dir).archive_trips_without_commas, "date"
    )
    return metrics.flatten(
        metrics.summarize(
            metrics.roll_up_totals(stations.with_canonical_names(totals), "date")
        )
    )


def daily_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's daily metrics to the four result topics and return the decoded messages."""
    workspace = Workspace(spark, data_dir)
    broker = workspace.new_broker()
    broker.publish(
        results.to_messages(metrics.compute_daily_results(workspace.archive_trips))
    )
    return results.decode_result_entries(broker.read(*results.RESULT_TOPICS))


def daily_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average trip duration and trip count per day."""
    return metrics.average_duration(Workspace(spark, data_dir).archive_trips)


def daily_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's number of trips."""
    return metrics.trip_count(Workspace(spark, data_dir).archive_trips)


def daily_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and day."""
    return metrics.count_station_departures(Workspace(spark, data_dir).archive_trips)


def daily_station_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits (departures plus arrivals) per station and day."""
    return metrics.count_station_visits(Workspace(spark, data_dir).archive_trips)


def daily_top_start_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station with the most departures for each day."""
    return metrics.top_stations(
        daily_station_departures(spark, data_dir), places=1
    ).drop("rank")


def daily_top_three_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three stations by visit count for each day."""
    return metrics.top_stations(daily_station_visits(spark, data_dir))


def period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four metrics per week, per month and for the whole archive."""
    return metrics.flatten(
        metrics.compute_period_results(Workspace(spark, data_dir).archive_trips)
    )


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and average durations by rider type, weekday and hour, with all subtotals."""
    return metrics.compute_demand_profile(Workspace(spark, data_dir).archive_trips)


def duration_separator_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily averages when durations with thousands separators are parsed versus read as 0 (the default)."""
    return durations.measure_separator_impact(
        Workspace(spark, data_dir).table("trip_rows")
    )


def daily_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact daily median and tail percentiles of trip duration, which are robust to outliers."""
    return durations.compute_daily_percentiles(
        Workspace(spark, data_dir).timed_archive_trips
    )


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that took more than three times their route's median duration."""
    outliers = durations.find_route_outliers(
        Workspace(spark, data_dir).timed_archive_trips
    )
    return outliers.select(
        "file_name",
        "line_no",
        "from_station_name",
        "to_station_name",
        "seconds",
        "median_seconds",
    )


def rolling_station_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departures and average duration per station over a trailing seven-day window."""
    return stations.compute_rolling_departures(Workspace(spark, data_dir).archive_trips)


def top_three_station_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a station ranks among the three busiest."""
    return stations.find_top_station_streaks(Workspace(spark, data_dir).archive_trips)


def weekly_station_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by weekly visits and compute the week-over-week rank change."""
    return stations.compute_weekly_rank_changes(
        Workspace(spark, data_dir).archive_trips
    )


def station_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more days without trips at a station, which indicate closures or missing data."""
    return stations.find_inactivity_gaps(Workspace(spark, data_dir).archive_trips)


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's net bike flow during each day, for planning rebalancing."""
    return stations.compute_daily_balance(Workspace(spark, data_dir).archive_trips)


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the name variants that split a station's counts to its most frequent spelling."""
    return stations.find_name_variants(
        metrics.compute_station_totals(Workspace(spark, data_dir).archive_trips)
    )


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix, with each route's share and return traffic."""
    return routes.build_od_matrix(Workspace(spark, data_dir).archive_trips)


def daily_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three routes by trip count for each day."""
    return routes.get_daily_top_routes(Workspace(spark, data_dir).archive_trips)


def overlapping_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent records: trips that start before an earlier trip on the same bike has ended."""
    return fleet.find_overlapping_trips(Workspace(spark, data_dir).archive_trips)


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often bikes were moved between each pair of stations without a trip."""
    return fleet.count_relocations(Workspace(spark, data_dir).archive_trips)


def daily_peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day, for fleet sizing."""
    return fleet.compute_daily_peak_concurrency(
        Workspace(spark, data_dir).archive_trips
    )


def approx_distinct_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations, routes and bikes per day, per week and overall from materialized daily sketches."""
    daily_sketches = materialize_to_parquet(
        sketches.build_daily_sketches(Workspace(spark, data_dir).archive_trips),
        "daily-summaries",
    )
    return sketches.estimate_distinct_by_period(daily_sketches)


def approx_station_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trip duration per start station."""
    return sketches.estimate_station_quantiles(
        Workspace(spark, data_dir).timed_archive_trips
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.1% of all trips, with approximate counts."""
    return sketches.find_frequent_routes(Workspace(spark, data_dir).archive_trips)


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by PageRank over the trip graph."""
    return network.compute_station_pagerank(Workspace(spark, data_dir).archive_trips)


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into the connected components of the trip graph."""
    return network.find_station_networks(Workspace(spark, data_dir).archive_trips)


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest typical travel time from the busiest station to every reachable station."""
    workspace = Workspace(spark, data_dir)
    return network.compute_shortest_travel_times(
        workspace.timed_archive_trips,
        network.find_busiest_station(workspace.archive_trips),
    )


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stations to service zones so that most trips stay within a zone, despite cross-zone hub traffic."""
    return network.assign_service_zones(Workspace(spark, data_dir).archive_trips)
