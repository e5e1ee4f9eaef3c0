"""Route analytics. A route is an ordered origin-destination station pair, including round trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.analytics.metrics import average_duration
from spokeline.analytics.trips import ROUTE_COLUMNS
from spokeline.operators.ranking import top_n_per_group
from spokeline.scratch import checkpoint, broadcast_if_small


def count_trips_by_route(trips: DataFrame, *periods: str) -> DataFrame:
    """Compute the `trip_count` of each route, overall or per period."""
    return trips.groupBy(*periods, *ROUTE_COLUMNS).agg(F.count("*").alias("trip_count"))


def build_od_matrix(trips: DataFrame) -> DataFrame:
    """Compute each route's trip count, average duration, share of origin departures and reverse trip count."""
    origin, destination = (F.col(name) for name in ROUTE_COLUMNS)
    trip_count = F.col("trip_count")
    routes = checkpoint(average_duration(trips, *ROUTE_COLUMNS))
    departures = routes.groupBy(origin).agg(F.sum(trip_count).alias("departures"))
    bidirectional_count = F.sum(trip_count).over(
        Window.partitionBy(F.least(*ROUTE_COLUMNS), F.greatest(*ROUTE_COLUMNS))
    )
    return routes.join(broadcast_if_small(departures), "from_station_name").select(
        *ROUTE_COLUMNS,
        trip_count,
        "average_trip_duration_seconds",
        (trip_count / F.col("departures")).alias("origin_share"),
        F.when(origin == destination, trip_count)
        .otherwise(bidirectional_count - trip_count)
        .alias("reverse_trip_count"),
    )


def get_daily_top_routes(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each date's `top_n` routes by trip count, breaking ties by station names in ascending order."""
    ranked = top_n_per_group(
        count_trips_by_route(trips, "date"),
        ["date"],
        [F.desc("trip_count"), *ROUTE_COLUMNS],
        top_n,
    )
    return ranked.select("date", "rank", *ROUTE_COLUMNS, "trip_count")
