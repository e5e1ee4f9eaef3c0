"""Graph analytics with stations as nodes and routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.analytics.durations import compute_route_medians
from spokeline.analytics.routes import count_trips_by_route
from spokeline.analytics.trips import explode_trip_endpoints
from spokeline.operators import graph
from spokeline.scratch import (
    SizedCheckpoint,
    checkpoint,
    broadcast_if_small,
    checkpoint_with_size,
)

# Stations share a zone only if traffic between them is 1.5 times that expected from their trip volumes.
ZONE_RESOLUTION = 1.5
# A station outside all districts is a hub if its visits are at least this multiple of the average.
HUB_FACTOR = 3

_DISTRICT, _HUB = "district ", "hub "


def compute_station_pagerank(
    trips: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each station's PageRank `score`, which indicates where bikes tend to end up."""
    return graph.page_rank(_edges(trips), iterations, damping).withColumnRenamed(
        "node", "station"
    )


def find_station_networks(trips: DataFrame) -> DataFrame:
    """Find each station's connected component (`network`), with its station and trip counts.

    Each component is labeled with its lexicographically smallest station name.
    """
    edges = checkpoint(_edges(trips))
    departures = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
    members = checkpoint(
        graph.connected_components(edges).join(departures, "node", "left")
    )
    totals = members.groupBy("group").agg(
        F.min("node").alias("network"),
        F.count("*").alias("network_stations"),
        F.sum("departures").alias("network_trips"),
    )
    return members.join(broadcast_if_small(totals), "group").select(
        F.col("node").alias("station"), "network", "network_stations", "network_trips"
    )


def find_busiest_station(trips: DataFrame) -> DataFrame:
    """Return the `station` with the most visits, breaking ties by name in ascending order."""
    return (
        explode_trip_endpoints(trips)
        .groupBy("station")
        .count()
        .orderBy(F.desc("count"), "station")
        .limit(1)
        .select("station")
    )


def compute_shortest_travel_times(
    timed_trips: DataFrame, origins: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Compute the shortest-path travel time and its number of `legs` from `origins` to each station.

    A leg is a route between different stations with at least `min_trips` timed trips. Its cost is their
    median duration.
    """
    one_way_trips = timed_trips.filter(
        F.col("from_station_name") != F.col("to_station_name")
    )
    edges = compute_route_medians(one_way_trips, min_trips).toDF(
        "source", "target", "cost"
    )
    return graph.shortest_paths(
        edges, origins.select(F.col("station").alias("node"))
    ).toDF("station", "seconds", "legs")


def assign_service_zones(
    trips: DataFrame, resolution: float = ZONE_RESOLUTION
) -> DataFrame:
    """Assign each station to a service `zone`, named after the zone's busiest station.

    `zone_stations` and `zone_visits` are the zone's station and visit counts. `inside_share` is the
    fraction of the station's visits from intra-zone trips, and `zone_inside_share` is the same
    fraction for the whole zone. A higher `resolution` produces smaller zones.

    Every zone is connected. Most are districts: communities whose visits are mostly from internal trips.
    A hub belongs to no district and forms its own zone, flagged `is_hub_zone`, together with stations
    served only by hubs.
    """
    edges = checkpoint(_edges(trips))
    groups = checkpoint_with_size(
        graph.attach_to_groups(edges, _find_communities_and_hubs(edges, resolution))
    )
    stations = _count_visits_by_group(edges, groups)
    totals = stations.groupBy("group").agg(
        F.min(F.struct(-F.col("visits"), "station"))["station"].alias("zone"),
        F.count("*").alias("zone_stations"),
        F.sum("visits").alias("zone_visits"),
        (F.sum("inside") / F.sum("visits")).alias("zone_inside_share"),
        F.bool_or(F.col("group").startswith(_HUB)).alias("is_hub_zone"),
    )
    return stations.join(broadcast_if_small(totals), "group").select(
        "station",
        "zone",
        "visits",
        (F.col("inside") / F.col("visits")).alias("inside_share"),
        "zone_stations",
        "zone_visits",
        "zone_inside_share",
        "is_hub_zone",
    )


def _find_communities_and_hubs(edges: DataFrame, resolution: float) -> DataFrame:
    """Return all stations of communities with mostly internal visits, and only the hubs of the others.

    Those other communities form around hubs from stations that only incidentally share trips with them.
    """
    stations = _count_visits_by_group(
        edges, checkpoint_with_size(graph.detect_communities(edges, resolution))
    )
    communities = stations.groupBy("group").agg(
        F.expr("2 * sum(inside) > sum(visits) AS is_district"),
        F.expr("min(struct(-visits, station)).station AS busiest"),
    )
    meets_hub_threshold = (
        F.col("visits") >= HUB_FACTOR * stations.agg(F.avg("visits")).scalar()
    )
    group = F.expr(f"IF(is_district, '{_DISTRICT}' || group, '{_HUB}' || station)")
    return (
        stations.join(broadcast_if_small(communities), "group")
        .filter(F.expr("is_district OR station = busiest") | meets_hub_threshold)
        .select(
            F.col("station").alias("node"),
            group.alias("group"),
            F.col("is_district").alias("priority"),
        )
    )


def _count_visits_by_group(edges: DataFrame, groups: SizedCheckpoint) -> DataFrame:
    """Count total `visits` and intra-group visits (`inside`) per `station` and `group`."""
    internal_weight = F.when(
        F.col("source_group") == F.col("target_group"), F.col("weight")
    ).otherwise(0)
    endpoints = F.stack(
        F.lit(2), "source", "source_group", "target", "target_group"
    ).alias("station", "group")
    for endpoint in ("source", "target"):
        edges = edges.join(
            groups.hinted(
                groups.rows.selectExpr(
                    f"node AS {endpoint}", f"group AS {endpoint}_group"
                )
            ),
            endpoint,
        )
    return checkpoint(
        edges.select(endpoints, "weight", internal_weight.alias("inside"))
        .groupBy("station", "group")
        .agg(F.sum("weight").alias("visits"), F.sum("inside").alias("inside"))
    )


def _edges(trips: DataFrame) -> DataFrame:
    return count_trips_by_route(trips).toDF("source", "target", "weight")
