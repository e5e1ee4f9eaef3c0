"""Cluster stations by their hourly departure profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.scratch import checkpoint, checkpoint_with_size

_HOURS = range(24)
_MAX_FIT_ATTEMPTS = 10


def compute_hourly_profiles(trips: DataFrame, min_departures: int = 50) -> DataFrame:
    """Return a `profile` of 24 hourly departure shares for each station with at least `min_departures`."""
    hourly_counts = trips.groupBy(
        F.col("from_station_name").alias("station"), F.hour("event_time").alias("hour")
    ).count()
    shares = [
        F.sum(F.when(F.col("hour") == hour, F.col("count")).otherwise(0))
        / F.sum("count")
        for hour in _HOURS
    ]
    return (
        hourly_counts.groupBy("station")
        .agg(F.sum("count").alias("departures"), F.array(*shares).alias("profile"))
        .filter(F.col("departures") >= min_departures)
    )


def cluster_stations_by_usage(
    trips: DataFrame, num_clusters: int = 4, min_departures: int = 50, seed: int = 1
) -> DataFrame:
    """Return each station's k-means `cluster` and the Euclidean `distance` from its profile to the centroid."""
    profiles = checkpoint_with_size(compute_hourly_profiles(trips, min_departures))
    if profiles.row_count:
        features_df = profiles.rows.withColumn("features", array_to_vector("profile"))
        assignments = checkpoint(
            _fit_kmeans(features_df, num_clusters, seed)
            .transform(features_df)
            .drop("features")
        )
    else:
        assignments = profiles.rows.withColumn("cluster", F.lit(0))

    centroids = assignments.groupBy("cluster").agg(
        F.array(*[F.avg(F.col("profile")[h]) for h in _HOURS]).alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # The centroids are safe to broadcast: one row per cluster.
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "station", "departures", "cluster", distance.alias("distance")
    )


def _fit_kmeans(features_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    # Only the row solver handles fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=num_clusters, maxIter=100, tol=1e-6, solver="row", predictionCol="cluster"
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == num_clusters
            or num_nonempty == features_df.select("profile").distinct().count()
        ):
            break
    return model
