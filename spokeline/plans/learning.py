"""Queries that train a model on the archive's earlier trips and apply it to the later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.analytics.metrics import count_station_departures
from spokeline.analytics.trips import normalize_rider_type
from spokeline.models import demand, rhythm
from spokeline.models.duration import DurationModel
from spokeline.models.rider_type import RiderTypeModel
from spokeline.plans.workspace import Workspace

HISTORY_START = date(2025, 7, 1)
# Models are trained only on trips before this date.
CUTOFF_DATE = date(2025, 9, 17)


def trip_duration_model(
    spark: SparkSession, data_dir: str, cut: date = CUTOFF_DATE
) -> DataFrame:
    """Return the actual and predicted duration of each timed trip on or after the cutoff date."""
    timed_trips = Workspace(spark, data_dir).timed_archive_trips
    is_training = F.col("date") < cut.isoformat()
    predictions = DurationModel.fit(timed_trips.filter(is_training)).predict(
        timed_trips.filter(~is_training)
    )
    return predictions.select("file_name", "line_no", "seconds", "predicted_seconds")


def station_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: date = HISTORY_START,
    cut: date = CUTOFF_DATE,
) -> DataFrame:
    """Return forecast and actual departures per station for the two weeks starting on the cutoff date."""
    return demand.backtest(
        count_station_departures(Workspace(spark, data_dir).archive_trips),
        history_start,
        cut,
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by time-of-day usage, such as morning, midday, evening and night."""
    return rhythm.cluster_stations_by_usage(Workspace(spark, data_dir).archive_trips)


def usertype_classifier(
    spark: SparkSession, data_dir: str, cut: date = CUTOFF_DATE
) -> DataFrame:
    """Predict the visitor probability for each trip that is unlabelled or dated on or after the cutoff."""
    trips = Workspace(spark, data_dir).archive_trips_without_commas
    is_training = normalize_rider_type().isNotNull() & (F.col("date") < cut.isoformat())
    predictions = RiderTypeModel.fit(trips.filter(is_training)).predict(
        trips.filter(~is_training)
    )
    return predictions.select(
        "file_name",
        "line_no",
        normalize_rider_type().alias("label"),
        "visitor_probability",
    )
