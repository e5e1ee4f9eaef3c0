"""Tests for model accuracy on holdout data and for data leakage."""

from datetime import date
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokeline.models.duration import DurationModel
from spokeline.models.rhythm import compute_hourly_profiles, cluster_stations_by_usage
from spokeline.models.rider_type import RiderTypeModel
from spokeline.plans import learning
from spokeline.plans.workspace import Workspace
from tests.helpers import run_duckdb, create_df


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.1")


def write_data_with_modified_later_trips(spark, data_dir, output_dir, **overrides):
    trips_df = Workspace(spark, data_dir).table("trip_rows")
    is_holdout = F.col("start_time") >= learning.CUTOFF_DATE.isoformat()
    modified_df = trips_df.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    modified_df.write.parquet(str(output_dir / "trip_rows.parquet"))
    return str(output_dir)


def collect_last_column_by_key(df):
    return {row[:2]: row[-1] for row in df.collect()}


def test_duration_model_outperforms_median_baseline(spark, sample_dir):
    sql = "SELECT median(seconds) FROM ({{archive_trips}}) WHERE seconds > 0 AND date < '2025-09-17'"
    ((training_median,),) = run_duckdb(sample_dir, sql)[1]
    rows = learning.trip_duration_model(spark, sample_dir).collect()
    median_abs_error = median(abs(row.seconds - row.predicted_seconds) for row in rows)
    assert median_abs_error <= 0.9 * median(
        abs(row.seconds - training_median) for row in rows
    )


def test_duration_model_fits_long_routes_and_ignores_outliers(spark):
    routes = (
        [("A", "B", 600.0)] * 60
        + [("A", "B", 1e6)] * 10
        + [("C", "D", 8 * 3600.0)] * 30
    )
    rows = [("2024-01-01 08:00:00", "member", *route) for route in routes]
    schema = "event_time TIMESTAMP, usertype STRING, from_station_name STRING, to_station_name STRING, seconds DOUBLE"
    trips_df = create_df(spark, rows, schema)
    predicted = dict(
        DurationModel.fit(trips_df)
        .predict(trips_df)
        .select("from_station_name", "predicted_seconds")
        .collect()
    )
    assert predicted == pytest.approx({"A": 600, "C": 8 * 3600}, rel=0.03)


def test_holdout_durations_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    before = collect_last_column_by_key(
        learning.trip_duration_model(spark, awkward_dir)
    )
    modified_dir = write_data_with_modified_later_trips(
        spark, awkward_dir, tmp_path, tripduration="5.0", end_time=""
    )
    after = collect_last_column_by_key(
        learning.trip_duration_model(spark, modified_dir)
    )
    assert before and all(seconds > 0 for seconds in before.values())
    assert {trip_key: after[trip_key] for trip_key in before} == pytest.approx(before)


def test_forecast_outperforms_daily_mean_baseline(spark, sample_dir):
    rows = learning.station_demand_forecast(spark, sample_dir).collect()
    _, expected = run_duckdb(
        sample_dir,
        """WITH trips AS (SELECT from_station_name AS station, date FROM ({{archive_trips}})),
           history AS (SELECT station, count(*) / 78 AS baseline FROM trips
                       WHERE date BETWEEN '2025-07-01' AND '2025-09-16' GROUP BY 1),
           grid AS (SELECT *, '2025-09-' || unnest(range(17, 31)) AS date FROM history)
           SELECT station, date, count(trips.date), baseline
           FROM grid LEFT JOIN trips USING (station, date) GROUP BY ALL""",
    )
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert min(row.forecast for row in rows) >= 0
    mean_abs_error = mean(abs(row.departures - row.forecast) for row in rows)
    assert mean_abs_error < mean(abs(row.departures - row.baseline) for row in rows)


def test_holdout_trips_do_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    modified_dir = write_data_with_modified_later_trips(
        spark, awkward_dir, tmp_path, from_station_name="Pier"
    )
    before, after = (
        collect_last_column_by_key(learning.station_demand_forecast(spark, d))
        for d in (awkward_dir, modified_dir)
    )
    assert before and before == after


def test_rider_type_classifier_meets_auc_and_calibration_thresholds(spark, sample_dir):
    rows = learning.usertype_classifier(spark, sample_dir).collect()
    scored = pd.DataFrame([row[2:] for row in rows], columns=["label", "p"])
    assert scored.p.between(0, 1).all()
    labelled = scored.dropna()
    is_visitor = labelled.label == "visitor"
    roc_auc = (labelled.p.rank()[is_visitor].mean() - (is_visitor.sum() + 1) / 2) / (
        ~is_visitor
    ).sum()
    assert roc_auc >= 0.7
    assert labelled.p.mean() == pytest.approx(is_visitor.mean(), abs=0.02)


def test_holdout_labels_do_not_leak_into_rider_probabilities(
    spark, awkward_dir, tmp_path
):
    modified_dir = write_data_with_modified_later_trips(
        spark, awkward_dir, tmp_path, usertype="visitor", birthyear=""
    )
    before, after = (
        collect_last_column_by_key(learning.usertype_classifier(spark, d))
        for d in (awkward_dir, modified_dir)
    )
    assert before and after == pytest.approx(before)


@pytest.mark.parametrize("rider, probability", [("member", 0.0), ("visitor", 1.0)])
def test_rider_type_model_fits_single_class_data(
    spark, awkward_dir, rider, probability
):
    trips_df = Workspace(spark, awkward_dir).archive_trips.withColumn(
        "usertype", F.lit(rider)
    )
    assert {
        row.visitor_probability
        for row in RiderTypeModel.fit(trips_df).predict(trips_df).collect()
    } == {probability}


@pytest.mark.parametrize(
    "query", [learning.trip_duration_model, learning.usertype_classifier]
)
def test_unseen_stations_get_predictions_unless_training_set_is_empty(
    spark, awkward_dir, tmp_path, query
):
    modified_dir = write_data_with_modified_later_trips(
        spark, awkward_dir, tmp_path, from_station_name="new", to_station_name="newer"
    )
    assert None not in collect_last_column_by_key(query(spark, modified_dir)).values()
    assert set(
        collect_last_column_by_key(
            query(spark, awkward_dir, cut=date(1000, 1, 1))
        ).values()
    ) == {None}


def test_stations_are_assigned_to_nearest_centroid(spark, sample_dir):
    profiles_df = compute_hourly_profiles(
        Workspace(spark, sample_dir).archive_trips
    ).drop("departures")
    rows = (
        learning.station_usage_clusters(spark, sample_dir)
        .join(profiles_df, "station")
        .collect()
    )
    sql = "SELECT from_station_name, count(*) FROM ({{archive_trips}}) GROUP BY 1 HAVING count(*) >= 50"
    assert sorted(row[:2] for row in rows) == sorted(run_duckdb(sample_dir, sql)[1])

    points = np.array([row.profile for row in rows])
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    assert points.sum(axis=1) == pytest.approx(1)
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert [row.distance for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), clusters]
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95


@pytest.mark.parametrize("hours", [[8], [8, 8, 17], [8] * 200 + [9, 10, 11]])
def test_cluster_count_matches_distinct_profile_count(spark, hours):
    rows = [
        (f"s{index}", f"2024-01-01 {hour:02d}:00:00")
        for index, hour in enumerate(hours)
    ]
    clustered_df = cluster_stations_by_usage(
        create_df(spark, rows, "from_station_name STRING, event_time TIMESTAMP"),
        min_departures=1,
    )
    assert {row[2:] for row in clustered_df.collect()} == {
        (cluster, 0.0) for cluster in range(len(set(hours)))
    }
