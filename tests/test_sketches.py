"""Tests that sketch estimates stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right

import pytest

from spokeline.analytics import sketches
from spokeline.plans import archive
from tests.helpers import run_duckdb


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_dir


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact = run_duckdb(
        data_dir,
        """WITH trips AS (
               SELECT *, unnest(['day' || date, 'week' || date_trunc('week', event_time)::DATE, 'allall']) AS period
               FROM ({{archive_trips}}))
           SELECT period, sum(departs), count(DISTINCT station), count(DISTINCT (from_station_name, to_station_name)),
                  count(DISTINCT bikeid) FILTER (regexp_matches(bikeid, {{filled}}))
           FROM ({{ends}}) GROUP BY period""",
    )
    rows = archive.approx_distinct_by_period(spark, data_dir).collect()
    estimated = {row.grain + row.period: row[2:] for row in rows}
    assert len(estimated) == len(exact)
    for period, trip_count, *distinct_counts in exact:
        assert estimated[period][0] == trip_count
        assert list(estimated[period][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = "SELECT from_station_name, list_sort(list(seconds)) FROM ({{archive_trips}}) WHERE seconds > 0 GROUP BY 1"
    sorted_durations = dict(run_duckdb(data_dir, sql)[1])
    rows = archive.approx_station_duration_quantiles(spark, data_dir).collect()
    assert dict(row[:2] for row in rows) == {
        station: len(durations) for station, durations in sorted_durations.items()
    }
    for station, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in sorted_durations[station]
            assert (
                bisect_left(sorted_durations[station], estimate)
                <= (quantile + 0.005) * count
            )
            assert (
                bisect_right(sorted_durations[station], estimate)
                >= (quantile - 0.005) * count
            )


def assert_heavy_routes(rows, exact_counts):
    total = sum(exact_counts.values())
    assert {row[:2] for row in rows} >= {
        route
        for route, trip_count in exact_counts.items()
        if trip_count * 1000 >= total
    }
    for *route, estimate, reported_total in rows:
        assert reported_total == total
        assert exact_counts[tuple(route)] >= 0.0005 * total
        assert abs(estimate - exact_counts[tuple(route)]) <= 0.0005 * total


def test_archive_heavy_hitters_are_within_error_bounds(spark, data_dir):
    sql = "SELECT from_station_name, to_station_name, count(*) FROM ({{archive_trips}}) GROUP BY ALL"
    _, counts = run_duckdb(data_dir, sql)
    assert_heavy_routes(
        archive.approx_heavy_routes(spark, data_dir).collect(),
        {row[:2]: row[2] for row in counts},
    )


def test_heavy_hitters_at_threshold_are_detected_in_long_tail_data(spark):
    origin_expr = "CASE WHEN id % 1000 < 20 THEN id % 1000 WHEN id % 2500 = 999 THEN -1 ELSE id END"
    ids_df = spark.range(400_000, numPartitions=7)
    trips_df = ids_df.selectExpr(
        f"STRING({origin_expr}) AS from_station_name", "'B' AS to_station_name"
    )
    exact_counts = {
        row[:2]: row[2]
        for row in trips_df.groupBy(*trips_df.columns)
        .count()
        .filter("count > 1")
        .collect()
    }
    exact_counts |= {
        (str(index), "rare"): 1 for index in range(400_000 - sum(exact_counts.values()))
    }
    rows = sketches.find_frequent_routes(trips_df).collect()
    assert len(rows) == 20
    assert_heavy_routes(rows, exact_counts)
