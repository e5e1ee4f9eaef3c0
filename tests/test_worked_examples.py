"""Tests for report edge cases, using small synthetic inputs and hand-calculated results."""

from datetime import datetime

import pytest

from spokeline.plans import archive
from spokeline.sources.dataset import TRIP_CELLS
from tests.awkward import write_tables
from tests.helpers import to_multiset


def make_trip(start_time, origin="A", destination="B", seconds="60", **fields):
    start_time = start_time if " " in start_time else f"{start_time} 08:00"
    route = {"from_station_name": origin, "to_station_name": destination}
    return {"start_time": start_time, "tripduration": seconds, **route, **fields}


@pytest.fixture
def on_trips(spark, tmp_path):
    def run_query(query, *trips):
        rows = [
            ("a.csv", row_no, *map(trip.get, TRIP_CELLS))
            for row_no, trip in enumerate(trips)
        ]
        return to_multiset(query(spark, write_tables(tmp_path, trip_rows=rows)))

    return run_query


@pytest.fixture
def on_log(spark, tmp_path):
    return lambda query, *rows: to_multiset(
        query(spark, write_tables(tmp_path, trip_messages=rows))
    )


def test_period_metrics_aggregate_trips_and_weeks_start_on_monday(on_trips):
    trips = [
        make_trip("2025-08-31", "A", "A", "10"),
        make_trip("2025-09-07", "C", "D", "x"),
    ]
    trips += [make_trip("2025-09-01", "B", "C", "20")] * 2
    august = (1, 10.0, "A", 1, "A", 2, None, None, None, None)
    september = (3, 13.33, "B", 2, "C", 3, "B", 2, "D", 1)
    assert on_trips(archive.period_metrics, *trips) == to_multiset(
        [
            ("week", "2025-08-25", *august),
            ("month", "2025-08", *august),
            ("week", "2025-09-01", *september),
            ("month", "2025-09", *september),
            ("all", "all", 4, 12.5, "B", 2, "C", 3, "A", 2, "B", 2),
        ]
    )


def test_demand_profile_includes_all_subtotals_and_uses_iso_weekdays(on_trips):
    trips = make_trip("2025-08-31 23:59", seconds="10", usertype="Member"), make_trip(
        "2025-08-31 23:00", usertype="member"
    )
    assert on_trips(archive.hourly_demand_profile, *trips) == to_multiset(
        (rider_type, weekday, hour, *totals)
        for rider_type, totals in {
            "other": (1, 10.0),
            "member": (1, 60.0),
            "all": (2, 35.0),
        }.items()
        for weekday, hour in [(7, 23), (7, -1), (-1, 23), (-1, -1)]
    )


def test_rolling_week_spans_seven_calendar_days(on_trips):
    trips = (
        *[make_trip("2025-09-01", seconds="10")] * 2,
        make_trip("2025-09-07", seconds="40"),
        make_trip("2025-09-08", seconds="50"),
    )
    assert on_trips(archive.rolling_station_week, *trips) == to_multiset(
        [
            ("A", "2025-09-01", 2, 2, 10.0),
            ("A", "2025-09-07", 1, 3, 20.0),
            ("A", "2025-09-08", 1, 2, 45.0),
        ]
    )


def test_streak_ends_on_day_without_trips_or_outside_top_three(on_trips):
    trips = (
        make_trip("2025-09-01", "D", "D"),
        make_trip("2025-09-01", "A", "D"),
        make_trip("2025-09-02"),
        make_trip("2025-09-02", "C", "D"),
    )
    assert on_trips(
        archive.top_three_station_streaks, *trips, make_trip("2025-09-04", "A", "A")
    ) == to_multiset(
        [
            ("D", "2025-09-01", "2025-09-01", 1, 1),
            ("A", "2025-09-01", "2025-09-02", 2, 1),
            ("B", "2025-09-02", "2025-09-02", 1, 0),
            ("C", "2025-09-02", "2025-09-02", 1, 0),
            ("A", "2025-09-04", "2025-09-04", 1, 1),
        ]
    )


def test_ranks_are_compared_only_with_previous_calendar_week(on_trips):
    trips = (
        make_trip("2025-09-07"),
        make_trip("2025-09-08", "B", "B"),
        make_trip("2025-09-15"),
    )
    assert on_trips(archive.weekly_station_rank_changes, *trips) == to_multiset(
        [
            ("2025-09-01", "A", 1, 1, None, None),
            ("2025-09-01", "B", 1, 2, None, None),
            ("2025-09-08", "B", 2, 1, 2, 1),
            ("2025-09-15", "A", 1, 1, None, None),
            ("2025-09-15", "B", 1, 2, 1, -1),
        ]
    )


def test_inactivity_gap_requires_at_least_three_days_between_active_dates(on_trips):
    trips = (
        make_trip("2025-09-01", "A", "C"),
        make_trip("2025-09-04", "B", "A"),
        make_trip("2025-09-08", "A", "A"),
    )
    assert on_trips(archive.station_silences, *trips) == to_multiset(
        [("A", "2025-09-05", "2025-09-07", 3)]
    )


def test_round_trip_counts_as_its_own_reverse_route(on_trips):
    routes = [
        ("A", "B", "1"),
        ("A", "B", "2"),
        ("A", "A", "5"),
        ("A", "C", "x"),
        ("B", "A", "7"),
    ]
    assert on_trips(
        archive.route_matrix, *[make_trip("2025-09-01", *route) for route in routes]
    ) == to_multiset(
        [
            ("A", "B", 2, 1.5, 0.5, 1),
            ("A", "A", 1, 5.0, 0.25, 1),
            ("A", "C", 1, 0.0, 0.25, 0),
            ("B", "A", 1, 7.0, 1.0, 2),
        ]
    )


def test_relocations_require_distinct_non_blank_station_ids(on_trips):
    rides = [
        ("7", "0", "1"),
        ("7", "2", "1"),
        ("7", "2", " "),
        ("7", "3", "4"),
        ("7", "4", "5"),
        ("7", "05", "6"),
    ]
    rides += [("8", "9", "1"), ("8", "2", "9"), ("", "0", "1"), ("", "2", "3")]
    trips = [
        make_trip(
            "2025-09-01", bikeid=bike_id, from_station_id=from_id, to_station_id=to_id
        )
        for bike_id, from_id, to_id in rides
    ]
    assert on_trips(archive.bike_relocations, *trips) == to_multiset(
        [("1", "2", 3, 2), ("5", "05", 1, 1)]
    )


def test_adjacent_trips_do_not_overlap_and_concurrency_can_peak_at_midnight(on_trips):
    intervals = [
        ("01 08:00", "01 09:00"),
        ("01 09:00", "02 01:00"),
        ("01 23:00", "02 02:00"),
        ("02 02:00", "02 03:00"),
    ]
    intervals.append(("03 08:00", "03 08:00"))
    trips = [
        make_trip(f"2025-09-{start}", end_time=f"2025-09-{end}")
        for start, end in intervals
    ]
    assert on_trips(archive.daily_peak_concurrent_trips, *trips) == to_multiset(
        [
            ("2025-09-01", 2, datetime(2025, 9, 1, 23)),
            ("2025-09-02", 2, datetime(2025, 9, 2)),
        ]
    )
