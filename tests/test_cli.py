"""Tests for the CLI, run in-process with the shared Spark session."""

import pytest

from spokeline.cli import main
from tests.helpers import GOLDEN_CSV


@pytest.fixture
def run(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "trips.csv").write_text(GOLDEN_CSV)

    def run_command(line, status=0):
        assert main(line.replace("HERE", str(tmp_path)).split()) == status
        return "".join(capsys.readouterr())

    return run_command


def test_ingest_stream_and_backfill(run):
    assert "Events sent: 10" in run("ingest HERE/in --topics-dir HERE/t")
    run(
        "daily-metrics --topics-dir HERE/t --progress-dir HERE/p --trip-count-topic counts"
    )
    counts = run("topic counts --topics-dir HERE/t")
    assert (
        '{"date":"2019-10-01","trip_count":6}' in counts and "2019-10-03" not in counts
    )
    run("backfill --topics-dir HERE/t --trip-count-topic counts")
    assert "2019-10-03" in run("topic counts --topics-dir HERE/t")


def test_watched_files_populate_feed_and_live_table(run, namespace):
    stream_args = "--topics-dir HERE/t --progress-dir HERE/p"
    run(f"watch HERE/in {stream_args}")
    run(f"feed distinct-day-totals {stream_args}")
    assert '"trip_count":6' in run(
        "topic trip-distinct-totals-by-day --topics-dir HERE/t"
    )
    assert "blank_field" in run(
        f"live-table trips {stream_args} --namespace {namespace.name}"
    )
    run(f"compact landed --namespace {namespace.name}")
    run(
        f"partitioned-metrics {stream_args} --namespace {namespace.name} --date-partitions 1"
    )
    assert '{"date":"2019-10-02","trip_count":2}' in run(
        "topic trip-count-by-day --topics-dir HERE/t"
    )


def test_table_commands(run, namespace, awkward_dir):
    assert "108.67" in run(
        f"trip-table refresh-daily HERE/in --namespace {namespace.name}"
    )
    assert "O'Neil" in run(
        f"customers rebuild {awkward_dir}/customer_rows.parquet --namespace {namespace.name}"
    )


def test_named_queries_can_be_listed_and_saved(spark, run, awkward_dir, tmp_path):
    assert "daily_trip_count: Each day's number of trips." in run("queries")
    run(f"query daily_trip_count --data {awkward_dir} --output HERE/out")
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["date", "trip_count"]


def test_missing_input_exits_with_error(run):
    assert "Input not found" in run(
        "ingest HERE/absent.csv --topics-dir HERE/t", status=1
    )
