"""Tests for ingesting CSV files as events and publishing the daily results."""

import json
import re
from datetime import datetime, timedelta, timezone

import pytest

from spokeline.analytics import lateness, metrics, results
from spokeline.analytics.events import parse_trips
from spokeline.analytics.results import RESULT_TOPICS
from spokeline.jobs.end_to_end import ingest_and_analyse
from spokeline.jobs.ingest import ingest_csv, publish_archive
from spokeline.jobs.recompute import backfill, correct_late_days
from spokeline.plans.ingest import ingest_csv_to_topics, ingest_send_order
from spokeline.sources.csv_files import CsvFormat
from spokeline.sources.dataset import SCHEMAS, TRIP_CELLS, Dataset
from tests.helpers import GOLDEN_CSV, GOLDEN_DAYS, to_multiset, run_duckdb, create_df


@pytest.fixture
def golden_file(tmp_path):
    path = tmp_path / "trips.csv"
    path.write_text(GOLDEN_CSV)
    return str(path)


def test_publishes_all_records_to_both_topics_with_sequential_ids(
    spark, broker, golden_file
):
    sent_at = datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert ingest_csv(spark, golden_file, broker, clock=sent_at) == 10

    topic1_events, topic2_events = (
        dict(broker.read(topic).select("key", "value").collect())
        for topic in ("Topic1", "Topic2")
    )
    assert topic1_events == topic2_events
    assert sorted(topic1_events, key=int) == [
        str(event_id) for event_id in range(1, 11)
    ]
    assert json.loads(topic1_events["5"]) == {
        "event_id": 5,
        "timestamp": "2024-01-01T00:00:00Z",
        "payload": {
            "start_time": "2019-10-01 20:00:00",
            "tripduration": "500.0",
            "from_station_name": "D",
            "to_station_name": "",
            "note": "dropped from every metric",
        },
    }


@pytest.mark.parametrize("cap, sent, valid", [(5, 5, 4), (99, 10, 9), (-1, 10, 9)])
def test_max_records_counts_valid_and_invalid_records(
    spark, broker, golden_file, cap, sent, valid
):
    assert ingest_csv(spark, golden_file, broker, ["trips"], max_records=cap) == sent
    assert parse_trips(broker.read("trips")).count() == valid
    assert re.fullmatch(
        r"[\d-]{10}T[\d:]{8}Z",
        json.loads(broker.read("trips").first().value)["timestamp"],
    )


def test_missing_input_fails_before_publishing(spark, broker, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_csv(spark, str(tmp_path / "absent.csv"), broker)
    assert not (tmp_path / "topics").exists()


def test_header_only_file_publishes_no_events(spark, broker, tmp_path):
    (tmp_path / "empty.csv").write_text("start_time\n")
    assert ingest_csv(spark, str(tmp_path / "empty.csv"), broker) == 0
    assert broker.read("Topic1").isEmpty()


def test_event_ids_are_sequential_across_files(spark, awkward_dir, either_size):
    published_df = ingest_csv_to_topics(spark, awkward_dir)
    columns, expected = run_duckdb(
        awkward_dir,
        """SELECT topic, event_id, event_id::VARCHAR AS key, '2026-01-01T00:00:00Z' AS sent_at, payload_fields,
                  start_time, tripduration, from_station_name, to_station_name
           FROM ({{csv_records}}), (VALUES ('Topic1'), ('Topic2')) AS topics (topic)""",
    )
    assert to_multiset(published_df.select(columns)) == to_multiset(expected)
    assert published_df.select("key", "value").distinct().count() == len(expected) / 2


def test_publish_archive_serializes_null_fields_as_json_null(spark, broker):
    payload = dict.fromkeys(TRIP_CELLS)
    payload |= {
        "start_time": "2024-01-01t08:00",
        "from_station_name": " A",
        "to_station_name": "B",
    }
    archive_df = create_df(
        spark,
        [("a", 1, *[None] * len(payload)), ("a", 2, *payload.values())],
        SCHEMAS["trip_rows"],
    )
    assert publish_archive(archive_df, broker) == 1
    assert json.loads(broker.read("Topic1").first().value)["payload"] == payload


def test_archive_published_as_multiple_files_has_no_late_trips(
    spark, broker, awkward_dir, as_if_large
):
    sent_count = publish_archive(Dataset(spark, awkward_dir).table("trip_rows"), broker)
    assert len(broker.read("Topic1").inputFiles()) > 1
    assert (
        lateness.drop_late_trips(parse_trips(broker.read("Topic1"))).count()
        == sent_count
    )
    assert correct_late_days(broker, broker).isEmpty()


def test_second_ingest_is_appended_after_first(spark, awkward_dir, as_if_large):
    published_df = ingest_send_order(spark, awkward_dir)
    columns, expected = run_duckdb(
        awkward_dir,
        """WITH cells AS ({{csv_records}}),
           sent AS (SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY run, event_id) AS arrival_no, event_id,
                           CASE WHEN reject_reason IS NULL THEN date END AS date
                    FROM ({{judged}}), (VALUES ('Topic1'), ('Topic2')) AS topics (topic), range(2) AS runs (run))
           SELECT *, date < max(date) OVER (PARTITION BY topic ORDER BY arrival_no) AS late FROM sent""",
    )
    assert to_multiset(published_df.select(columns)) == to_multiset(expected)
    assert published_df.select(
        "topic", "partition_no", "log_offset"
    ).dropna().distinct().count() == len(expected)


def test_end_to_end_pipeline_handles_multi_line_fields(spark, broker, job, tmp_path):
    (tmp_path / "trips.csv").write_text(
        GOLDEN_CSV.replace("plain", '"pasted:\n2019-10-01 09:00:00,5,X,Y"')
    )
    daily_df = ingest_and_analyse(
        spark,
        str(tmp_path / "trips.csv"),
        broker,
        job,
        csv_format=CsvFormat(multi_line=True),
    )
    assert to_multiset(daily_df) == to_multiset(GOLDEN_DAYS[:2])


def test_stream_omits_latest_day_and_backfill_corrects_results(
    spark, broker, job, golden_file
):
    assert to_multiset(
        ingest_and_analyse(spark, golden_file, broker, job)
    ) == to_multiset(GOLDEN_DAYS[:2])
    first_day_messages = (
        broker.read(*RESULT_TOPICS).filter("key = '2019-10-01'").collect()
    )
    top_stations = [
        {"station": station, "trip_count": visits}
        for station, visits in (("A", 6), ("B", 3), ("C", 2))
    ]
    assert {
        message.topic: json.loads(message.value) for message in first_day_messages
    } == {
        "trip-avg-duration-by-day": {
            "date": "2019-10-01",
            "average_trip_duration_seconds": 108.67,
            "trip_count": 6,
        },
        "trip-count-by-day": {"date": "2019-10-01", "trip_count": 6},
        "trip-top-start-station-by-day": {
            "date": "2019-10-01",
            "station": "A",
            "trip_count": 3,
        },
        "trip-top3-stations-by-day": {
            "date": "2019-10-01",
            "top_3_stations": top_stations,
        },
    }

    backfill(broker, broker, thousands_separator=",")
    corrected = [(*GOLDEN_DAYS[0][:2], 314.33, *GOLDEN_DAYS[0][3:]), *GOLDEN_DAYS[1:]]
    assert to_multiset(
        metrics.flatten(results.assemble_daily_results(broker.read(*RESULT_TOPICS)))
    ) == to_multiset(corrected)
