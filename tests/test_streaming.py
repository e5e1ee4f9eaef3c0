"""Streaming tests for late trips, restarts, retries and failures, using synthetic events."""

from collections import Counter
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spokeline.analytics import lateness, results
from spokeline.analytics.events import decode_events, parse_trips
from spokeline.analytics.results import RESULT_TOPICS
from spokeline.functions.key_hash import partition_for_key
from spokeline.plans import sql, streams
from spokeline.sources.csv_files import CsvFormat
from spokeline.sources.dataset import Dataset
from spokeline.sources.topics import FolderBroker
from spokeline.streaming import activity, daily, mirror
from spokeline.streaming.csv_ingest import watch_folder
from spokeline.streaming.daily import LATE_TRIPS
from spokeline.streaming.live_tables import (
    BikePositions,
    TripLandingTables,
    StationTotals,
)
from spokeline.streaming.partitioned import PartitionedDailyMetrics
from spokeline.streaming.replay import replay_deliveries
from spokeline.streaming.runtime import StreamJob
from spokeline.streaming.supervisor import LiveDailyMetrics
from tests.helpers import (
    to_multiset,
    run_duckdb,
    event,
    create_df,
    publish_messages,
    write_files,
)


@dataclass
class FailAfterWriteSink:
    """A sink that simulates lost acknowledgements by raising after the first `failures` writes of each batch."""

    broker: FolderBroker
    failures: int
    attempts: Counter = field(default_factory=Counter)

    def publish(self, messages_df, batch=None):
        self.broker.publish(messages_df, batch)
        self.attempts[batch] += 1
        if self.attempts[batch] <= self.failures:
            raise OSError("made-up failure")


def read_published_results(broker, topic, *columns):
    return to_multiset(
        results.decode_result_entries(broker.read(topic)).select("date", *columns)
    )


def delete_last_checkpoint_commit(spark, job):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(job.folder(spark)) / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_daily_metrics_restores_state_on_restart_and_drops_late_trips(broker, job):
    def publish_and_run(*events):
        publish_messages(broker, *events)
        query = daily.daily_metrics(broker, broker, job)
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            events
        )
        return read_published_results(
            broker, RESULT_TOPICS.top_stations, "station", "trip_count"
        )

    first_day = [("2019-10-01", "A", 3), ("2019-10-01", "B", 1)]
    both_days = [*first_day, ("2019-10-02", "C", 1), ("2019-10-02", "D", 1)]
    publish_messages(broker, event("2030-01-01 00:00"), topic="Topic2")
    assert not publish_and_run(event("2019-10-01 10:00", "A", "A"), "not json", None)
    assert publish_and_run(
        event("2019-10-01 09:00", "A", "B"), event("2019-10-02 00:00", "C", "D")
    ) == to_multiset(first_day)
    assert publish_and_run(
        event("2019-10-01 12:00", "L", "L"), event("2019-10-03 00:00", "C", "D")
    ) == to_multiset(both_days)
    assert publish_and_run() == to_multiset(both_days)


def test_late_trips_are_dropped_in_back_to_back_micro_batches(spark, broker, job):
    publish_messages(broker, event("2019-10-01 10:00"), event("2019-10-02 10:00"))
    publish_messages(broker, *[event("2019-10-01 11:00")] * 3)
    rate_limited_broker = FolderBroker(spark, broker.root, batch_bytes=1)
    query = daily.daily_metrics(rate_limited_broker, broker, job, late_feed=LATE_TRIPS)
    query.awaitTermination()
    assert [progress.numInputRows > 0 for progress in query.recentProgress[:2]] == [
        True,
        True,
    ]
    assert read_published_results(
        broker, RESULT_TOPICS.trip_count, "trip_count"
    ) == to_multiset([("2019-10-01", 1)])
    assert to_multiset(LATE_TRIPS.read(broker)) == to_multiset([("2019-10-01", 1, 3)])
    assert len(query.lastProgress.sources) == 1
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics


def test_late_trip_counts_are_exact_for_many_dates_after_failed_write(
    spark, broker, job
):
    publish_messages(broker, event("2019-10-02 10:00"))
    daily.daily_metrics(broker, broker, job).awaitTermination()
    dates = [
        f"{datetime(1950, 1, 1) + timedelta(days=day):%Y-%m-%d}"
        for day in range(20_000)
    ]
    publish_messages(broker, *[event(f"{date} 08:00") for date in [*dates, dates[0]]])
    failing_sink = MagicMock(**{"publish.side_effect": OSError("made-up failure")})
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        daily.daily_metrics(
            broker, failing_sink, job, late_feed=LATE_TRIPS
        ).awaitTermination()
    daily.daily_metrics(broker, broker, job, late_feed=LATE_TRIPS).awaitTermination()
    assert dict(LATE_TRIPS.read(broker).drop("batch").collect()) == dict.fromkeys(
        dates, 1
    ) | {dates[0]: 2}


def test_partition_for_key_matches_kafka_partitioner(spark):
    dates_df = create_df(
        spark, [(f"2025-11-0{day}",) for day in range(1, 7)], "key STRING"
    )
    assert [
        row[0] for row in dates_df.select(partition_for_key(F.col("key"), 2)).collect()
    ] == [1, 0, 0, 1, 1, 0]
    hashes = {
        "21": -973932308,
        "foobar": -790332482,
        "a-little-bit-long-string": -985981536,
        "abc": 479470107,
    }
    keys_df = create_df(spark, [(key,) for key in hashes], "key STRING")
    actual = keys_df.select("key", partition_for_key(F.col("key"), 2**31)).collect()
    assert dict(actual) == {
        key: hash_value & 0x7FFFFFFF for key, hash_value in hashes.items()
    }


def test_future_trip_finalizes_days_only_in_its_own_partition(
    spark, broker, job, namespace
):
    stream = PartitionedDailyMetrics(namespace)

    def publish_and_run(*days):
        rows = [
            ("Topic1", "1", event(f"2025-11-{day:02d} 08:00"), sequence_no)
            for sequence_no, day in enumerate(days)
        ]
        broker.publish(
            create_df(
                spark,
                rows,
                "topic STRING, key STRING, value STRING, sequence_no BIGINT",
            )
        )
        stream.follow(broker, broker, job).awaitTermination()
        return read_published_results(broker, RESULT_TOPICS.trip_count, "trip_count")

    # Days 1, 4 and 5 share one partition, and days 2, 3 and 6 the other.
    assert publish_and_run(1, 2, 6, 3, 1) == to_multiset([("2025-11-02", 1)])
    expected = to_multiset([("2025-11-02", 1), ("2025-11-01", 3), ("2025-11-04", 1)])
    assert publish_and_run(1, 2, 4, 1, 5) == expected
    delete_last_checkpoint_commit(spark, job)
    assert publish_and_run() == expected


def test_retried_batch_does_not_duplicate_stored_totals(spark, broker, job, namespace):
    rows = [
        ("Topic1", "1", event(f"2025-11-0{day} 08:00"), sequence_no)
        for sequence_no, day in enumerate([2, 2, 6, 3])
    ]
    broker.publish(
        create_df(
            spark, rows, "topic STRING, key STRING, value STRING, sequence_no BIGINT"
        )
    )
    stream = PartitionedDailyMetrics(namespace, name="totals")
    stream.follow(broker, broker, job).awaitTermination()
    delete_last_checkpoint_commit(spark, job)
    stream.follow(broker, broker, job).awaitTermination()
    departures_df = (
        spark.table(f"{namespace.identifier}.totals").groupBy("date").sum("departures")
    )
    assert to_multiset(departures_df) == to_multiset(
        [("2025-11-02", 2), ("2025-11-06", 1)]
    )
    assert read_published_results(
        broker, RESULT_TOPICS.trip_count, "trip_count"
    ) == to_multiset([("2025-11-02", 2)])


def test_partitioned_daily_metrics_match_running_max_reference_on_sample_log(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    trips_df = parse_trips(Dataset(spark, data_dir).clock_log.read("Topic1")).orderBy(
        *lateness.ARRIVAL_ORDER_COLUMNS
    )
    max_dates, on_time_counts = {}, Counter()
    for date, partition in trips_df.select(
        "date", partition_for_key(F.col("date"), 2)
    ).collect():
        max_dates[partition] = max(date, max_dates.get(partition, date))
        on_time_counts[date, partition] += date == max_dates[partition]
    expected = [
        (*key, count)
        for key, count in on_time_counts.items()
        if count and key[0] not in max_dates.values()
    ]
    counts_df = streams.stream_daily_metrics_per_partition(spark, data_dir).filter(
        f"topic = '{RESULT_TOPICS.trip_count}'"
    )
    assert expected and to_multiset(
        counts_df.select("date", "date_partition", "trip_count")
    ) == to_multiset(expected)


def test_sliding_top_stations_are_published_once_across_restart(broker, job):
    for events in (
        [("08:00", "A", "A"), ("08:59:59.999", "C", "B")],
        [("09:00", "B", "B"), ("10:00", "D", "D")],
    ):
        publish_messages(
            broker, *[event(f"2019-10-01 {time}", *route) for time, *route in events]
        )
        activity.publish_sliding_top_stations(broker, broker, job).awaitTermination()
    top_stations_df = activity.SLIDING_TOP_STATIONS.read(broker).withColumn(
        "window_start", F.hour("window_start")
    )
    assert to_multiset(top_stations_df) == to_multiset(
        [
            (6, 1, "A", 2),
            (6, 2, "B", 1),
            (6, 3, "C", 1),
            (7, 1, "B", 3),
            (7, 2, "A", 2),
            (7, 3, "C", 1),
        ]
    )


def test_surge_accumulates_across_restart_and_triggers_at_twice_baseline(
    spark, broker, job
):
    baseline_df = create_df(
        spark, [("A", 1.5), ("B", 1.01)], "station STRING, usual_departures DOUBLE"
    )
    for day, origins in (("01", "AABN"), ("01", "ABNN"), ("02", "AAAA")):
        publish_messages(
            broker, *[event(f"2019-10-{day} 08:00", origin) for origin in origins]
        )
        daily.publish_station_surges(
            broker, broker, job, baseline_df
        ).awaitTermination()
    assert to_multiset(daily.SURGES.read(broker)) == to_multiset(
        [("2019-10-01", "A", 3, 1.5)]
    )


def test_bike_position_batches_are_appended_then_compacted(
    spark, broker, job, namespace, tmp_path
):
    positions = BikePositions(namespace, fan_in=3)
    table, files = positions.increments.table, []
    for hour in range(4):
        publish_messages(
            broker,
            *[
                event(f"2019-10-01 0{hour}:00", "A", f"S{hour}", bikeid=str(bike_id))
                for bike_id in range(100)
            ],
        )
        positions.follow(broker, job).awaitTermination()
        files.append(set(table.scan().inputFiles()))
    assert (
        files[0] < files[1]
        and files[1].isdisjoint(files[2])
        and len(table.partitions()) == 2
    )
    assert to_multiset(positions.scan().select("station", "trip_count")) == {
        ("S3", 4): 100
    }
    with pytest.raises(StreamingQueryException, match="other saved progress"):
        positions.follow(broker, StreamJob("other", str(tmp_path))).awaitTermination()


def test_live_table_resumes_after_catalog_entry_is_lost(broker, job, namespace):
    for run in range(3):
        publish_messages(broker, event("2019-10-01 10:00", "A", "A"))
        totals = StationTotals(
            replace(namespace, name=f"{namespace.name}_{run}"), fan_in=2
        )
        totals.follow(broker, job).awaitTermination()
    assert to_multiset(totals.scan()) == to_multiset([("2019-10-01", "A", 3, 6)])
    assert len(list(Path(namespace.location).glob("station_totals/batch=*"))) == 2


def test_batches_from_jobs_with_same_name_do_not_collide(broker, tmp_path):
    publish_messages(broker, event("2019-10-01 10:00"), event("2019-10-02 10:00"))
    for checkpoint_dir in ("first", "second"):
        daily.publish_daily_totals(
            broker,
            broker,
            StreamJob("job", str(tmp_path / checkpoint_dir)),
            "0 seconds",
        ).awaitTermination()
    assert to_multiset(daily.DAILY_TOTALS.read(broker)) == {("2019-10-01", 1, 60.0): 2}


def test_supervisor_recovers_and_counts_late_trips(broker, tmp_path):
    sink = FailAfterWriteSink(broker, failures=0)
    job = StreamJob("live", str(tmp_path), every="100 milliseconds")
    publish_messages(broker, event("2019-10-01 10:00"), event("2019-10-02 10:00"))
    with LiveDailyMetrics(broker, sink, job, pause_seconds=0.01) as supervisor:
        supervisor.catch_up()
        sink.failures = 2
        late_events = [event("2019-10-01 11:00")] * 3 + [event("1969-12-31 11:00")]
        publish_messages(
            broker, *late_events, event("2019-10-02 09:00"), event("2019-10-03 00:00")
        )
        supervisor.catch_up()
    assert (
        supervisor.restarts == 4
    ), "twice for the report of late trips, and twice for the day that closes"
    assert read_published_results(
        broker, RESULT_TOPICS.trip_count, "trip_count"
    ) == to_multiset([("2019-10-01", 1), ("2019-10-02", 2)])
    assert to_multiset(LATE_TRIPS.read(broker).drop("batch")) == to_multiset(
        [("2019-10-01", 3), ("1969-12-31", 1)]
    )


def test_supervisor_raises_after_max_restarts(spark, broker, job):
    publish_messages(broker, event("2019-10-01 10:00"), event("2019-10-02 10:00"))
    deadline = datetime.now() + timedelta(minutes=2)
    supervisor = LiveDailyMetrics(
        broker,
        FailAfterWriteSink(broker, failures=9),
        job,
        max_restarts=1,
        pause_seconds=0.01,
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"), supervisor:
        supervisor.run(until=lambda: datetime.now() > deadline)
    assert supervisor.restarts == 1 and not spark.streams.active


def test_retried_batch_does_not_duplicate_daily_results(spark, broker, job):
    publish_messages(broker, event("2019-10-01 10:00"), event("2019-10-02 10:00"))
    daily.daily_metrics(broker, broker, job).awaitTermination()
    delete_last_checkpoint_commit(spark, job)
    daily.daily_metrics(broker, broker, job).awaitTermination()
    assert to_multiset(broker.read(*RESULT_TOPICS).select("key")) == {
        ("2019-10-01",): 4
    }


def test_deduplication_state_is_retained_all_day_then_evicted(broker, job):
    morning = event("2019-10-01 08:00", event_id=None)
    evening = event("2019-10-01 20:00", duration="120")
    publish_messages(broker, morning, evening)
    daily.publish_distinct_daily_totals(broker, broker, job).awaitTermination()
    publish_messages(
        broker,
        morning,
        event("2019-10-01 07:00", duration="0"),
        event("2019-10-02 00:00"),
        topic="Topic2",
    )
    query = daily.publish_distinct_daily_totals(broker, broker, job)
    query.awaitTermination()
    assert to_multiset(daily.DISTINCT_DAILY_TOTALS.read(broker)) == to_multiset(
        [("2019-10-01", 3, 60.0)]
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_session_window_extends_across_restart_and_midnight(broker, job):
    for start_times in (
        ["2019-10-01 23:40"],
        ["2019-10-02 00:10", "2019-10-02 00:40:00.001"],
    ):
        publish_messages(broker, *map(event, start_times))
        activity.publish_station_sessions(broker, broker, job).awaitTermination()
    expected_session = (
        "A",
        datetime(2019, 10, 1, 23, 40),
        datetime(2019, 10, 2, 0, 10),
        2,
    )
    assert to_multiset(activity.STATION_SESSIONS.read(broker)) == to_multiset(
        [expected_session]
    )


@pytest.mark.parametrize(
    "kind, columns, expected",
    [
        (
            TripLandingTables,
            ["reject_reason", "to_station_name"],
            [(None, "B"), (None, "C"), ("bad_message", None)],
        ),
        (
            StationTotals,
            ["station", "departures", "visits"],
            [("A", 2, 2), ("B", 0, 1), ("C", 0, 1)],
        ),
        (BikePositions, ["bikeid", "station", "trip_count"], [("7", "B", 2)]),
    ],
)
def test_live_table_batch_retry_is_idempotent(
    spark, broker, job, namespace, kind, columns, expected
):
    table = kind(namespace)
    publish_messages(broker, event("2019-10-01 10:00", "A", "B", bikeid="7"))
    table.follow(broker, job).awaitTermination()
    publish_messages(broker, event("2019-10-01 09:00", "A", "C", bikeid=7), "not json")
    table.follow(broker, job).awaitTermination()
    delete_last_checkpoint_commit(spark, job)
    retry_query = table.follow(broker, job)
    retry_query.awaitTermination()
    assert (
        retry_query.recentProgress[0].batchId == 1
        and "addBatch" in retry_query.recentProgress[0].durationMs
    )
    assert to_multiset(table.scan().select(columns)) == to_multiset(expected)


def test_mirror_alerts_are_independent_of_batch_boundaries(
    spark, awkward_dir, broker, job
):
    cutoffs = [
        datetime(2025, 11, 9) + timedelta(seconds=seconds)
        for seconds in (0.5, 60.5, 121, 900_000)
    ]
    for _ in replay_deliveries(
        Dataset(spark, awkward_dir).log, broker, cutoffs, ["Topic1", "Topic2"]
    ):
        mirror.start_mirror_check(broker, broker, job).awaitTermination()
    delete_last_checkpoint_commit(spark, job)
    query = mirror.start_mirror_check(broker, broker, job)
    query.awaitTermination()
    assert to_multiset(mirror.MIRROR_ALERTS.read(broker)) == to_multiset(
        run_duckdb(awkward_dir, sql.get_query_sql("stream_mirror_check"))[1]
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal < 20


def test_mirror_check_one_minute_deadline_is_inclusive(spark, broker, job):
    def publish_and_get_alert_keys(*messages):
        rows = [
            (topic, key, "v", datetime(2025, 1, 1) + timedelta(seconds=seconds))
            for topic, key, seconds in messages
        ]
        broker.publish(
            create_df(
                spark,
                rows,
                "topic STRING, key STRING, value STRING, appended_at TIMESTAMP",
            )
        )
        mirror.start_mirror_check(broker, broker, job).awaitTermination()
        return sorted(row.key for row in mirror.MIRROR_ALERTS.read(broker).collect())

    boundary_messages = [
        ("Topic1", "lost", 0),
        ("Topic1", "slow", 0),
        ("Topic1", "x", 60),
        ("Topic2", "x", 60),
    ]
    assert publish_and_get_alert_keys(*boundary_messages) == []
    assert publish_and_get_alert_keys(
        ("Topic2", "slow", 60), ("Topic1", "x", 60.001), ("Topic2", "x", 60.001)
    ) == ["lost"]


def test_mirror_check_state_stays_bounded_with_hot_key(spark, broker, job):
    log_df = spark.range(6000).selectExpr(
        "explode(array('Topic1', 'Topic2')) AS topic",
        "IF(id % 3 = 0, 'hot', STRING(id)) AS key",
        "'v' AS value",
        "timestamp_seconds(1700000000 + id) AS appended_at",
    )
    broker.publish(log_df)
    query = mirror.start_mirror_check(broker, broker, job)
    query.awaitTermination()
    assert mirror.MIRROR_ALERTS.read(broker).isEmpty()
    assert query.lastProgress.stateOperators[0].numRowsTotal < 200


def test_no_alerts_are_emitted_while_mirror_topic_is_empty(
    spark, awkward_dir, broker, job
):
    next(replay_deliveries(Dataset(spark, awkward_dir).log, broker, cuts=[]))
    mirror.start_mirror_check(broker, broker, job).awaitTermination()
    assert mirror.MIRROR_ALERTS.read(broker).isEmpty()


def test_watch_folder_publishes_each_file_once(spark, broker, job, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, text in [
        ("b.csv", "note\nx\n\ny\n"),
        ("empty.csv", ""),
        ("a.csv", "other,note\n1,z"),
    ]:
        (input_dir / name).write_text(text)
        watch_folder(spark, str(input_dir), broker, job).awaitTermination()
    delete_last_checkpoint_commit(spark, job)
    watch_folder(spark, str(input_dir), broker, job).awaitTermination()
    for topic in ("Topic1", "Topic2"):
        events_df = decode_events(broker.read(topic), ["note"]).select(
            "file_name", "key", "note"
        )
        assert to_multiset(events_df) == to_multiset(
            [("b.csv", "1", "x"), ("b.csv", "2", "y"), ("a.csv", "1", "z")]
        )


def test_watch_folder_supports_subfolders_per_file_headers_and_multiline_records(
    spark, broker, job, tmp_path
):
    input_dir = write_files(
        tmp_path / "inbox",
        {"10/a.csv": 'note,other\n"x\ny",1', "10/b.csv": "other,note\n2,z"},
    )
    watch_folder(
        spark, input_dir, broker, job, csv_format=CsvFormat(multi_line=True)
    ).awaitTermination()
    events_df = decode_events(broker.read("Topic1"), ["note"]).select(
        "file_name", "key", "log_offset", "note"
    )
    assert to_multiset(events_df) == to_multiset(
        [("10/a.csv", "1", 1, "x\ny"), ("10/b.csv", "1", 2, "z")]
    )


def test_drop_late_trips_can_evaluate_lateness_per_partition(spark):
    arrivals = [
        (0, "2019-10-01"),
        (0, "2019-10-02"),
        (1, "2019-10-01"),
        (0, "2019-10-01"),
    ]
    rows = [
        (datetime(2019, 10, 2, hour), partition, hour, date)
        for hour, (partition, date) in enumerate(arrivals)
    ]
    trips_df = create_df(
        spark,
        rows,
        "appended_at TIMESTAMP, partition_no BIGINT, log_offset BIGINT, date STRING",
    )
    assert {row.log_offset for row in lateness.drop_late_trips(trips_df).collect()} == {
        0,
        1,
    }
    assert {
        row.log_offset
        for row in lateness.drop_late_trips(trips_df, per=["partition_no"]).collect()
    } == {0, 1, 2}
