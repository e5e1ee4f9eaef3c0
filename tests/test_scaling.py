"""Tests for query plan and checkpoint properties required to run at scale on a cluster."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from spokeline.analytics import fleet
from spokeline.plans import archive, ingest
from spokeline.plans.workspace import Workspace
from spokeline.scratch import (
    BROADCAST_LIMIT_SETTING,
    checkpoint,
    broadcast_if_small,
    checkpoint_with_size,
    passing_checkpoints,
    get_shared_folder,
)
from spokeline.session import settings
from spokeline.streaming.runtime import StreamJob
from tests.helpers import explain_plan


def make_fake_cluster_session(**conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_daily_metrics_uses_single_scan_with_column_pruning(spark, awkward_dir):
    plan = explain_plan(archive.daily_metrics(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert (
        "struct<start_time:string,tripduration:string,from_station_name:string,to_station_name:string>"
        in plan
    )
    assert "SinglePartition" not in plan and "Python" not in plan


def test_csv_lines_are_split_once(spark, awkward_dir):
    assert (
        explain_plan(ingest.csv_scan(spark, awkward_dir)).count("regexp_extract_all(")
        == 1
    )


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert "row_number(), 3, Partial" in explain_plan(
        archive.daily_top_routes(spark, awkward_dir)
    )


def test_skewed_bike_key_is_partitioned_by_slice(spark, awkward_dir, as_if_large):
    plan = explain_plan(
        fleet.find_overlapping_trips(Workspace(spark, awkward_dir).archive_trips)
    )
    assert "windowspecdefinition(_slice" in plan


@pytest.mark.parametrize("limit, broadcast", [(10_000, False), (1_000_000, True)])
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, broadcast):
    lookup_df = spark.range(100).selectExpr(
        "id", "array(named_struct('text', repeat('x', 1000))) AS nested"
    )
    with settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            "Broadcast"
            in explain_plan(spark.range(1000).join(broadcast_if_small(lookup_df), "id"))
        ) == broadcast


def test_empty_checkpoint_has_zero_rows_and_bytes(spark):
    assert checkpoint_with_size(spark.range(0))[1:] == (0, 0)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_shared_folder(
            make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs://shared/"})
        )
        == "hdfs://shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session())


def test_stream_requires_durable_checkpoint_location():
    session = make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs://shared/"})
    assert StreamJob("j").folder(session) == "hdfs://shared/streams/j"
    with pytest.raises(ValueError, match="folder for its progress"):
        StreamJob("j").folder(make_fake_cluster_session())


def test_cleanup_deletes_only_checkpoints_created_in_scope(spark):
    existing_df = checkpoint(spark.range(3))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    with passing_checkpoints(spark):
        assert checkpoint(existing_df.filter("id > 0")).count() == 2
    assert set(checkpoint_dir.iterdir()) <= existing_paths and existing_df.count() == 3


def test_scoped_settings_are_restored_after_exception(spark):
    config_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]
    original_values = [spark.conf.get(key, None) for key in config_keys]
    with pytest.raises(KeyError), settings(spark, dict.fromkeys(config_keys, "77")):
        raise KeyError
    assert [spark.conf.get(key, None) for key in config_keys] == original_values
