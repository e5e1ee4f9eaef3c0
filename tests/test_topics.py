"""Tests for folder-backed topics, stored logs and Kafka record conversion."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spokeline.sources.topics import (
    FolderBroker,
    KafkaBroker,
    StoredLog,
    from_kafka_records,
    to_kafka_records,
)
from tests.helpers import to_multiset, create_df, publish_messages

MESSAGE_SCHEMA = "topic STRING, key STRING, value STRING"


def test_messages_are_routed_by_topic_with_unique_partition_offsets(broker):
    publish_messages(broker, "a", "a", None, topic="one")
    publish_messages(broker, "a", topic="one")
    publish_messages(broker, "b", topic="two")
    assert to_multiset(broker.read("one").select("value")) == {("a",): 3, (None,): 1}
    assert (
        broker.read("one").select("partition_no", "log_offset").distinct().count() == 4
    )
    assert broker.read("one", "two", "unused").count() == 5


def test_retried_batch_publishes_only_missing_messages(spark, broker):
    messages_df = create_df(
        spark, [("one", "k", "a"), ("two", "k", "a")], MESSAGE_SCHEMA
    )
    broker.publish(messages_df.filter("topic = 'one'"), batch="b-1")
    broker.publish(messages_df, batch="b-1")
    assert to_multiset(
        broker.read("one", "two").select("topic", "key", "value")
    ) == to_multiset(messages_df)


def test_failed_write_publishes_nothing(spark, broker):
    source_df = spark.range(4, numPartitions=4)
    failing_df = source_df.selectExpr(
        "'one' AS topic", "'k' AS key", "STRING(1 / (3 - id)) AS value"
    )
    with pytest.raises(PySparkException):
        broker.publish(failing_df)
    assert broker.read("one").isEmpty()


@pytest.mark.parametrize("name", ["..", "a/b", "_hidden"])
def test_rejects_topic_names_that_are_unsafe_or_hidden_paths(broker, name):
    with pytest.raises(ValueError, match="topic name"):
        publish_messages(broker, "a", topic=name)
    assert not list(Path(broker.root).iterdir())


def test_stored_log_streams_from_directory(spark, awkward_dir, tmp_path, job):
    single_file_log = StoredLog(spark, f"{awkward_dir}/trip_messages.parquet")
    spark.read.parquet(single_file_log.path).repartition(3).write.parquet(
        str(tmp_path / "log")
    )
    streamed_rows = []
    stream_df = StoredLog(spark, str(tmp_path / "log")).stream("Topic2")
    job.start(
        stream_df, lambda batch: streamed_rows.extend(batch.rows.collect())
    ).awaitTermination()
    assert to_multiset(streamed_rows) == to_multiset(single_file_log.read("Topic2"))


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = create_df(
        spark,
        [("one", "7", "é", "a.csv"), ("one", None, None, None)],
        f"{MESSAGE_SCHEMA}, file_name STRING",
    )
    appended_at = datetime(2024, 1, 1)
    records_df = to_kafka_records(messages_df).withColumns(
        {
            "partition": F.lit(1),
            "offset": F.lit(5).cast("long"),
            "timestamp": F.lit(appended_at),
        }
    )
    expected = [
        ("one", 1, 5, appended_at, "7", "é", "a.csv"),
        ("one", 1, 5, appended_at, None, None, None),
    ]
    assert to_multiset(from_kafka_records(records_df)) == to_multiset(expected)


def test_each_kafka_partition_is_sent_in_order_by_one_task(spark):
    events_df = spark.range(40, 0, -1, 4).selectExpr(
        "'one' AS topic", "STRING(id) AS key", "'' AS value"
    )
    events_df = events_df.withColumn("sequence_no", F.col("key").cast("long"))
    records = (
        to_kafka_records(events_df, partitions=2)
        .select("partition", F.spark_partition_id(), "key")
        .collect()
    )
    assert [
        (partition, spark_partition, int(key))
        for partition, spark_partition, key in records
    ] == [
        (partition, partition, sequence_no)
        for partition in (0, 1)
        for sequence_no in range(2 - partition, 41, 2)
    ]


def test_kafka_options_use_earliest_offsets_and_acks_all(spark):
    kafka = KafkaBroker(
        spark, "broker:9092", {"failOnDataLoss": "false"}, batch_messages=500
    )
    assert kafka.write_options["kafka.acks"] == "all"
    assert kafka.read_options("one", "two") == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "one,two",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500",
        "failOnDataLoss": "false",
    }


def test_backlog_is_processed_in_bounded_micro_batches(spark, broker, job):
    for value in "abc":
        publish_messages(broker, value)
    batch_sizes = []
    stream_df = FolderBroker(spark, broker.root, batch_bytes=1).stream("Topic1")
    job.start(
        stream_df, lambda batch: batch_sizes.append(batch.rows.count())
    ).awaitTermination()
    assert batch_sizes == [1, 1, 1]
