"""A common interface for message topics backed by Kafka, a shared directory or a stored log.

Messages have the string columns `topic`, `key` and `value`, and optionally the source `file_name`.
Where ordering matters, they also have a `sequence_no` that is unique per topic within a write.
Reads add the position columns `partition_no`, `log_offset` and `appended_at`.
"""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from spokeline.session import use_utc
from spokeline.sources.folders import Folder, file_stream

# Default names of the two topics that receive every trip event.
INPUT_TOPIC = "Topic1"
MIRROR_TOPIC = "Topic2"
EVENT_TOPICS = (INPUT_TOPIC, MIRROR_TOPIC)

POSITION_COLUMNS = ("partition_no", "log_offset")

_STORED_MESSAGE_SCHEMA = "partition_no BIGINT, log_offset BIGINT, appended_at TIMESTAMP, key STRING, value STRING, file_name STRING"
_TOPIC_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


class TopicSource(Protocol):
    """Interface for reading topics."""

    def read(self, *topics: str) -> DataFrame:
        """Read all messages currently in the topics as a batch."""

    def stream(self, *topics: str) -> DataFrame:
        """Stream the topics' messages, starting from the earliest offset."""


class Broker(TopicSource, Protocol):
    """Interface for reading from and publishing to topics."""

    def publish(self, messages_df: DataFrame, batch: str | None = None) -> None:
        """Append messages to their topics. `batch` identifies the write so that retries can be detected."""


@dataclass(frozen=True)
class StoredLog:
    """A Parquet table of messages with their partitions and offsets, such as a dump of Kafka topics.

    `batch_bytes` sets an approximate size limit per micro-batch. By default, all available files are read.
    """

    spark: SparkSession
    path: str
    batch_bytes: int | None = None

    def read(self, *topics: str) -> DataFrame:
        """Read the stored messages of the given topics, or of all topics if none are given."""
        return self._messages(self.spark.read.parquet(self.path), topics)

    def stream(self, *topics: str) -> DataFrame:
        path = self.path
        if Folder(self.spark, path).require().is_file():
            # The file stream source accepts a directory or a glob pattern, but not a plain file path.
            path = f"{path[:-1]}[{path[-1]}]"
        schema = self.spark.read.parquet(self.path).schema
        return self._messages(
            file_stream(self.spark, self.batch_bytes).schema(schema).parquet(path),
            topics,
        )

    def _messages(self, log_df: DataFrame, topics: tuple[str, ...]) -> DataFrame:
        use_utc(self.spark)
        filtered_df = log_df.filter(F.col("topic").isin(*topics)) if topics else log_df
        return filtered_df.withColumn(
            "appended_at", F.col("appended_at").cast("timestamp")
        )


@dataclass(frozen=True)
class FolderBroker:
    """A broker that stores topics as Parquet files under `root/<topic>/<batch>/`, for clusters without Kafka.

    Each batch is written to a staging directory and then renamed into each topic. Writes are atomic per
    topic, and republishing the same `batch` is idempotent. This relies on atomic directory renames.

    A write with `sequence_no` forms its own topic partition, with the write time as its timestamp and the
    sequence numbers as offsets, so message order is preserved across any number of files.

    `batch_bytes` sets an approximate size limit per micro-batch instead of reading the whole backlog. The files
    of one write can then arrive out of order, so a windowed job needs a grace period that spans a whole write.
    """

    spark: SparkSession
    root: str
    batch_bytes: int | None = None

    def read(self, *topics: str) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            [self._open(self.spark.read, topic) for topic in topics],
        )

    def stream(self, *topics: str) -> DataFrame:
        streams = [
            self._open(file_stream(self.spark, self.batch_bytes), topic)
            for topic in topics
        ]
        return reduce(DataFrame.unionByName, streams)

    def publish(self, messages_df: DataFrame, batch: str | None = None) -> None:
        batch = batch or uuid.uuid4().hex
        if "sequence_no" in messages_df.columns:
            metadata_columns = {
                "partition_no": F.xxhash64(F.lit(batch)),
                "appended_at": F.lit(datetime.now(timezone.utc)),
            }
            messages_df = messages_df.withColumnRenamed(
                "sequence_no", "log_offset"
            ).withColumns(metadata_columns)
        with Folder(self.spark, self.root).staging() as staging_dir:
            messages_df.write.partitionBy("topic").parquet(staging_dir.path)
            topic_dirs = [
                name for name in staging_dir.names() if name.startswith("topic=")
            ]
            targets = {
                name: self._folder(name.removeprefix("topic=")) / batch
                for name in topic_dirs
            }
            for name, target in targets.items():
                (staging_dir / name).move_unless_taken(target)

    def _folder(self, topic: str) -> Folder:
        if not _TOPIC_NAME.fullmatch(topic):
            raise ValueError(f"Not a valid topic name: {topic!r}")
        return (Folder(self.spark, self.root) / topic).create()

    def _open(
        self, reader: DataFrameReader | DataStreamReader, topic: str
    ) -> DataFrame:
        """Read a topic, using stored partitions and offsets if present and one partition per file otherwise."""
        use_utc(self.spark)
        file_reader = reader.schema(_STORED_MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return file_reader.parquet(self._folder(topic).path).select(
            F.lit(topic).alias("topic"),
            F.coalesce("partition_no", F.xxhash64("_metadata.file_name")).alias(
                "partition_no"
            ),
            F.coalesce("log_offset", "_metadata.row_index").alias("log_offset"),
            F.coalesce("appended_at", "_metadata.file_modification_time").alias(
                "appended_at"
            ),
            "key",
            "value",
            "file_name",
        )


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by Spark's Kafka connector, with at-least-once delivery.

    If `partitions` is set to the topics' partition count, each partition is written in `sequence_no` order.
    `batch_messages` limits the number of messages per micro-batch. By default, the whole backlog is read.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int | None = None
    batch_messages: int | None = None

    def read(self, *topics: str) -> DataFrame:
        return self._open(self.spark.read, topics)

    def stream(self, *topics: str) -> DataFrame:
        return self._open(self.spark.readStream, topics)

    def publish(self, messages_df: DataFrame, batch: str | None = None) -> None:
        to_kafka_records(messages_df, self.partitions).write.format("kafka").options(
            **self.write_options
        ).save()

    @property
    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
            **self.options,
        }

    def read_options(self, *topics: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **(
                {"maxOffsetsPerTrigger": str(self.batch_messages)}
                if self.batch_messages
                else {}
            ),
            **self.options,
        }

    def _open(
        self, reader: DataFrameReader | DataStreamReader, topics: tuple[str, ...]
    ) -> DataFrame:
        use_utc(self.spark)
        return from_kafka_records(
            reader.format("kafka").options(**self.read_options(*topics)).load()
        )


def to_kafka_records(
    messages_df: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Convert messages to the Kafka sink schema. `file_name`, if present, is sent as a header.

    With `partitions`, sequenced messages are assigned round-robin, and one task writes each partition in order.
    """
    columns = [
        F.col("topic"),
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
    ]
    if partitions and "sequence_no" in messages_df.columns:
        assigned_df = messages_df.withColumn(
            "partition", F.pmod("sequence_no", partitions).cast("int")
        )
        messages_df = assigned_df.repartitionById(
            partitions, "partition"
        ).sortWithinPartitions("sequence_no")
        columns.append(F.col("partition"))
    if "file_name" in messages_df.columns:
        header = F.struct(
            F.lit("file_name").alias("key"),
            F.col("file_name").cast("binary").alias("value"),
        )
        columns.append(F.array(header).alias("headers"))
    return messages_df.select(*columns)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    file_name = F.get(
        F.filter("headers", lambda header: header["key"] == "file_name"), 0
    )["value"]
    return records_df.select(
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").cast("string"),
        F.col("value").cast("string"),
        file_name.cast("string").alias("file_name"),
    )
