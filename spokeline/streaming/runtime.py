"""Shared runtime for streaming jobs: job identity, checkpointing, event time and result topics."""

import json
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeline.functions.periods import MILLIS_PER_DAY, timestamp_to_date
from spokeline.scratch import SHARED_FOLDER_SETTING, cached, passing_checkpoints
from spokeline.session import is_local, settings, get_unset_defaults
from spokeline.sources.folders import Folder
from spokeline.sources.topics import Broker

NO_GRACE = "0 seconds"

# Spark's watermark starts at the Unix epoch and would drop pre-1970 trips as late. The watermarked
# `clock` column is therefore shifted forward exactly 2,000 years: progress reports show 4025 for 2025.
_CLOCK_OFFSET_MILLIS = 730_485 * MILLIS_PER_DAY

_STREAMING_CONF = {
    # State grows with the number of stations, and of days during a backlog, so it must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise late rows are filtered using the previous batch's watermark, and a busy stream counts
    # late trips that an idle one drops.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}
# On a mounted disk, the default checkpoint file manager spawns several shell commands for every rename.
_MOUNTED_DISK_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


class Batch(NamedTuple):
    """A micro-batch. `number` and `name` are stable across retries, and `name` is unique across jobs."""

    rows: DataFrame
    number: int
    name: str

    def number_of(self, batch_name: str) -> int:
        """Parse the batch ID from the name of another batch of the same job."""
        query_id, _, batch_id = batch_name.rpartition("-")
        if query_id != self.name.rpartition("-")[0]:
            raise ValueError(
                f"Batch {batch_name} is from a job with other saved progress; use that job or a new table"
            )
        return int(batch_id)


@dataclass(frozen=True)
class StreamJob:
    """Identifies a streaming job. Restarting the job resumes from its checkpoint.

    Checkpoints are stored under `progress_root`, falling back to `spark.checkpoint.dir`. If neither is
    set, the job fails to start, because its next run would republish everything. `every` is the trigger
    interval, such as "3 seconds"; without it, the job processes the available data and stops.
    """

    name: str
    progress_root: str | None = None
    every: str | None = None

    def folder(self, spark: SparkSession) -> str:
        if self.progress_root:
            return f"{self.progress_root}/{self.name}"
        if shared_dir := spark.conf.get(SHARED_FOLDER_SETTING, None):
            return f"{shared_dir.rstrip('/')}/streams/{self.name}"
        raise ValueError(
            f"Give the stream {self.name} a folder for its progress, or set {SHARED_FOLDER_SETTING}"
        )

    def first_open_date(self, batch: Batch) -> Column:
        """Return the batch's watermark date from Spark's offset log. Trips before this date are late."""
        spark = batch.rows.sparkSession
        offset_file = Folder(
            spark, f"{self.folder(spark)}/checkpoint/offsets/{batch.number}"
        )
        _, metadata, *_ = offset_file.read_bytes().splitlines()
        return F.to_date(
            F.timestamp_millis(
                F.lit(json.loads(metadata)["batchWatermarkMs"] - _CLOCK_OFFSET_MILLIS)
            )
        )

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[Batch], object],
        defaults: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Run `write_batch` on each micro-batch. `defaults` supplies stream configs that the session has not set."""
        spark = stream_df.sparkSession
        aqe_conf = {
            "spark.sql.adaptive.enabled": spark.conf.get("spark.sql.adaptive.enabled")
        }
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive query execution for stateful streams, but `write_batch` runs regular batch plans.
            with settings(batch_df.sparkSession, aqe_conf), passing_checkpoints(spark):
                write_batch(
                    Batch(batch_df, batch_id, f"{query_id.result()}-{batch_id:010d}")
                )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.trigger(**trigger).foreachBatch(process_batch)
        checkpoint_dir = Folder(spark, self.folder(spark)) / "checkpoint"
        stream_conf = {
            "spark.sql.shuffle.partitions": str(_get_state_partition_count(spark)),
            **_STREAMING_CONF,
            **(defaults or {}),
        }
        if checkpoint_dir.is_mounted():
            stream_conf |= _MOUNTED_DISK_CONF
        with settings(spark, get_unset_defaults(spark, stream_conf)):
            query = writer.start(checkpointLocation=checkpoint_dir.path)
        query_id.set_result(query.id)
        return query

    def publish(
        self,
        stream_df: DataFrame,
        sink: Broker,
        to_messages: Callable[[DataFrame], DataFrame],
        defaults: Mapping[str, str] | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Convert each micro-batch to messages and publish them under the batch name.

        Each batch is cached on the executors while publishing, so use `condense` to pre-aggregate large ones.
        """

        def write_batch(batch: Batch) -> None:
            # Most batches close no window. count() consumes the whole batch, which Spark requires to commit state.
            with cached(condense(batch.rows)) as batch_df:
                if batch_df.count():
                    sink.publish(to_messages(batch_df), batch.name)

        return self.start(stream_df, write_batch, defaults)


@dataclass(frozen=True)
class ResultTopic:
    """An output topic of JSON-serialized rows, keyed by one of their columns."""

    topic: str
    key: str
    columns: str

    def to_messages(self, df: DataFrame) -> DataFrame:
        value = F.to_json(
            F.struct("*"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
        )
        return df.select(F.lit(self.topic), F.col(self.key).cast("string"), value).toDF(
            "topic", "key", "value"
        )

    def read(self, broker: Broker) -> DataFrame:
        """Read all messages published so far as typed rows."""
        return broker.read(self.topic).select(
            F.inline(F.array(F.from_json("value", self.columns)))
        )


def with_watermarked_clock(trips_df: DataFrame, grace: str = NO_GRACE) -> DataFrame:
    """Add the watermarked `clock` column. A window closes once a trip starts `grace` or more after its end."""
    shifted_time = F.timestamp_millis(
        F.unix_millis("event_time") + _CLOCK_OFFSET_MILLIS
    )
    return trips_df.withColumn("clock", shifted_time).withWatermark("clock", grace)


def clock_to_event_time(column_name: str) -> Column:
    """Convert a column derived from `clock`, such as `window.start`, back to event time."""
    return F.timestamp_millis(F.unix_millis(column_name) - _CLOCK_OFFSET_MILLIS)


def day_window() -> Column:
    """Return a tumbling window of one UTC day over `clock`, as a grouping column named `window`."""
    return F.window("clock", "1 day")


def window_to_date(windowed_df: DataFrame) -> DataFrame:
    """Replace the `day_window` column with a `date` column."""
    return windowed_df.select(
        timestamp_to_date(clock_to_event_time("window.start")).alias("date"),
        *windowed_df.drop("window").columns,
    )


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the state partition count. It is fixed on a job's first run, when a cluster may still be scaling up."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
