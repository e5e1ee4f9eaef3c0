"""Publish CSV files as they arrive in a directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeline.analytics.events import build_event_columns
from spokeline.jobs.ingest import publish_events
from spokeline.sources.csv_files import CsvFormat
from spokeline.sources.folders import Folder, file_stream
from spokeline.sources.text_lines import read_text
from spokeline.sources.topics import EVENT_TOPICS, Broker
from spokeline.streaming.runtime import Batch, StreamJob


def watch_folder(
    spark: SparkSession,
    input_path: str,
    broker: Broker,
    job: StreamJob,
    topics: Sequence[str] = EVENT_TOPICS,
    clock: datetime | None = None,
    csv_format: CsvFormat = CsvFormat(),
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Publish each new file's records once to every topic, numbered from 1 within the file.

    Messages include the source `file_name`. Files must appear atomically: write each under a name that
    starts with `.` or `_`, then rename it. Large files are read in parallel splits. With `batch_bytes`,
    a backlog is processed in micro-batches of about that size.
    """
    input_dir = Folder(spark, input_path).require()

    def publish_batch(batch: Batch) -> None:
        records_df = csv_format.parse(batch.rows, input_dir).sequenced_records()
        events_df = records_df.select(
            "file_name",
            "sequence_no",
            *build_event_columns(F.col("record_no"), F.col("payload"), clock)
        )
        publish_events(events_df, broker, topics, batch.name)

    return job.start(
        read_text(file_stream(spark, batch_bytes), input_dir), publish_batch
    )
