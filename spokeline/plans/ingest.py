"""Queries that read CSV files and publish trip events."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from spokeline.analytics import audits, lateness
from spokeline.analytics.events import validate_messages, decode_events
from spokeline.analytics.trips import CORE_FIELDS
from spokeline.jobs.end_to_end import ingest_and_analyse
from spokeline.jobs.ingest import ingest_csv, publish_archive
from spokeline.operators.ordered import with_row_number
from spokeline.plans.workspace import Workspace
from spokeline.sources.csv_files import CsvFormat
from spokeline.sources.dataset import TRIP_CELLS
from spokeline.sources.topics import EVENT_TOPICS, INPUT_TOPIC, POSITION_COLUMNS

# A fixed send timestamp keeps the published events deterministic across runs.
FIXED_CLOCK = datetime(2026, 1, 1, tzinfo=timezone.utc)
DEFAULT_MAX_RECORDS = 200


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files as numbered records of string fields, using each file's own header."""
    files = CsvFormat().read(spark, Workspace(spark, data_dir).path("trip_csv_lines"))
    return files.numbered_records(TRIP_CELLS).select(
        "file_name", "line_no", "record_no", *TRIP_CELLS
    )


def csv_scan_multi_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read numbered records from CSV files whose quoted fields contain line breaks."""
    files = CsvFormat(multi_line=True).read(
        spark, Workspace(spark, data_dir).path("trip_csv_multi_lines")
    )
    return files.numbered_records(TRIP_CELLS).select(
        "file_name", "line_no", "record_no", *TRIP_CELLS
    )


def csv_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's structure, invalid trips and durations that would be parsed as 0."""
    return audits.file_quality(Workspace(spark, data_dir).csv_files)


def ingest_csv_to_topics(
    spark: SparkSession, data_dir: str, max_records: int = 0
) -> DataFrame:
    """Publish the CSV records as numbered JSON events to both topics, and read them back."""
    workspace = Workspace(spark, data_dir)
    broker = workspace.new_broker()
    ingest_csv(
        spark,
        workspace.path("trip_csv_lines"),
        broker,
        EVENT_TOPICS,
        max_records,
        FIXED_CLOCK,
    )
    events = decode_events(broker.read(*EVENT_TOPICS))
    return events.select(
        "topic", "event_id", "key", "value", "sent_at", "payload_fields", *CORE_FIELDS
    )


def ingest_first_records(
    spark: SparkSession, data_dir: str, max_records: int = DEFAULT_MAX_RECORDS
) -> DataFrame:
    """Publish only the first `max_records` records, in file order, and read them back."""
    return ingest_csv_to_topics(spark, data_dir, max_records).select(
        "topic", "event_id", "key", *CORE_FIELDS
    )


def ingest_send_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest twice and return each message's position in its topic and whether it is late with no grace period."""
    workspace = Workspace(spark, data_dir)
    broker = workspace.new_broker()
    for _ in range(2):
        ingest_csv(spark, workspace.path("trip_csv_lines"), broker, clock=FIXED_CLOCK)
    events = decode_events(broker.read(*EVENT_TOPICS), cells=()).withColumnRenamed(
        "event_id", "sent_id"
    )
    validated = validate_messages(events).selectExpr(
        "topic", *lateness.ARRIVAL_ORDER_COLUMNS, "sent_id AS event_id", "date"
    )
    arrivals = with_row_number(
        lateness.flag_late_trips(validated, per=["topic"]),
        "arrival_no",
        lateness.ARRIVAL_ORDER_COLUMNS,
        ["topic"],
    )
    return arrivals.select(
        "topic",
        "arrival_no",
        *POSITION_COLUMNS,
        "appended_at",
        "event_id",
        "date",
        "late"
    )


def publish_archive_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived trips as events numbered by start time, and read them back."""
    workspace = Workspace(spark, data_dir)
    broker = workspace.new_broker()
    publish_archive(workspace.table("trip_rows"), broker, clock=FIXED_CLOCK)
    fields = ("trip_id", *CORE_FIELDS)
    return decode_events(broker.read(INPUT_TOPIC), fields).select(
        "event_id", "key", *fields
    )


def csv_to_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files, stream their metrics to the four result topics, and read back one row per day."""
    workspace = Workspace(spark, data_dir)
    return ingest_and_analyse(
        spark,
        workspace.path("trip_csv_lines"),
        workspace.new_broker(),
        workspace.new_job("daily-metrics"),
    )
