"""End-to-end pipeline from CSV files to published daily results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokeline.analytics import metrics, results
from spokeline.analytics.results import RESULT_TOPICS, ResultTopics
from spokeline.jobs.ingest import ingest_csv
from spokeline.sources.csv_files import CsvFormat
from spokeline.sources.topics import EVENT_TOPICS, Broker
from spokeline.streaming.daily import daily_metrics
from spokeline.streaming.runtime import StreamJob


def ingest_and_analyse(
    spark: SparkSession,
    input_path: str,
    broker: Broker,
    job: StreamJob,
    event_topics: Sequence[str] = EVENT_TOPICS,
    result_topics: ResultTopics = RESULT_TOPICS,
    max_records: int = 0,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Ingest the files, stream all available events from the first event topic, and read the results back.

    Returns one row per published date. The latest date's window stays open until a later run closes it.
    """
    ingest_csv(
        spark, input_path, broker, event_topics, max_records, csv_format=csv_format
    )
    daily_metrics(
        broker, broker, job, event_topics[0], result_topics
    ).awaitTermination()
    return metrics.flatten(
        results.assemble_daily_results(broker.read(*result_topics), result_topics)
    )
