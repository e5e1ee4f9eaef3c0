"""A table of the four daily results, refreshed incrementally from new files without rereading old trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.analytics import metrics
from spokeline.analytics.trips import CORE_FIELDS, parse_valid_trips
from spokeline.jobs.file_ledger import FileLedger
from spokeline.scratch import checkpoint
from spokeline.sources.csv_files import CsvFiles
from spokeline.sources.tables import Namespace, Table

_TOTALS_DDL = f"source STRING, file_name STRING, {metrics.TOTALS_DDL}, date STRING"
_RESULTS_DDL = (
    "refreshed BOOLEAN, trip_count BIGINT, average_trip_duration_seconds DOUBLE, "
    "top_start_station STRING, top_start_count BIGINT, station_1 STRING, visits_1 BIGINT, "
    "station_2 STRING, visits_2 BIGINT, station_3 STRING, visits_3 BIGINT, date STRING"
)


class DailyResultsTable:
    """Daily results, backed by a table of per-file station totals.

    Rankings and averages are not additive, but station totals are. A refresh inserts the totals of
    new files and recomputes only the affected dates. Both steps are idempotent, so a failed refresh
    is safe to retry. Files are identified by name, and a file whose content has changed is rejected.
    """

    def __init__(self, namespace: Namespace, name: str = "daily_metrics"):
        self.results = Table(namespace, name, _RESULTS_DDL, partition_by="date")
        self.totals = Table(
            namespace, f"{name}_station_totals", _TOTALS_DDL, partition_by="date"
        )
        self.ledgers = {
            source: FileLedger(namespace, f"{name}_{source}_files")
            for source in ("archive", "new")
        }

    def load_archive(self, records: DataFrame) -> None:
        """Compute and store daily results from the archive's raw trip records."""
        self._apply(records, "archive")

    def refresh(self, files: CsvFiles) -> None:
        """Update the results with the files' trips, marking the affected dates as `refreshed`."""
        self._apply(files.records(CORE_FIELDS), "new")

    def scan(self) -> DataFrame:
        results = self.results.scan()
        return results.select("date", *results.drop("date").columns)

    def _apply(self, records: DataFrame, source: str) -> None:
        self.ledgers[source].admit(records.select("file_name", "line_no", *CORE_FIELDS))
        file_totals = checkpoint(
            metrics.compute_station_totals(
                parse_valid_trips(records), "file_name", "date"
            ).withColumn("source", F.lit(source))
        )
        self.totals.create().insert_missing(
            file_totals, ["source", "file_name", "date", "station"]
        )

        affected_dates = self.totals.partitions_of(file_totals)
        totals = self.totals.scan().filter(F.col("date").isin(affected_dates))
        refreshed_dates = (
            affected_dates
            if source == "new"
            else self.totals.partitions_of(totals.filter("source = 'new'"))
        )
        results = metrics.flatten(
            metrics.summarize(metrics.roll_up_totals(totals, "date"))
        )
        self.results.create().upsert(
            results.withColumn("refreshed", F.col("date").isin(refreshed_dates)),
            ["date"],
        )
