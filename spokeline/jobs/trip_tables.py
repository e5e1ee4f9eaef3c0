"""Typed trip tables, partitioned by date and loaded from CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.analytics.trips import (
    CORE_FIELDS,
    TRIP_COLUMNS,
    TRIP_COLUMNS_DDL,
    validate_trips,
    parse_valid_trips,
)
from spokeline.functions.cells import is_filled
from spokeline.jobs.file_ledger import FileLedger
from spokeline.operators.ranking import latest_per_key
from spokeline.scratch import checkpoint
from spokeline.sources.csv_files import CsvFiles, CsvFormat
from spokeline.sources.tables import Namespace, Table
from spokeline.sources.text_lines import absolute_name

LINEAGE_COLUMNS = ("file_name", "line_no")
# A table may be loaded from several folders over time, so files on disk are identified by absolute path.
TABLE_CSV_FORMAT = CsvFormat(naming=absolute_name)

_LINEAGE_DDL = "file_name STRING, line_no BIGINT"


class LoadedTrips:
    """Load each CSV record exactly once, routing valid trips to one table and invalid records to quarantine."""

    def __init__(
        self,
        namespace: Namespace,
        name: str = "trips",
        quarantine_name: str = "rejected_records",
    ):
        self.trips = Table(
            namespace, name, f"{_LINEAGE_DDL}, {TRIP_COLUMNS_DDL}", partition_by="date"
        )
        self.quarantine = Table(
            namespace,
            quarantine_name,
            f"{_LINEAGE_DDL}, line STRING, reject_reason STRING",
        )
        self.ledger = FileLedger(namespace, f"{name}_files")

    def load(self, files: CsvFiles) -> None:
        """Load the files idempotently: reloading a file or retrying a failed load creates no duplicates.

        Files are identified by name, so read files on disk with `TABLE_CSV_FORMAT`. A file whose
        content has changed is rejected.
        """
        is_rejected = F.col("reject_reason").isNotNull()
        validated_records = checkpoint(
            validate_trips(files.records(CORE_FIELDS)).select(
                *LINEAGE_COLUMNS,
                *TRIP_COLUMNS,
                "reject_reason",
                F.when(is_rejected, F.col("line")).alias("line"),
            )
        )
        self.ledger.admit(validated_records)
        self.trips.create().insert_missing(
            validated_records.filter(~is_rejected), LINEAGE_COLUMNS
        )
        self.quarantine.create().insert_missing(
            validated_records.filter(is_rejected), LINEAGE_COLUMNS
        )

    def scan(self) -> DataFrame:
        """Return the union of the trips and quarantine tables, one row per record."""
        all_records = self.trips.scan().unionByName(
            self.quarantine.scan(), allowMissingColumns=True
        )
        return all_records.select(*LINEAGE_COLUMNS, "reject_reason", *TRIP_COLUMNS)


class CurrentTrips:
    """The latest valid version of every trip, one row per `trip_id`."""

    def __init__(self, namespace: Namespace, name: str = "current_trips"):
        schema_ddl = (
            f"trip_id STRING, source STRING, {_LINEAGE_DDL}, {TRIP_COLUMNS_DDL}"
        )
        self.table = Table(namespace, name, schema_ddl, partition_by="date")

    def merge(self, records: DataFrame, source: str) -> None:
        """Upsert the last valid raw record per `trip_id`, in file and line order, regardless of trip date."""
        trips = (
            parse_valid_trips(records)
            .filter(is_filled(F.col("trip_id")))
            .select("trip_id", *LINEAGE_COLUMNS, *TRIP_COLUMNS)
        )
        latest_trips = latest_per_key(trips, ["trip_id"], LINEAGE_COLUMNS).withColumn(
            "source", F.lit(source)
        )
        self.table.create().upsert(latest_trips, ["trip_id"])

    def merge_csv(self, files: CsvFiles, source: str = "new") -> None:
        """Upsert trip records from CSV files."""
        self.merge(files.records(["trip_id", *CORE_FIELDS]), source)

    def scan(self) -> DataFrame:
        return self.table.scan().select(
            "trip_id", "source", *LINEAGE_COLUMNS, *TRIP_COLUMNS
        )
