"""Schemas and readers for a data folder that contains one Parquet file or folder per input table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokeline.session import use_utc
from spokeline.sources.text_lines import LINE_COLUMNS
from spokeline.sources.topics import StoredLog

# Trip record fields, in the column order of the archive's export files.
TRIP_CELLS = (
    "trip_id",
    "start_time",
    "end_time",
    "bikeid",
    "tripduration",
    "from_station_id",
    "from_station_name",
    "to_station_id",
    "to_station_name",
    "usertype",
    "birthyear",
    "note",
)
CUSTOMER_COLUMNS = (
    "customer_id BIGINT, first_name STRING, last_name STRING, email STRING"
)

SCHEMAS = {
    "trip_rows": "file_name STRING, line_no BIGINT, "
    + ", ".join(f"{field} STRING" for field in TRIP_CELLS),
    "trip_csv_lines": LINE_COLUMNS,
    "trip_csv_multi_lines": LINE_COLUMNS,
    "customer_rows": CUSTOMER_COLUMNS,
    "customer_updates": f"update_id BIGINT, {CUSTOMER_COLUMNS}",
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the trip archive, raw CSV lines pending ingestion, message logs and customer tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return use_utc(self.spark).read.schema(SCHEMAS[name]).parquet(self.path(name))

    @property
    def log(self) -> StoredLog:
        return StoredLog(self.spark, self.path("trip_messages"))

    @property
    def clock_log(self) -> StoredLog:
        """The message log from a deployment with clock skew, where some docks report the wrong date."""
        return StoredLog(self.spark, self.path("trip_clock_messages"))
