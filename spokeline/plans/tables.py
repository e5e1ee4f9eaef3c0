"""Queries that build catalog tables and return their contents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spokeline.analytics.events import parse_trips
from spokeline.analytics.trips import TRIP_COLUMNS
from spokeline.jobs.customers import CustomersTable
from spokeline.jobs.daily_table import DailyResultsTable
from spokeline.jobs.trip_tables import CurrentTrips, LoadedTrips
from spokeline.plans.streams import DELIVERY_CUTOFFS
from spokeline.plans.workspace import Workspace
from spokeline.scratch import new_scratch_path, materialize_to_parquet
from spokeline.sources.topics import INPUT_TOPIC, POSITION_COLUMNS
from spokeline.streaming.live_tables import TripLandingTables
from spokeline.streaming.replay import split_by_arrival_time


def customers_table_rebuild(
    spark: SparkSession, data_dir: str, namespace: str = "db", name: str = "customers"
) -> DataFrame:
    """Drop, create and load the customers table twice; the second run replaces the first."""
    workspace = Workspace(spark, data_dir)
    customers = CustomersTable(workspace.new_namespace(namespace), name)
    for _ in range(2):
        customers.rebuild(workspace.table("customer_rows"))
    return customers.scan()


def customers_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customers table, then append the updates, matching columns by name."""
    workspace = Workspace(spark, data_dir)
    customers = CustomersTable(workspace.new_namespace())
    customers.append(workspace.table("customer_rows"))
    customers.append(workspace.table("customer_updates"))
    return customers.scan()


def customers_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customers table, then upsert the latest record for each updated customer."""
    workspace = Workspace(spark, data_dir)
    customers = CustomersTable(workspace.new_namespace())
    customers.append(workspace.table("customer_rows"))
    customers.merge(workspace.table("customer_updates"))
    return customers.scan()


def customers_table_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rebuild, append, merge and rebuild on one table, and return a snapshot for each `run_no`.

    Each write and read uses a new catalog namespace that points to the same location.
    This simulates a new process, which must discover the table from storage.
    """
    workspace = Workspace(spark, data_dir)
    location = new_scratch_path(spark, "tables")
    runs = [
        (CustomersTable.rebuild, "customer_rows"),
        (CustomersTable.append, "customer_updates"),
        (CustomersTable.merge, "customer_updates"),
        (CustomersTable.rebuild, "customer_rows"),
    ]
    snapshots = []
    for run_no, (operation, source_table) in enumerate(runs, start=1):
        operation(
            CustomersTable(workspace.new_namespace(location=location)),
            workspace.table(source_table),
        )
        snapshot = CustomersTable(workspace.new_namespace(location=location)).scan()
        snapshots.append(
            materialize_to_parquet(
                snapshot.selectExpr(f"{run_no}L AS run_no", "*"), "customers"
            )
        )
    return reduce(DataFrame.union, snapshots)


def trips_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into the trips and quarantine tables twice; the load is idempotent."""
    workspace = Workspace(spark, data_dir)
    trips = LoadedTrips(workspace.new_namespace())
    for _ in range(2):
        trips.load(workspace.csv_files)
    return trips.scan()


def trips_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived trips, then upsert new and corrected trips from the CSV files."""
    workspace = Workspace(spark, data_dir)
    trips = CurrentTrips(workspace.new_namespace())
    trips.merge(workspace.table("trip_rows"), source="archive")
    trips.merge_csv(workspace.csv_files)
    return trips.scan()


def trips_table_compact(
    spark: SparkSession, data_dir: str, max_rows_per_file: int = 1_000_000
) -> DataFrame:
    """Append the logged trips in three batches, compact each day's files, and return trips with their `data_file`."""
    workspace = Workspace(spark, data_dir)
    table = TripLandingTables(workspace.new_namespace()).trips.create()
    for batch in split_by_arrival_time(
        workspace.log.read(INPUT_TOPIC), DELIVERY_CUTOFFS
    ):
        table.append(parse_trips(batch))
    table.compact(max_rows_per_file)
    return table.scan().selectExpr(
        *POSITION_COLUMNS, "event_id", *TRIP_COLUMNS, "_metadata.file_path AS data_file"
    )


def daily_metrics_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive's daily metrics, then refresh the dates affected by the CSV files."""
    workspace = Workspace(spark, data_dir)
    table = DailyResultsTable(workspace.new_namespace())
    table.load_archive(workspace.table("trip_rows"))
    table.refresh(workspace.csv_files)
    return table.scan()
