"""Inputs for the named queries, and isolated output locations in the shared folder."""

import uuid

from pyspark.sql import DataFrame

from spokeline.analytics.events import parse_trips
from spokeline.analytics.trips import parse_timed_trips, parse_valid_trips
from spokeline.scratch import new_scratch_path
from spokeline.sources.csv_files import CsvFiles
from spokeline.sources.dataset import Dataset
from spokeline.sources.tables import Namespace
from spokeline.sources.topics import INPUT_TOPIC, FolderBroker
from spokeline.streaming.runtime import StreamJob


class Workspace(Dataset):
    """A dataset with parsed inputs for the named queries. Each run gets its own topics, tables and checkpoints."""

    @property
    def archive_trips(self) -> DataFrame:
        return parse_valid_trips(self.table("trip_rows"))

    @property
    def archive_trips_without_commas(self) -> DataFrame:
        return parse_valid_trips(self.table("trip_rows"), thousands_separator=",")

    @property
    def timed_archive_trips(self) -> DataFrame:
        return parse_timed_trips(self.table("trip_rows"))

    @property
    def csv_files(self) -> CsvFiles:
        return CsvFiles(self.table("trip_csv_lines"))

    @property
    def logged_trips(self) -> DataFrame:
        return parse_trips(self.log.read(INPUT_TOPIC))

    def new_broker(self) -> FolderBroker:
        return FolderBroker(self.spark, new_scratch_path(self.spark, "topics"))

    def new_job(self, name: str) -> StreamJob:
        return StreamJob(name, new_scratch_path(self.spark, "progress"))

    def new_namespace(
        self, name: str | None = None, location: str | None = None
    ) -> Namespace:
        location = location or new_scratch_path(self.spark, "tables")
        return Namespace(
            self.spark, name or f"spokeline_{uuid.uuid4().hex}", location=location
        )
