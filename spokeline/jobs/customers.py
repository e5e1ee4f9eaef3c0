"""The customers table. It has no constraints: null ids, duplicate ids and duplicate rows are allowed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.operators.ranking import latest_per_key
from spokeline.sources.dataset import CUSTOMER_COLUMNS
from spokeline.sources.tables import Namespace, Table


class CustomersTable:
    """A typed customers table that supports rebuilds, appends, upserts and scans."""

    def __init__(self, namespace: Namespace, name: str = "customers"):
        self.table = Table(namespace, name, CUSTOMER_COLUMNS)

    def rebuild(self, df: DataFrame) -> None:
        """Drop the table and recreate it from `df`, discarding all existing data."""
        self.table.namespace.create()
        self.table.drop()
        self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and leaving existing rows unchanged."""
        self.table.create().append(df)

    def merge(self, updates: DataFrame) -> None:
        """Upsert each customer's update with the highest `update_id`, replacing all of their rows.

        Updates with a null `customer_id` are ignored.
        """
        latest_updates = latest_per_key(
            updates.filter(F.col("customer_id").isNotNull()),
            ["customer_id"],
            ["update_id"],
        )
        self.table.create().upsert(latest_updates, ["customer_id"])

    def scan(self) -> DataFrame:
        return self.table.scan()
