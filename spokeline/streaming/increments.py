"""A table that a stream maintains incrementally by adding per-batch partial aggregates, without a full rewrite."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.sources.tables import Namespace, Table
from spokeline.streaming.runtime import Batch


class IncrementalTable:
    """A merge-on-read table with one partition per batch, where `combine` merges the rows for each key.

    Compaction is tiered: every `fan_in`-th batch compacts the batches since the previous compaction, every
    `fan_in`-th compaction merges those results, and so on. Both read and write amplification therefore
    grow only logarithmically with the number of batches.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        columns: str,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 16,
    ):
        self.table = Table(
            namespace, name, f"{columns}, batch STRING", partition_by="batch"
        )
        self._combine, self._fan_in = combine, fan_in

    def holds(self, batch: Batch) -> bool:
        return batch.number in [
            batch.number_of(name) for name in self.table.partitions()
        ]

    def add(self, batch: Batch) -> None:
        """Write a batch's rows unless a previous attempt already did. All batches must come from the same job."""
        batch_ids = {name: batch.number_of(name) for name in self.table.partitions()}
        partitions_to_compact = [
            name
            for name, batch_id in batch_ids.items()
            if batch_id in self._absorbed_by(batch.number)
        ]
        if batch.name not in batch_ids:
            existing_df = (
                self.table.scan(batch.rows.sparkSession)
                .filter(F.col("batch").isin(partitions_to_compact))
                .drop("batch")
            )
            merged_df = self._combine(existing_df.unionByName(batch.rows))
            self.table.replace_partitions(
                merged_df.withColumn("batch", F.lit(batch.name))
            )
        for name in partitions_to_compact:
            self.table.drop_partition(name)

    def scan(self, spark: SparkSession | None = None) -> DataFrame:
        """Return one row per key, skipping partitions that were compacted into a later one but not yet dropped."""
        df = self.table.scan(spark)
        batch_ids = {
            name: int(name.rpartition("-")[2]) for name in self.table.partitions()
        }
        compacted_ranges = [
            self._absorbed_by(batch_id) for batch_id in batch_ids.values()
        ]
        active_partitions = [
            name
            for name, batch_id in batch_ids.items()
            if not any(batch_id in id_range for id_range in compacted_ranges)
        ]
        return self._combine(
            df.filter(F.col("batch").isin(active_partitions)).drop("batch")
        )

    def _absorbed_by(self, batch_id: int) -> range:
        tier_size = 1
        while (batch_id + 1) % (tier_size * self._fan_in) == 0:
            tier_size *= self._fan_in
        return range(batch_id + 1 - tier_size, batch_id)
