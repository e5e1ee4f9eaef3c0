"""Typed catalog tables with appends, idempotent inserts, upserts and compaction."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.functions.sql_text import quote_literal, quote_identifier
from spokeline.scratch import checkpoint, checkpoint_with_size
from spokeline.session import settings
from spokeline.sources.folders import Folder

# Table formats that commit a write atomically and can be overwritten while they are being read.
SNAPSHOT_FORMATS = ("iceberg", "delta")

# Each table partition goes to one writer unless it is large enough to be split. Coalescing small
# shuffle partitions would only serialize their writes in one task, without reducing the file count.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
# Marker file indicating that a replacement table has been fully written.
_COMPLETION_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Namespace:
    """A namespace, optionally qualified as `catalog.name`, and the format of the tables created in it."""

    spark: SparkSession
    name: str = "db"
    table_format: str = "parquet"
    location: str | None = None

    @property
    def identifier(self) -> str:
        return ".".join(quote_identifier(part) for part in self.name.split("."))

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        location_clause = (
            f"LOCATION {quote_literal(self.location)}" if self.location else ""
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.identifier} {location_clause}"
        )

    @cached_property
    def folder(self) -> Folder:
        """The directory where the catalog stores the namespace's tables."""
        self.create()
        return Folder(
            self.spark, self.spark.catalog.getDatabase(self.identifier).locationUri
        )


@dataclass(frozen=True)
class Table:
    """A managed table. `columns` is a DDL schema; `partition_by` names a non-null, low-cardinality column.

    Concurrent writers are not supported. Spark's default catalog is in-memory, so the definition of a
    file-based table is also saved next to its directory, allowing a later process to re-register it.
    A directory without a definition file is never treated as a table.
    """

    namespace: Namespace
    name: str
    columns: str
    partition_by: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.namespace.spark

    @property
    def identifier(self) -> str:
        return f"{self.namespace.identifier}.{quote_identifier(self.name)}"

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it from its saved definition if needed."""
        return self.spark.catalog.tableExists(self.identifier) or self._reopen()

    def create(self) -> "Table":
        """Create the namespace and the table if they do not exist."""
        self.namespace.create()
        self._finish_replacement()
        if not self.exists():
            self._register()
        elif self.partition_by and not self._has_snapshots:
            # An interrupted write may have created a partition without registering it in the catalog.
            self._recover_partitions()
        return self

    def drop(self) -> None:
        """Drop the table and its data, if it exists."""
        self._finish_replacement()
        self._drop()

    def scan(self, spark: SparkSession | None = None) -> DataFrame:
        """Refresh and read the table, including rows written by another session or an earlier process."""
        if not self.exists():
            raise FileNotFoundError(f"Table not found: {self.identifier}")
        spark = spark or self.spark
        spark.catalog.refreshTable(self.identifier)
        return spark.table(self.identifier)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. Columns not in the table schema are ignored."""
        self._write(self._spread(df), overwrite=False)

    def insert_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert only the rows whose key is not already in the table, making the write idempotent.

        `df` is evaluated twice. The lookup of existing keys is pruned to its partitions and key ranges.
        """
        key_bounds = [
            F.struct(F.min(name), F.max(name)).alias(name) for name in key_columns
        ]
        partitions = (
            F.collect_set(self.partition_by) if self.partition_by else F.lit(None)
        )
        stats = df.agg(
            F.count("*").alias("_rows"), partitions.alias("_partitions"), *key_bounds
        ).first()
        if not stats["_rows"]:
            return
        existing_df = self.scan(df.sparkSession)
        if self.partition_by:
            existing_df = existing_df.filter(
                F.col(self.partition_by).isin(stats["_partitions"])
            )
        for name in key_columns:
            existing_df = existing_df.filter(F.col(name).between(*stats[name]))
        self.append(
            df
            if existing_df.isEmpty()
            else df.join(
                existing_df.select(*key_columns), list(key_columns), "left_anti"
            )
        )

    def upsert(self, updates_df: DataFrame, key_columns: Sequence[str]) -> None:
        """Replace all existing rows for each key in `updates_df`, and insert rows with new keys.

        Only affected partitions are rewritten. The operation is idempotent.
        """
        existing_df = self.scan(updates_df.sparkSession)
        if existing_df.isEmpty():
            self.append(updates_df)
            return
        if list(key_columns) == [self.partition_by]:
            self.replace_partitions(updates_df)
            return
        updates_checkpoint = checkpoint_with_size(updates_df)
        if not updates_checkpoint.row_count:
            return
        incoming_df = updates_checkpoint.rows.select(*existing_df.columns)
        keys_df = updates_checkpoint.hinted(
            updates_checkpoint.rows.select(*key_columns)
        )
        merged_df = existing_df.join(
            keys_df, list(key_columns), "left_anti"
        ).unionByName(incoming_df)
        if not self.partition_by:
            self._replace_all(merged_df)
            return

        incoming_partitions = self.partitions_of(incoming_df)
        delete_only_partitions = set()
        if self.partition_by not in key_columns:
            delete_only_partitions = (
                self.partitions_of(
                    existing_df.join(keys_df, list(key_columns), "left_semi")
                )
                - incoming_partitions
            )
        partition_col = F.col(self.partition_by)
        empty_partitions = (
            delete_only_partitions
            - self.partitions_of(
                merged_df.filter(partition_col.isin(delete_only_partitions))
            )
            if delete_only_partitions
            else set()
        )
        self.replace_partitions(
            merged_df.filter(
                partition_col.isin(incoming_partitions | delete_only_partitions)
            )
        )
        for value in empty_partitions:
            self.drop_partition(value)

    def compact(self, max_rows_per_file: int = 1_000_000) -> None:
        """Rewrite only the partitions that have more files than needed or a file exceeding `max_rows_per_file`.

        Rows are assigned to output files by source file and row index, so a large partition is written in parallel.
        """
        if not self.partition_by or self._has_snapshots:
            raise ValueError(
                "Only partitioned tables of plain files are compacted here"
            )
        df = self.scan().selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
        )
        window = Window.partitionBy(self.partition_by)
        target_file_count = F.ceil(F.sum("count").over(window) / max_rows_per_file)
        needs_compaction = (F.count("*").over(window) > target_file_count) | (
            F.max("count").over(window) > max_rows_per_file
        )
        row_offset = F.sum("count").over(window.orderBy("_file")) - F.col("count")
        file_stats_df = df.groupBy(self.partition_by, "_file").count()
        files_to_compact = checkpoint_with_size(
            file_stats_df.withColumns(
                {"_before": row_offset, "_loose": needs_compaction}
            ).filter("_loose")
        )
        if not files_to_compact.row_count:
            return
        affected_df = df.filter(
            F.col(self.partition_by).isin(self.partitions_of(files_to_compact.rows))
        )
        with_offsets_df = affected_df.join(
            files_to_compact.hinted(files_to_compact.rows.select("_file", "_before")),
            "_file",
        )
        output_file_index = F.expr(f"(_before + _row) DIV {max_rows_per_file}")
        with settings(
            self.spark, {"spark.sql.files.maxRecordsPerFile": str(max_rows_per_file)}
        ):
            self._write(
                with_offsets_df.repartition(self.partition_by, output_file_index),
                overwrite=True,
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._write(self._spread(df), overwrite=True)

    def drop_partition(self, value: object) -> None:
        condition = (
            f"{quote_identifier(self.partition_by)} = {quote_literal(str(value))}"
        )
        if self._has_snapshots:
            self.spark.sql(f"DELETE FROM {self.identifier} WHERE {condition}")
            return
        if not self._is_managed:
            # A re-registered table is external, so its files would survive the drop and the partition would be recovered.
            self._empty(condition)
        self.spark.sql(
            f"ALTER TABLE {self.identifier} DROP IF EXISTS PARTITION ({condition})"
        )

    def partitions(self) -> set[str]:
        """Return the table's partition values as strings."""
        if self._has_snapshots:
            return set(map(str, self.partitions_of(self.scan())))
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return {unquote(row.partition.partition("=")[2]) for row in partition_rows}

    def partitions_of(self, df: DataFrame) -> set:
        """Return the distinct partition values in `df`."""
        return set(df.agg(F.collect_set(self.partition_by)).first()[0])

    @property
    def _has_snapshots(self) -> bool:
        return self.namespace.table_format.lower() in SNAPSHOT_FORMATS

    @property
    def _is_managed(self) -> bool:
        return self.spark.catalog.getTable(self.identifier).tableType == "MANAGED"

    @cached_property
    def _folder(self) -> Folder:
        return self.namespace.folder / self.name.lower()

    @cached_property
    def _definition(self) -> Folder:
        """The JSON file with the table's format, schema and partitioning. Holds null if a drop left the directory behind."""
        return self.namespace.folder / f"_{self.name.lower()}.json"

    @property
    def _has_own_folder(self) -> bool:
        return (
            not self._has_snapshots
            and self._folder.exists()
            and self._definition.exists()
        )

    @cached_property
    def _replacement(self) -> "Table":
        return replace(self, name=f"{self.name}__replacement")

    def _reopen(self) -> bool:
        definition = (
            json.loads(self._definition.read_bytes()) if self._has_own_folder else None
        )
        if definition:
            self._declare(**definition)
        return bool(definition)

    def _register(self) -> None:
        definition = {
            "using": self.namespace.table_format,
            "columns": self.columns,
            "partition_by": self.partition_by,
        }
        self._declare(**definition)
        if not self._has_snapshots:
            self._definition.write_bytes(json.dumps(definition).encode())

    def _declare(self, using: str, columns: str, partition_by: str | None) -> None:
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({columns}) USING {quote_identifier(using)}"
        ]
        if partition_by:
            clauses.append(f"PARTITIONED BY ({quote_identifier(partition_by)})")
        if location_exists := self._has_own_folder:
            clauses.append(f"LOCATION {quote_literal(self._folder.path)}")
        self.spark.sql(" ".join(clauses))
        if location_exists and partition_by:
            self._recover_partitions()

    def _recover_partitions(self) -> None:
        with settings(self.spark, {"spark.sql.hive.gatherFastStats": "false"}):
            self.spark.catalog.recoverPartitions(self.identifier)

    def _drop(self) -> None:
        if self._has_own_folder and self.exists() and not self._is_managed:
            # A re-registered table is external, so dropping it would leave its data behind.
            self._empty()
            self._definition.write_bytes(b"null")
        self.spark.sql(
            f"DROP TABLE IF EXISTS {self.identifier}{' PURGE' if self._has_snapshots else ''}"
        )

    def _empty(self, partition_spec: str = "") -> None:
        """Truncate the table, or the partition matching `partition_spec`, by overwriting it with no rows."""
        nulls = ", ".join(
            ["NULL"]
            * (len(self.spark.table(self.identifier).columns) - bool(partition_spec))
        )
        target = (
            f"{self.identifier} PARTITION ({partition_spec})"
            if partition_spec
            else self.identifier
        )
        with settings(self.spark, {_OVERWRITE_MODE: "static"}):
            self.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} LIMIT 0")

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _write(self, df: DataFrame, overwrite: bool) -> None:
        aligned_df = df.select(*self.spark.table(self.identifier).columns)
        with settings(
            df.sparkSession,
            (
                {_OVERWRITE_MODE: "dynamic", **_PARALLEL_WRITE_CONF}
                if self.partition_by
                else {}
            ),
        ):
            aligned_df.write.insertInto(self.identifier, overwrite=overwrite)

    def _replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table. File-based tables use a staging table, so a failed write loses no data."""
        if self._has_snapshots:
            self._write(checkpoint(df), overwrite=True)
            return
        self._finish_replacement()
        self._replacement._register()
        try:
            self._replacement.append(df)
            (self._replacement._folder / _COMPLETION_MARKER).write_bytes(b"")
        finally:
            self._finish_replacement()

    def _finish_replacement(self) -> None:
        """Promote a fully written replacement table, even one from an interrupted run. Drop an incomplete one."""
        replacement = self._replacement
        if self._has_snapshots or not replacement.exists():
            return
        if (replacement._folder / _COMPLETION_MARKER).exists():
            if not self.exists():
                self._register()
            if self._is_managed and replacement._is_managed:
                self._drop()
                self.spark.sql(
                    f"ALTER TABLE {replacement.identifier} RENAME TO {self.identifier}"
                )
                return
            self._write(replacement.scan(), overwrite=True)
        replacement._drop()
