"""Helpers that materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from spokeline.functions.sql_text import quote_identifier
from spokeline.session import is_local
from spokeline.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.spokeline.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_FIELD_BYTES = 16

_scoped_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "checkpoints", default=None
)


class SizedCheckpoint(NamedTuple):
    """A checkpointed DataFrame with the row count and estimated size observed during the write."""

    rows: DataFrame
    row_count: int
    byte_size: int

    @property
    def fits_broadcast(self) -> bool:
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.byte_size <= int(limit)

    def hinted(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Return `rows`, or a similarly sized `derived_df`, with a broadcast hint if the checkpoint is small enough."""
        df = self.rows if derived_df is None else derived_df
        return F.broadcast(df) if self.fits_broadcast else df

    def part(self, subset_df: DataFrame) -> DataFrame:
        """Broadcast a subset of `rows` if it fits, measuring it separately when the full checkpoint is too large."""
        return (
            F.broadcast(subset_df)
            if self.fits_broadcast
            else broadcast_if_small(subset_df)
        )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="spokeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (checkpoint_paths := _scoped_checkpoints.get()) is not None:
        checkpoint_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


@contextmanager
def passing_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete checkpoints created in this context on exit, so they don't accumulate across micro-batches."""
    checkpoint_paths: list[str] = []
    token = _scoped_checkpoints.set(checkpoint_paths)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for path in checkpoint_paths:
            Folder(spark, path).remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the context. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet and read it back, which also resets Spark's size estimate."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_with_size(df: DataFrame) -> SizedCheckpoint:
    """Checkpoint `df`, collecting its row count and estimated size in the same pass."""
    observation = Observation()
    row_size_sql = " + ".join(
        _bytes(quote_identifier(field.name), field.dataType) for field in df.schema
    )
    metrics = F.expr("count(*) AS rows"), F.expr(f"sum({row_size_sql}) AS bytes")
    checkpointed_df = checkpoint(df.observe(observation, *metrics))
    return SizedCheckpoint(
        checkpointed_df, observation.get["rows"], observation.get["bytes"] or 0
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint and conditionally broadcast the smaller side of a join, for a side that grows with the input.

    It is broadcast only if its measured size is within `spark.spokeline.maxBroadcastBytes`.
    Otherwise the join shuffles, and adaptive query execution splits skewed partitions.
    """
    return checkpoint_with_size(df).hinted()


def _bytes(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of `expr` in bytes, erring on the high side."""
    if isinstance(data_type, StringType | BinaryType):
        size_sql = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        size_sql = " + ".join(
            _bytes(f"{expr}.{quote_identifier(field.name)}", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        size_sql = f"aggregate({expr}, 0L, (size, item) -> size + {_bytes('item', data_type.elementType)})"
    elif isinstance(data_type, MapType):
        size_sql = f"octet_length(to_json({expr})) + {2 * _FIELD_BYTES} * size({expr})"
    else:
        size_sql = "0"
    return f"{_FIELD_BYTES}L + coalesce({size_sql}, 0)"
