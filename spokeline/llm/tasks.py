"""Helpers for running Arrow kernels in Spark tasks and materializing intermediate results as scratch tables.

A kernel takes Arrow data and yields tuples of columns in the order of its output schema.
"""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import spokeline
from spokeline.functions.sql_text import quote_identifier
from spokeline.llm.arrays import bounded_slices
from spokeline.scratch import new_scratch_path
from spokeline.session import settings, get_unset_defaults
from spokeline.sources.folders import Folder

ArrowColumns = dict[str, pa.Array]
KernelOutput = Iterable[tuple]
Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are not needed once a table is materialized, and would otherwise accumulate in iterative jobs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each task holds several off-heap copies of a batch, so Spark's 64 MiB default would use too much executor memory.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}

_applications_with_package: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this package to executors once per application."""
    for name, value in get_unset_defaults(spark, _ARROW_BATCH_CONF).items():
        spark.conf.set(name, value)
    sc = spark.sparkContext
    package_dir = Path(spokeline.__file__).parent
    if sc.applicationId in _applications_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Folder(spark, f"{new_scratch_path(spark, 'spokeline')}.zip")
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.uri)
    _applications_with_package.add(sc.applicationId)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quote_identifier(name))


def text_column(name: str) -> Column:
    """Cast a column to an Arrow-compatible string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(column(name).cast("string"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def make_batch_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `kernel` on slices bounded by the byte size of its first argument."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*args: pa.Array) -> pa.Array:
        results = [
            kernel(*(arg[row_slice] for arg in args)).cast(arrow_type)
            for row_slice in _slice_by_bytes(args[0])
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(apply, spark_type)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[ArrowColumns]], KernelOutput],
    schema: str,
    sizing_col: str,
) -> DataFrame:
    """Apply `kernel` to each partition, passed as an iterator of slices bounded by the byte size of `sizing_col`."""
    build_batch = _batch_builder(df.sparkSession, schema)

    def iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[ArrowColumns]:
        for batch in batches:
            for row_slice in _slice_by_bytes(batch[sizing_col]):
                yield dict(
                    zip(batch.column_names, batch[row_slice].columns, strict=True)
                )
                # Arrow's pool retains freed memory, which would add to the next slice's peak usage.
                pa.default_memory_pool().release_unused()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, kernel(iter_slices(batches)))
        # Python workers are reused, so release memory to keep later jobs from inheriting this job's footprint.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_slices(
    df: DataFrame,
    kernel: Callable[[ArrowColumns], KernelOutput],
    schema: str,
    sizing_col: str,
) -> DataFrame:
    """Like `map_partitions`, but call `kernel` once per slice."""
    return map_partitions(
        df,
        lambda slices: (out for columns in slices for out in kernel(columns)),
        schema,
        sizing_col,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[ArrowColumns], KernelOutput],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to each group. Groups are loaded fully into memory, so choose keys that bound their size."""
    build_batch = _batch_builder(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        columns = {name: group[name].combine_chunks() for name in group.column_names}
        return pa.Table.from_batches(map(build_batch, kernel(columns)), arrow_schema)

    return df.groupBy(*keys).applyInArrow(apply, schema)


def join_blocks(
    build_df: DataFrame,
    probe_df: DataFrame,
    n_blocks: int,
    kernel: Callable[[ArrowColumns, ArrowColumns], KernelOutput],
    schema: str,
    streamed: bool = False,
) -> DataFrame:
    """Join two DataFrames on their `block` column (0 to `n_blocks` - 1), using one task per block.

    `kernel` receives a block's build-side rows and its probe-side rows, which may be empty. Blocks with no
    build-side rows are skipped. If the probe side is unbounded, set `streamed` to call `kernel` once per
    non-empty probe batch instead of buffering it.
    """
    to_batch = _batch_builder(build_df.sparkSession, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build_chunks, probe_chunks = [], []
        for batch in batches:
            build_chunks += (
                [batch["held"].drop_null()]
                if batch["held"].null_count < len(batch)
                else []
            )
            probe_chunk = batch["visitor"].drop_null()
            if not streamed:
                probe_chunks.append(probe_chunk)
            elif build_chunks and len(probe_chunk):
                yield from map(
                    to_batch, kernel(_fields(build_chunks), _fields([probe_chunk]))
                )
        if build_chunks and not streamed:
            yield from map(
                to_batch, kernel(_fields(build_chunks), _fields(probe_chunks))
            )

    combined = build_df.selectExpr("INT(block)", "struct(*) AS held").unionByName(
        probe_df.selectExpr("INT(block)", "struct(*) AS visitor"),
        allowMissingColumns=True,
    )
    return (
        combined.repartitionById(n_blocks, "block")
        .sortWithinPartitions(F.isnull("held"))
        .mapInArrow(apply, schema)
    )


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in the shared scratch directory and reads it back.

    The tables survive executor loss and truncate lineage. They are deleted when the context exits, so
    any result derived from them must be persisted elsewhere first.
    """
    folder = Folder(spark, new_scratch_path(spark, purpose))
    table_ids = count()

    def materialize(df: DataFrame) -> DataFrame:
        path = (folder / str(next(table_ids))).path
        with settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        folder.remove()


def _slice_by_bytes(values: pa.Array) -> Iterator[slice]:
    if pa.types.is_list(values.type):
        return bounded_slices(
            8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
        )
    return bounded_slices(pc.binary_length(values).fill_null(0).to_numpy())


def _fields(chunks: list[pa.StructArray]) -> ArrowColumns:
    rows = pa.concat_arrays(chunks)
    return dict(zip(rows.type.names, rows.flatten(), strict=True))


def _batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[tuple], pa.RecordBatch]:
    prepare_workers(spark)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)
