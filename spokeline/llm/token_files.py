"""Read and write a corpus as a single stream of token ids in document order, stored in plane-compressed files."""

import uuid
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm import arrays
from spokeline.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from spokeline.llm.tasks import (
    ArrowColumns,
    KernelOutput,
    column,
    map_partitions,
    map_slices,
    text_column,
)
from spokeline.llm.tokens import encoder
from spokeline.operators.ordered import sum_before, with_running_aggregates
from spokeline.scratch import checkpoint
from spokeline.sources.folders import Folder

MANIFEST = "manifest"

_WRITTEN_FILES_SCHEMA = (
    "part INT, number INT, file STRING, n_documents LONG, n_tokens LONG"
)
_DOCUMENTS_PER_FILE = 1 << 22
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    plane_bits: int = 8,
    chunk_ids: int = 65_536,
    tokens_per_file: int = 1 << 29,
) -> None:
    """Write each document's token ids and `end_id` to the new directory `path`, sorted by integer document id.

    Each task streams its range partition into files of about `tokens_per_file` tokens. The manifest, a
    Parquet table of each `file` and its global `start` offset, is written last. It lists only files
    from successful tasks, so partial files left by a lost executor are never read.

    Null and empty texts produce only `end_id`, and long texts are never truncated. Null ids sort first,
    and rows with duplicate ids are ordered by text. Other columns are ignored. Empty input produces an
    empty manifest. Raises `FileExistsError` if the directory already contains a manifest.
    """
    folder = Folder(docs.sparkSession, path)
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{path} already holds token files")
    uri = folder.create().uri
    layout = PlaneLayout(
        chunk_ids,
        max(encoder(tokenizer_path).vocabulary_size - 1, end_id).bit_length(),
        plane_bits,
    )

    def write_partition(slices: Iterator[ArrowColumns]) -> KernelOutput:
        fs, root = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        for file_index, first_slice in zip(count(), slices):
            file_name = (
                f"part-{partition_id:05d}-{file_index:03d}-{uuid.uuid4().hex}.tok"
            )
            with fs.open_output_stream(
                f"{root}/{file_name}", compression=None
            ) as stream:
                writer = PlaneWriter(stream, layout)
                for rows in chain([first_slice], slices):
                    writer.append(
                        rows["id"],
                        *encoder(tokenizer_path).encode(rows["text"], end_id),
                    )
                    if (
                        writer.n_tokens >= tokens_per_file
                        or writer.n_documents >= _DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish()
            yield [partition_id], [file_index], [file_name], [writer.n_documents], [
                writer.n_tokens
            ]

    texts = docs.select(
        column(id_col).cast("long").alias("id"), text_column(text_col).alias("text")
    )
    sorted_texts = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    written_files = checkpoint(
        map_partitions(sorted_texts, write_partition, _WRITTEN_FILES_SCHEMA, "text")
    )
    manifest = with_running_aggregates(
        written_files, [], ["part", "number"], start=sum_before("n_tokens")
    )
    manifest.select("file", "start", "n_documents", "n_tokens").write.parquet(
        (folder / MANIFEST).path
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    id_col: str = "doc_id",
    tokens_per_task: int = 1 << 24,
) -> DataFrame:
    """Read token files into one row per document with its id, global `start` offset, `n_tokens` and `ids`.

    Files are read in splits of `tokens_per_task` tokens. A document belongs to the split in which it starts.
    """
    folder = Folder(spark, path)
    uri = folder.uri

    def read_splits(splits: ArrowColumns) -> KernelOutput:
        fs, root = FileSystem.from_uri(uri)
        for file_name, file_start, split_start in zip(
            *(splits[key].to_pylist() for key in ("file", "start", "first"))
        ):
            with fs.open_input_file(f"{root}/{file_name}") as stream:
                yield from _documents(
                    PlaneReader(stream),
                    file_start,
                    split_start,
                    split_start + tokens_per_task,
                )

    manifest = spark.read.schema("file STRING, start LONG, n_tokens LONG").parquet(
        (folder / MANIFEST).path
    )
    splits = manifest.selectExpr(
        "file",
        "start",
        f"explode(sequence(0, n_tokens - 1, {tokens_per_task}L)) AS first",
    )
    total_tokens = manifest.agg(F.sum("n_tokens")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_tokens // tokens_per_task
    )
    documents = map_slices(
        splits.repartition(n_partitions),
        read_splits,
        "id LONG, start LONG, n_tokens LONG, ids BINARY",
        "file",
    )
    return documents.withColumnRenamed("id", id_col)


def _documents(
    reader: PlaneReader, file_start: int, split_start: int, split_end: int
) -> KernelOutput:
    """Yield the documents whose starting token offset within the file is in [`split_start`, `split_end`)."""
    doc_index = reader.documents()
    offsets = arrays.lengths_to_offsets(doc_index["n_tokens"].to_numpy())
    low, high = np.searchsorted(offsets[:-1], [split_start, split_end])
    doc_ids = doc_index["id"].combine_chunks()[low:high]
    offsets = offsets[low : high + 1]
    for doc_slice in arrays.bounded_slices(np.diff(offsets), _TOKENS_PER_BATCH):
        bounds = offsets[doc_slice.start : doc_slice.stop + 1]
        ids = arrays.to_binary_array(
            reader.read(int(bounds[0]), int(bounds[-1])), bounds - bounds[0]
        )
        yield doc_ids[doc_slice], file_start + bounds[:-1], np.diff(bounds), ids
