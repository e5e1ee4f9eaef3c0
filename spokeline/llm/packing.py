"""Pack documents into fixed-length training sequences, splitting only those that are too long."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm import arrays
from spokeline.llm.bin_search import pack_shard
from spokeline.llm.tasks import (
    ArrowColumns,
    KernelOutput,
    column,
    map_groups,
    map_slices,
    temp_column_name,
    text_column,
)
from spokeline.llm.tokens import encoder
from spokeline.operators.ordered import with_row_number
from spokeline.scratch import materialize_to_parquet


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Returns one row per piece with the document id, the zero-based `piece` index, `start`, `length` and `ids`.
    A document that fits is a single piece. For a longer one, of any length, the first piece holds the
    remainder and the others are full. Null and empty texts produce only `eos_id`. Every row is treated as
    a document, even if its id is duplicated or null. Other columns are ignored.
    """

    def tokenize_and_split(batch: ArrowColumns) -> KernelOutput:
        token_ids, offsets = encoder(tokenizer_path).encode(batch["text"], eos_id)
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = arrays.ranges(0, piece_counts)
        stops = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(stops - capacity, 0)
        pieces = arrays.to_binary_array(
            token_ids, np.append(offsets[doc_indices] + starts, len(token_ids))
        )
        yield batch["id"].take(
            doc_indices
        ), piece_indices, starts, stops - starts, pieces

    texts = docs.select(
        column(id_col).cast("long").alias("id"), text_column(text_col).alias("text")
    )
    pieces = map_slices(
        texts,
        tokenize_and_split,
        "id LONG, piece INT, start LONG, length LONG, ids BINARY",
        "text",
    )
    return pieces.withColumnRenamed("id", id_col)


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    key_cols: Sequence[str] = ("doc_id", "piece"),
    shard_size: int = 8192,
) -> DataFrame:
    """Bin-pack pieces by `length`, adding each row's `sequence_id` and its contiguous `offset` in that sequence.

    Only lengths are shuffled for the search. Pieces are sorted by length, with ties broken by `key_cols`,
    and distributed round-robin to shards of at most `shard_size`, so every shard has the same length
    distribution regardless of skew. Each shard is packed with best fit and then improved by swaps.

    Duplicate rows are packed separately. A null length counts as 0, and a length above `capacity` is an error.
    Existing `sequence_id` and `offset` columns are overwritten and all others are preserved. Empty input
    produces no sequences.
    """
    row_id_col = temp_column_name()
    placement_col = temp_column_name()
    pieces = materialize_to_parquet(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id()), "pieces"
    )
    lengths = pieces.select(
        F.col(row_id_col).alias("row"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.struct(*map(column, key_cols)).alias("key"),
    )
    num_pieces, min_length, max_length = lengths.agg(
        F.count("*"), F.min("length"), F.max("length")
    ).first()
    if num_pieces and not 0 <= min_length <= max_length <= capacity:
        raise ValueError(
            f"Pieces of {min_length} to {max_length} tokens do not fit sequences of {capacity}"
        )

    ranked = with_row_number(lengths, "rank", [F.desc("length"), "key", "row"])
    sharded = ranked.selectExpr(
        "row",
        "length",
        "rank",
        f"rank % {max(1, -(-num_pieces // shard_size))} AS shard",
    )
    placements = map_groups(
        sharded,
        ["shard"],
        partial(_assign_sequences, capacity),
        "row LONG, sequence_id LONG, offset LONG",
    )
    placements = placements.select(
        F.col("row").alias(row_id_col),
        F.struct("sequence_id", "offset").alias(placement_col),
    )
    output_cols = {
        name: F.col(placement_col)[name] for name in ("sequence_id", "offset")
    }
    return (
        pieces.join(placements, row_id_col)
        .withColumns(output_cols)
        .drop(row_id_col, placement_col)
    )


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Concatenate each sequence's `ids`, keeping the `doc_ids` and `offsets` of its pieces for attention masking."""
    piece_struct = F.struct("offset", column(id_col).alias("doc_id"), "ids")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece_struct)).alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _assign_sequences(capacity: int, shard: ArrowColumns) -> KernelOutput:
    """Bin-pack one shard. A sequence's id is the rank of its first piece, which is unique across shards."""
    order = np.argsort(shard["rank"].to_numpy())
    row_ids, lengths, ranks = (
        shard[name].to_numpy()[order] for name in ("row", "length", "rank")
    )
    bins = pack_shard(lengths.tolist(), capacity)
    piece_indices = np.concatenate(bins)
    bin_offsets = arrays.lengths_to_offsets([len(bin_items) for bin_items in bins])
    bin_starts = bin_offsets[arrays.offsets_to_row_indices(bin_offsets)]
    token_offsets = arrays.lengths_to_offsets(lengths[piece_indices])
    yield row_ids[piece_indices], ranks[piece_indices[bin_starts]], token_offsets[
        :-1
    ] - token_offsets[bin_starts]
