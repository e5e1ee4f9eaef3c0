"""Sample SentencePiece segmentations for subword regularization (Kudo, 2018), and decode them losslessly.

The possible segmentations of a text into vocabulary pieces form a lattice. Forward filtering sums the
probability of the paths up to each position; backward sampling then starts from the end and samples each
piece in proportion to the probability of the paths ending with it. This samples exactly from the
distribution over all segmentations.
"""

from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spokeline.llm import arrays
from spokeline.llm.tasks import (
    ArrowColumns,
    KernelOutput,
    make_batch_udf,
    column,
    map_slices,
    text_column,
)

_SPACE_MARK = "▁"
_SPACE = ord(" ")
# This byte never occurs in UTF-8, so no piece can match across it.
_BOUNDARY_BYTE = 0xFF
_DEAD_END, _ROOT = 0, 1


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    alpha: float = 0.2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample one segmentation per input row, returning the row's id, the token `ids` and a `lossless` flag.

    A segmentation is sampled in proportion to its probability to the power `alpha`: 0 samples uniformly,
    and a large value picks the most likely one. The sample depends only on `seed`, the id and the text,
    so it is deterministic across retries and partitionings; use a different seed for each epoch.
    `lossless` reports whether decoding the ids reproduced the text.

    Texts are neither truncated nor normalized. Out-of-vocabulary characters and the SentencePiece space
    marker are encoded with byte fallback. A null text gives null ids and an empty text an empty list.
    Duplicate rows get the same sample, a null id is treated like any other key, and other columns are ignored.
    """
    df = docs.select(column(id_col).alias("id"), text_column(text_col).alias("text"))

    def sample_batch(batch: ArrowColumns) -> KernelOutput:
        model = piece_model(model_path)
        texts = batch["text"]
        ids = model.sample(texts, batch["seed"].to_numpy(), alpha)
        yield batch["id"], ids, pc.equal(model.decode(ids), texts).fill_null(True)

    schema = f"id {df.schema['id'].dataType.simpleString()}, ids ARRAY<INT>, lossless BOOLEAN"
    seeded = df.withColumn(
        "seed", F.xxhash64(F.lit(seed).cast("long"), F.col("id").cast("string"))
    )
    return map_slices(seeded, sample_batch, schema, "text").withColumnRenamed(
        "id", id_col
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode the token ids in `ids_col` into `text_col`. A null list decodes to null.

    Control pieces, null list elements and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    decode_udf = make_batch_udf(
        df.sparkSession, lambda ids: piece_model(model_path).decode(ids), "BINARY"
    )
    return df.withColumn(
        text_col,
        F.make_valid_utf8(
            decode_udf(column(ids_col).cast("array<int>")).cast("string")
        ),
    )


class _Lattice(NamedTuple):
    """A segmentation lattice. The edges ending at each byte are stored longest first, starting at `first[byte]`.

    `cumulative` is the cumulative sampling probability over the edges ending at the same byte, and exceeds 1
    for the last one. `stretch_offsets` delimits spans that no edge crosses, so spans are sampled independently.
    """

    first: np.ndarray
    pieces: np.ndarray
    cumulative: np.ndarray
    stretch_offsets: np.ndarray


class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback, stored as a trie over UTF-8 bytes."""

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        self._byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(processor.is_byte(int(piece)) for piece in self._byte_pieces):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_pieces = {
            piece: processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in ids
            if not any(check(piece) for check in special_checks)
        }
        bytes_by_piece = normal_pieces | {
            piece: bytes([byte])
            for byte, piece in enumerate(self._byte_pieces.tolist())
        }
        self._spellings = pa.array(
            [*(bytes_by_piece.get(piece, b"") for piece in ids), b""], pa.large_binary()
        )
        self._lengths = pc.binary_length(self._spellings).to_numpy()
        self._adds_space = processor.encode("a", out_type=str)[0].startswith(
            _SPACE_MARK
        )
        self._splits_at_spaces = not any(
            b" " in piece_bytes.lstrip(b" ") for piece_bytes in normal_pieces.values()
        )
        self._steps, self._piece_at = _build_trie(normal_pieces)
        self.log_probabilities = _log_probabilities(
            np.array([processor.get_score(piece) for piece in ids]), normal_pieces
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample one segmentation per text, using random numbers derived from its seed and the byte position."""
        data, offsets = arrays.bytes_to_ragged(texts)
        if self._adds_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
            offsets = offsets + arrays.lengths_to_offsets(is_nonempty)
        is_word_start = np.zeros(len(data), bool)
        is_word_start[1:] = (
            (data[1:] == _SPACE) & (data[:-1] != _SPACE) & self._splits_at_spaces
        )
        words = arrays.Words.cut(data, offsets, is_word_start)
        word_bytes, word_offsets = arrays.bytes_to_ragged(words.distinct)
        lattice = self._filter_forward(word_bytes, word_offsets, alpha)

        first_span = np.searchsorted(lattice.stretch_offsets, word_offsets)
        span_counts = np.diff(first_span)[words.codes]
        spans = arrays.ranges(first_span[words.codes], span_counts)
        span_seeds = np.repeat(
            seeds - offsets[:-1],
            np.diff(arrays.lengths_to_offsets(span_counts)[words.offsets]),
        )
        sampled = self._sample_backward(lattice, spans, span_seeds)
        ends = np.flatnonzero(sampled >= 0)
        list_offsets = pa.array(np.searchsorted(ends, offsets), pa.int32())
        return pa.ListArray.from_arrays(
            list_offsets, sampled[ends], mask=texts.is_null()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        empty_piece_id = len(self._spellings) - 1
        pieces = np.minimum(
            ids.flatten().fill_null(-1).to_numpy().astype(np.uint32), empty_piece_id
        )
        data, piece_offsets = arrays.bytes_to_ragged(self._spellings.take(pieces))
        texts = arrays.to_binary_array(
            data,
            piece_offsets[
                arrays.lengths_to_offsets(
                    pc.list_value_length(ids).fill_null(0).to_numpy()
                )
            ],
        )
        if self._adds_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(ids.is_valid(), texts, None)

    def _edges(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (end positions, piece ids) for all piece matches in the words, grouped by ascending length."""
        delimited = np.insert(data, offsets[1:], _BOUNDARY_BYTE)
        starts = np.arange(len(data))
        positions = starts + arrays.offsets_to_row_indices(offsets)
        states = np.full(len(data), _ROOT)
        char_indices = np.cumsum(data & 0xC0 != 0x80)
        has_piece = np.zeros(len(data) + 1, bool)
        edges = []
        while len(starts):
            states = self._steps.take(states << 8 | delimited.take(positions))
            active = np.flatnonzero(states)
            starts = starts.take(active)
            positions = positions.take(active) + 1
            states = states.take(active).astype(np.intp)
            pieces = self._piece_at.take(states)
            matches = np.flatnonzero(pieces >= 0)
            ends = starts.take(matches) + len(edges)
            if len(edges) < 4:
                has_piece[
                    char_indices[
                        ends[char_indices[ends] == char_indices[ends - len(edges)]]
                    ]
                ] = True
            edges.append((ends, pieces.take(matches)))
        fallback_positions = np.flatnonzero(~has_piece[char_indices])
        return [
            (fallback_positions, self._byte_pieces[data[fallback_positions]]),
            *edges,
        ]

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> _Lattice:
        edges = self._edges(data, offsets)
        edge_counts = np.zeros(len(data), np.intp)
        min_starts = np.arange(len(data) + 1)
        for ends, pieces in edges:
            edge_counts[ends] += 1
            min_starts[ends] = ends + 1 - self._lengths[pieces]
        span_offsets = np.flatnonzero(
            np.minimum.accumulate(min_starts[::-1])[::-1] == np.arange(len(data) + 1)
        )
        depths = arrays.ranges(0, np.diff(span_offsets))

        # Order edges by the depth of their end within its span, so each step handles one depth across all spans.
        targets = np.flatnonzero(edge_counts)
        targets = targets[
            np.argsort(
                depths[targets].astype(np.min_scalar_type(depths.max(initial=0))),
                kind="stable",
            )
        ]
        edge_offsets = arrays.lengths_to_offsets(edge_counts[targets])
        first_edge = np.zeros(len(data), np.intp)
        pieces = np.empty(edge_offsets[-1], np.int32)
        first_edge[targets] = edge_offsets[1:]
        for ends, matched_pieces in edges:
            first_edge[ends] -= 1
            pieces[first_edge[ends]] = matched_pieces

        log_weights = alpha * self.log_probabilities
        log_forward = np.zeros(len(data))
        cumulative = np.empty(len(pieces), np.float32)
        for low, high in pairwise(arrays.run_offsets(depths[targets]).tolist()):
            ends = targets[low:high]
            starts = edge_offsets[low:high] - edge_offsets[low]
            edge_slice = slice(edge_offsets[low], edge_offsets[high])
            sizes = edge_counts[ends]
            lengths = self._lengths[pieces[edge_slice]]
            prefix_scores = log_forward[np.repeat(ends, sizes) - lengths] * (
                lengths <= depths[ends[0]]
            )
            scores = prefix_scores + log_weights[pieces[edge_slice]]
            max_scores = np.maximum.reduceat(scores, starts)
            exp_scores = np.exp(scores - np.repeat(max_scores, sizes))
            running_sums = np.cumsum(exp_scores)
            running_sums -= np.repeat(running_sums[starts] - exp_scores[starts], sizes)
            totals = running_sums[starts + sizes - 1]
            log_forward[ends] = max_scores + np.log(totals)
            cumulative[edge_slice] = running_sums / np.repeat(totals, sizes)
        cumulative[edge_offsets[1:] - 1] = 2
        return _Lattice(first_edge, pieces, cumulative, span_offsets)

    def _sample_backward(
        self, lattice: _Lattice, spans: np.ndarray, span_seeds: np.ndarray
    ) -> np.ndarray:
        """Return the sampled piece ending at each byte of the concatenated spans, or -1 where none ends."""
        remaining = np.diff(lattice.stretch_offsets)[spans]
        output_offsets = arrays.lengths_to_offsets(remaining)
        sampled = np.full(output_offsets[-1], -1, np.int32)
        lattice_offsets, output_offsets = (
            lattice.stretch_offsets[spans] - 1,
            output_offsets[:-1] - 1,
        )
        while len(remaining):
            uniforms = (
                arrays.mix64(span_seeds + output_offsets + remaining) >> np.uint64(40)
            ).astype(np.float32) / np.float32(1 << 24)
            edges = lattice.first.take(lattice_offsets + remaining)
            to_advance = np.flatnonzero(lattice.cumulative.take(edges) <= uniforms)
            while len(to_advance):
                edges[to_advance] += 1
                to_advance = to_advance[
                    lattice.cumulative.take(edges.take(to_advance))
                    <= uniforms.take(to_advance)
                ]
            sampled[output_offsets + remaining] = pieces = lattice.pieces.take(edges)
            remaining = remaining - self._lengths.take(pieces)
            active = np.flatnonzero(remaining)
            remaining, lattice_offsets, output_offsets, span_seeds = (
                values.take(active)
                for values in (remaining, lattice_offsets, output_offsets, span_seeds)
            )
        return sampled


@cache
def piece_model(path: str) -> PieceModel:
    """Load the model at `path`, cached per process."""
    return PieceModel(path)


def _build_trie(bytes_by_piece: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the trie's transition table, indexed by `state << 8 | byte`, and each state's piece id (or -1)."""
    transitions, terminal_pieces = {}, {}
    for piece, piece_bytes in bytes_by_piece.items():
        state = _ROOT
        for byte in piece_bytes:
            state = transitions.setdefault(
                state << 8 | byte, _ROOT + 1 + len(transitions)
            )
        terminal_pieces[state] = piece
    num_states = _ROOT + 1 + len(transitions)
    table = np.full(num_states << 8, _DEAD_END, np.min_scalar_type(num_states))
    piece_by_state = np.full(num_states, -1, np.int32)
    table[list(transitions)] = list(transitions.values())
    piece_by_state[list(terminal_pieces)] = list(terminal_pieces.values())
    return table, piece_by_state


def _log_probabilities(
    scores: np.ndarray, normal_pieces: dict[int, bytes]
) -> np.ndarray:
    """Return the log probability of each piece.

    Unigram scores are used as is. BPE models have only integer ranks, which are converted using Zipf's law.
    """
    pieces = np.array(list(normal_pieces))
    if np.all(scores[pieces] == np.round(scores[pieces])):
        frequencies = 1 / np.arange(1, len(pieces) + 1)
        scores[pieces[np.argsort(-scores[pieces], kind="stable")]] = np.log(
            frequencies / frequencies.sum()
        )
    return np.where(
        np.isin(np.arange(len(scores)), pieces), scores, scores[pieces].min()
    )
