"""NumPy and Arrow helpers for processing record batches inside Spark tasks.

A ragged array is a flat array of values with `offsets`: row i holds `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 1024 * 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit each run of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def bytes_to_ragged(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a ragged byte array. Nulls become empty rows."""
    binary = strings.cast(pa.large_binary())
    binary = binary.fill_null(b"") if binary.null_count else binary
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lists_to_ragged(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric list array to a ragged array. Null lists become empty rows."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each row's raw bytes."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(data, offsets).view(pa.large_string())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value, which Spark transfers faster than a list."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(packed_rows: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of `pack_rows` into a matrix. Requires at least one row."""
    return bytes_to_ragged(packed_rows)[0].view(dtype).reshape(len(packed_rows), -1)


def bounded_slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class Words(NamedTuple):
    """Tokenized texts, dictionary-encoded as indices into `distinct` so each unique word is processed once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation: bytes | None = None) -> "Words":
        """Split texts on ASCII whitespace after applying the optional byte `translation` table."""
        data, offsets = bytes_to_ragged(texts)
        if translation:
            data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
        tokens = pc.ascii_split_whitespace(to_string_array(data, offsets))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_word],
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> "Words":
        """Split texts before each flagged byte. Lossless: concatenating the words restores the texts."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )


def make_separator_table(separators: str) -> bytes:
    """Build a translation table for `Words.split` that maps the given ASCII separators to spaces."""
    return bytes.maketrans(separators.encode("ascii"), b" " * len(separators))
