"""Tokenize text with a `tokenizers` vocabulary. Token ids are stored in binary columns as little-endian uint32."""

import os
import string
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from spokeline.llm import arrays
from spokeline.llm.tasks import make_batch_udf

ID_TYPE = np.dtype("<u4")

_MEMORY_BYTES = 40 * 1024 * 1024
_STALE_FRACTION = 0.8
_WORDS_PER_CALL = 4096
_OTHER, _SPACE, _SYMBOL, _LETTER = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(b" \n")] = _SPACE
_BYTE_CLASSES[list((string.digits + string.punctuation).encode())] = _SYMBOL
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder` (default: TOKENIZER_DIR). It must also exist on executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(spark: SparkSession, ids: Column | str) -> Column:
    """Convert a binary column of token ids to an array of integers."""

    def unpack(packed_ids: pa.Array) -> pa.Array:
        data, offsets = arrays.bytes_to_ragged(packed_ids)
        return arrays.to_list_array(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    return make_batch_udf(spark, unpack, "ARRAY<LONG>")(ids)


class Encoder:
    """Encodes texts without adding special tokens. Special token strings in the input are treated as plain text.

    Byte-level BPE never merges across certain word boundaries. For these vocabularies, only uncached
    words are passed to the tokenizer, which produces the same ids several times faster.
    """

    def __init__(self, path: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _preserves_word_boundaries(self._tokenizer)
        self._memory = _WordCache()
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids followed by `end_id` as a ragged array. Null texts are treated as empty."""
        data, offsets = arrays.bytes_to_ragged(texts)
        split_mask = (
            _find_safe_split_offsets(data, offsets)
            if self._by_words
            else np.zeros(len(data), bool)
        )
        words = arrays.Words.cut(data, offsets, split_mask)
        id_bytes, byte_offsets = arrays.bytes_to_ragged(
            self._ids_of(words.distinct).take(words.codes)
        )
        offsets = byte_offsets[words.offsets] // ID_TYPE.itemsize
        return np.insert(
            id_bytes.view(ID_TYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        keys = arrays.hash_strings(words)
        ids = self._memory.look_up(words, keys)
        is_miss = ids.is_null()
        misses = words.filter(is_miss)
        id_chunks = [ids[:0]]
        for i in range(0, len(misses), _WORDS_PER_CALL):
            batch = (
                misses[i : i + _WORDS_PER_CALL]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            id_chunks.append(
                arrays.to_binary_array(
                    *arrays.lists_to_ragged(pa.array(id_lists, pa.list_(pa.uint32())))
                )
            )
        new_ids = pa.concat_arrays(id_chunks)
        self._memory.add(misses, keys[is_miss.to_numpy(zero_copy_only=False)], new_ids)
        return pc.replace_with_mask(ids, is_miss, new_ids)


class _WordCache:
    """Caches token ids per word in columnar arrays sorted by hash, using a third of the memory of a dict.

    Frequent words tend to appear first, so a full cache accepts no new entries. It is cleared when
    its miss rate gets too high.
    """

    def __init__(self) -> None:
        self._clear()

    def look_up(self, words: pa.Array, keys: np.ndarray) -> pa.Array:
        """Return the cached token ids for each word, or null on a cache miss."""
        if not len(self._keys):
            return pa.nulls(len(words), pa.large_binary())
        order = np.argsort(keys)
        indices = np.empty(len(keys), np.intp)
        indices[order] = np.searchsorted(self._keys[:-1], keys[order])
        ids = pc.if_else(
            pc.equal(self._words.take(indices), words), self._ids.take(indices), None
        )
        if (
            self._is_full
            and ids.null_count > _STALE_FRACTION * len(ids) > _WORDS_PER_CALL
        ):
            self._clear()
        return ids

    def add(self, words: pa.Array, keys: np.ndarray, ids: pa.Array) -> None:
        if not self._is_full:
            keys = np.concatenate([self._keys, keys])
            order = np.argsort(keys, kind="stable")
            self._keys = keys[order]
            self._words = pa.concat_arrays([self._words, words]).take(order)
            self._ids = pa.concat_arrays([self._ids, ids]).take(order)

    @property
    def _is_full(self) -> bool:
        return (
            self._keys.nbytes + self._words.nbytes + self._ids.nbytes >= _MEMORY_BYTES
        )

    def _clear(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._words = self._ids = pa.array([], pa.large_binary())


@cache
def encoder(path: str) -> Encoder:
    """Return the encoder for a vocabulary file, cached per process."""
    return Encoder(path)


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(tokenizer.model, models.BPE)
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where the byte-level pre-tokenizer starts a new word regardless of context."""
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8)
    prev_classes = classes[:-1]
    next_classes = classes[1:]
    split_mask = np.zeros(len(data), bool)
    split_mask[:-1] = (data[:-1] == ord(" ")) & (next_classes > _SPACE)
    split_mask[offsets[offsets > 0] - 1] = False
    split_mask[1:] |= (prev_classes > next_classes) & (next_classes != _OTHER)
    return split_mask
