"""Test token IDs against the tokenizers library, and their round trip through bit- and byte-plane files."""

import io

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from spokeline.llm import tokens
from spokeline.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from spokeline.llm.queries import BYTE_BPE_FILE
from spokeline.llm.token_files import read_token_files, write_token_files
from spokeline.llm.tokens import encoder, unpack_token_ids, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    long_text,
    with_conflicting_columns,
)

# Use characters that exercise the different split rules of a byte-level pre-tokenizer.
TRICKY_TEXTS = strategies.lists(
    strategies.text("  \n\n\t'stlA1.é  \x1c\x85") | strategies.text(), min_size=1
)


def build_byte_plane_file(ids, layout):
    stream = io.BytesIO()
    writer = PlaneWriter(stream, layout)
    for chunk in np.array_split(ids, 7):
        writer.append(pa.array([1]), chunk, np.array([0, len(chunk)]))
    writer.finish()
    return stream


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=500)
@given(TRICKY_TEXTS)
def test_cached_encoding_matches_tokenizers_library(name, texts):
    ids, offsets = encoder(vocabulary_path(name)).encode(pa.array(texts), end_id=0)
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_full_or_stale_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 1000)
    small_cache_encoder = tokens.Encoder(vocabulary_path(BYTE_BPE_FILE))
    for start in (0, 3000, 50_000, 50_000):
        text = " ".join(map(str, range(start, start + 8000)))
        assert small_cache_encoder.encode(pa.array([text]), end_id=0)[
            0
        ].tolist() == reference_token_ids(text)


@pytest.mark.parametrize("id_bits, plane_bits", [(16, 8), (17, 8), (17, 1), (32, 1)])
def test_reads_arbitrary_token_ranges(id_bits, plane_bits):
    ids = np.random.default_rng(0).integers(2**id_bits, size=1000).astype("<u4")
    reader = PlaneReader(
        build_byte_plane_file(ids, PlaneLayout(99, id_bits, plane_bits))
    )
    for start, stop in [
        (0, 1000),
        (0, 0),
        (98, 100),
        (99, 198),
        (990, 5000),
        (500, 501),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_unused_high_bit_planes_add_little_storage_overhead():
    ids = np.random.default_rng(0).integers(8, size=80_000).astype("<u4")
    assert (
        build_byte_plane_file(ids, PlaneLayout(65_536, 32, 1)).tell()
        < 1.1 * len(ids) * 3 / 8
    )


def test_truncated_file_and_out_of_range_id_raise():
    ids = np.arange(300, dtype="<u4")
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(
            io.BytesIO(
                build_byte_plane_file(ids, PlaneLayout(99, 9, 8)).getvalue()[:-1]
            )
        )
    with pytest.raises(ValueError, match="8 bits"):
        build_byte_plane_file(ids, PlaneLayout(99, 8, 8))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_round_trip_in_doc_id_order(
    spark, tmp_path, as_if_large, plane_bits
):
    rows = [
        (None, "no id"),
        (-5, long_text()),
        *enumerate(EDGE_CASE_TEXTS),
        (90, "a"),
        (90, "b"),
        (90, "b"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    output_dir = tmp_path / "tokens 100%"
    write_token_files(
        docs_df,
        str(output_dir),
        vocabulary_path(BYTE_BPE_FILE),
        plane_bits=plane_bits,
        tokens_per_file=10,
    )
    (output_dir / "part-00000-000-of-a-lost-executor.tok").write_bytes(b"cut off")

    result_df = read_token_files(
        spark, str(output_dir), tokens_per_task=50_000
    ).withColumn("ids", unpack_token_ids(spark, "ids"))
    expected, start = [], 0
    for doc_id, text in rows:
        ids = reference_token_ids(text)
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert sorted(map(tuple, result_df.collect()), key=lambda row: row[1]) == expected
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), vocabulary_path(BYTE_BPE_FILE))
