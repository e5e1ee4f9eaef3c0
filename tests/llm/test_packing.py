"""Test packing documents into token sequences, using synthetic texts."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings, strategies

from spokeline.llm.bin_search import pack_best_fit, improve_packing, pack_shard
from spokeline.llm.packing import assemble_sequences, split_into_pieces, pack
from spokeline.llm.queries import BYTE_BPE_FILE
from spokeline.llm.tokens import vocabulary_path
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    unpack_ids,
    documents,
    reference_token_ids,
    generate_text,
    create_arrow_df,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id LONG, piece INT, length LONG"


def fills(bins, sizes):
    return sorted(sum(sizes[item] for item in items) for items in bins)


@pytest.mark.parametrize(
    "sizes, start, expected",
    [
        ([6, 4], [[0], [1]], [10]),
        ([6, 3, 4, 2, 5], [[0, 1], [2, 4], [3]], [10, 10]),
        ([5, 2, 2, 5, 4, 2], [[0, 1, 2], [3, 4], [5]], [10, 10]),
    ],
    ids=["move", "one for one", "two for one"],
)
def test_moves_and_swaps_eliminate_a_bin(sizes, start, expected):
    assert fills(improve_packing(start, sizes, 10), sizes) == expected


@pytest.mark.parametrize(
    "crowded, other",
    [
        ([*range(20, 170, 10), 693], [698, 1344]),
        ([100, 110, 120, 130, 140, 600, 843], [745, 1297]),
    ],
    ids=["largest of sixteen", "pair with a large item"],
)
def test_swaps_any_item_or_pair_from_bin_with_many_items(crowded, other):
    sizes = [11, *other, *crowded]
    assert fills(
        improve_packing([[0], [1, 2], list(range(3, len(sizes)))], sizes, 2048), sizes
    ) == [2048, 2048]


def test_local_search_recovers_most_capacity_wasted_by_best_fit():
    rng = random.Random(1)
    sizes = [rng.randint(450, 900) for _ in range(1500)]
    lower_bound = sum(sizes) / 2048
    assert len(pack_shard(sizes, 2048)) - lower_bound < 0.4 * (
        len(pack_best_fit(sizes, 2048)) - lower_bound
    )


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.integers(0, 200)))
def test_every_item_is_placed_once_and_no_bin_overflows(sizes):
    bins = pack_shard(sizes, 200)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert max(fills(bins, sizes), default=0) <= 200 and len(bins) <= len(
        pack_best_fit(sizes, 200)
    )


def test_packing_preserves_all_tokens_and_splits_only_long_documents(
    spark, as_if_large
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(40)) for _ in range(300)),
        generate_text(rng, 20_000),
    ]
    rows = [
        *enumerate([*texts, " a" * 63, " a" * 64, " a" * 127]),
        (0, None),
        (None, "no id"),
    ]
    pieces_df = split_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        vocabulary_path(BYTE_BPE_FILE),
        capacity=64,
    )
    packed_df = pack(with_conflicting_columns(pieces_df), capacity=64, shard_size=500)
    sequences = {
        row.sequence_id: unpack_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = reference_token_ids(text)
        for piece, stop in enumerate(range(len(ids), 0, -64)[::-1]):
            expected[
                doc_id, piece, max(stop - 64, 0), tuple(ids[max(stop - 64, 0) : stop])
            ] += 1
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )
    lengths = list(map(len, sequences.values()))
    assert sum(lengths) == sum(len(piece[3]) for piece in expected.elements())
    assert max(lengths) == 64 and len(lengths) <= sum(lengths) / 64 + 5


def test_packing_plan_is_independent_of_partitioning(spark):
    pieces_df = create_arrow_df(
        spark,
        [(doc_id, 0, [None, 700, 700, doc_id][doc_id % 4]) for doc_id in range(400)],
        PIECES_SCHEMA,
    )
    assert to_multiset(pack(pieces_df, shard_size=100)) == to_multiset(
        pack(pieces_df.repartition(5), shard_size=100)
    )


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError, match="do not fit"):
        pack(create_arrow_df(spark, [(1, 0, 2049)], PIECES_SCHEMA))
