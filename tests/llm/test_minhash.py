"""Test MinHash near-duplicate detection against brute-force pairwise comparison, using synthetic texts."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spokeline.llm import minhash
from spokeline.llm.minhash import MinHash, drop_near_duplicates, near_duplicates
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    long_text,
    generate_text,
    reference_components,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_deduplicate(texts):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    intersection_sizes = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(shingle_sets, 2)
    }
    edges = [
        (a, b)
        for (a, b), n in intersection_sizes.items()
        if n and 100 * n >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in reference_components(shingle_sets, edges).items()
    ]


def number_sequence_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def generate_near_duplicates(rng, count, edit_counts):
    words = generate_text(rng, 120).split()
    edit_positions = [
        rng.sample(range(120), rng.choice(edit_counts)) for _ in range(count)
    ]
    return [
        " ".join(
            str(rng.random()) if i in positions else word
            for i, word in enumerate(words)
        )
        for positions in edit_positions
    ]


def test_groups_match_brute_force_on_edge_cases_chains_and_threshold_boundary(
    spark, either_size
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tB",
        "a b ",
        "É",
        "é",
        "a b a b a b a b",
        "b a b a b a",
        "a b c d",
        "a b c d e",
    ]
    texts += [
        number_sequence_text(0, 79),
        number_sequence_text(0, 104),
        number_sequence_text(200, 278),
        number_sequence_text(200, 304),
    ]
    texts += [
        number_sequence_text(1000 + 10 * step, 1100 + 10 * step) for step in range(30)
    ]
    texts += [
        long_text(),
        long_text()[20_000:],
        *generate_near_duplicates(random.Random(1), 40, range(6)),
    ]
    assert to_multiset(
        near_duplicates(with_conflicting_columns(documents(spark, texts)))
    ) == to_multiset(brute_force_deduplicate(texts))


def test_block_splitting_preserves_matches_with_skewed_groups_and_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "_SKETCHES_PER_BLOCK", 30)
    monkeypatch.setattr(minhash, "_TEXTS_PER_BLOCK", 25)
    rng = random.Random(2)
    boilerplate = generate_text(rng, 60)
    texts = [generate_text(rng, 30)] * 100 + generate_near_duplicates(
        rng, 100, range(1, 6)
    )
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(5, 60))}" for _ in range(100)
    ]
    rng.shuffle(texts)
    assert to_multiset(near_duplicates(documents(spark, texts))) == to_multiset(
        brute_force_deduplicate(texts)
    )


@pytest.mark.parametrize("extra, error", [(4, 0.01), (40, 0.025), (100, 0.04)])
def test_odd_sketches_estimate_high_jaccard_similarity_within_tolerance(extra, error):
    hasher = MinHash()
    texts = [
        number_sequence_text(1000 * pair, 1000 * pair + 304 + extra_words)
        for pair in range(300)
        for extra_words in (0, extra)
    ]
    sketches = hasher.odd_sketches(
        hasher.samples(*hasher.shingle_sets(pa.array(texts)))
    )
    errors = hasher.estimate(
        np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    ) - 300 / (300 + extra)
    assert abs(errors.mean()) < error / 4 and errors.std() < error


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, "a"), (1, "a"), (2, "a"), (2, "a"), (None, "a"), (3, None)]
        )
    )
    expected = [(1, 1, 1, True), (2, 1, 1, False)] * 2 + [
        (None, 1, None, True),
        (3, 0, 3, True),
    ]
    assert to_multiset(near_duplicates(docs_df)) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(1, "a"), (None, "a"), (3, None)]
    )
