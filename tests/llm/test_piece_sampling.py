"""Test sampled subword segmentations against exhaustive enumeration, and check that they decode losslessly."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from spokeline.llm.piece_sampling import (
    decode_pieces,
    piece_model,
    sample_segmentations,
)
from spokeline.llm.queries import SENTENCEPIECE_MODEL_FILE
from spokeline.llm.tokens import vocabulary_path
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    long_text,
    create_arrow_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def processor(path):
    return SentencePieceProcessor(model_file=path)


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if not processor.is_unknown(piece_id := processor.piece_to_id(text[:length])):
            yield from (
                (piece_id, *suffix_ids)
                for suffix_ids in enumerate_segmentations(processor, text[length:])
            )


@pytest.mark.parametrize(
    "text, alpha", [("there", 0.0), ("into it", 0.2), ("été.", 0.1), ("another", 50.0)]
)
def test_sample_frequencies_match_segmentation_probabilities(
    path, processor, text, alpha
):
    model, num_samples = piece_model(path), 100_000
    segmentations = list(
        enumerate_segmentations(processor, f" {text}".replace(" ", "▁"))
    )
    scores = np.array(
        [alpha * model.log_probabilities[list(ids)].sum() for ids in segmentations]
    )
    probabilities = np.exp(scores - np.logaddexp.reduce(scores))
    counts = Counter(
        map(
            tuple,
            model.sample(
                pa.array([text] * num_samples), np.arange(num_samples) << 20, alpha
            ).to_pylist(),
        )
    )
    assert set(counts) <= set(segmentations)
    assert [counts[ids] / num_samples for ids in segmentations] == pytest.approx(
        probabilities, abs=0.006
    )


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.none() | strategies.text() | strategies.text("a ▁\né"), min_size=1
    )
)
def test_texts_round_trip_with_model_and_sentencepiece_decoders(path, processor, texts):
    model = piece_model(path)
    ids = model.sample(pa.array(texts, pa.string()), np.arange(len(texts)), 0.2)
    assert model.decode(ids).cast(pa.string()).to_pylist() == texts
    assert [
        piece_ids if piece_ids is None else processor.decode(piece_ids)
        for piece_ids in ids.to_pylist()
    ] == texts


def test_edge_case_and_long_texts_round_trip(spark, path):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, long_text(), *[(None, "no id")] * 2])
    sampled_df = sample_segmentations(with_conflicting_columns(docs_df), path)
    assert to_multiset(
        decode_pieces(sampled_df.filter("lossless"), path).select("doc_id", "text")
    ) == to_multiset(docs_df)


def test_sampling_depends_only_on_seed_doc_id_and_text(spark, path):
    def collect_samples(docs_df, seed=0):
        return {
            row.doc_id: tuple(row.ids)
            for row in sample_segmentations(docs_df, path, seed=seed).collect()
        }

    docs_df = documents(spark, [long_text()[:300]] * 20)
    baseline = collect_samples(docs_df)
    assert len(set(baseline.values())) == 20
    assert (
        collect_samples(docs_df.filter("doc_id > 6").repartition(3)).items()
        < baseline.items()
    )
    assert set(collect_samples(docs_df, seed=1).values()).isdisjoint(baseline.values())


def test_decode_skips_control_and_invalid_ids_and_replaces_invalid_utf8(
    spark, path, processor
):
    ids = [
        processor.bos_id(),
        *processor.encode("a"),
        None,
        -1,
        10**6,
        processor.piece_to_id("<0xFF>"),
    ]
    assert (
        decode_pieces(create_arrow_df(spark, [(ids,)], "ids ARRAY<INT>"), path)
        .first()
        .text
        == "a�"
    )
