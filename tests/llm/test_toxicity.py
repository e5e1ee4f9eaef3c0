"""Test the toxicity classifier trained on document-level labels, using synthetic texts and insults."""

import random

import numpy as np
import pytest

from spokeline.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    long_text,
    generate_text,
    create_arrow_df,
    with_conflicting_columns,
)

INSULTS = ["grobnik", "zuffel", "жмых", "blatchy"]
LABELS = "doc_id LONG, toxic INT"


def generate_labeled_texts(seed, count):
    rng, texts, labels = random.Random(seed), [], []
    for doc_id in range(count):
        words = generate_text(rng, rng.randrange(5, 200)).split()
        if is_toxic := rng.random() < 0.15:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
        labels.append((doc_id, int(is_toxic)))
    return texts, labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_labeled_texts(1, 1200)
    noisy_labels = [
        (doc_id, 1 - toxic if doc_id % 70 == 0 else toxic) for doc_id, toxic in labels
    ]
    noisy_labels += [(None, 1), (1200, None), (1201, 1)]
    docs_df = with_conflicting_columns(documents(spark, [*texts, "kalo", None]))
    return train_toxicity_model(
        docs_df,
        with_conflicting_columns(create_arrow_df(spark, noisy_labels, LABELS)),
        documents_per_label=600,
    )


def test_classifies_held_out_documents(spark, model):
    texts, labels = generate_labeled_texts(2, 400)
    predictions = dict(
        score_toxicity(documents(spark, texts), model)
        .select("doc_id", "predicted")
        .collect()
    )
    assert np.mean([predictions[doc_id] == toxic for doc_id, toxic in labels]) >= 0.99


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(spark, model):
    text = "Käse 🚲 ok. You “GROBNIK”, go!\n\nFine here?  Zuffel...yes"
    row = score_toxicity(documents(spark, [text]), model).first()
    assert [text[span.start : span.end] for span in row.offending] == [
        "You “GROBNIK”, go!",
        "Zuffel...yes",
    ]
    assert 1 - row.score == pytest.approx(
        np.exp(-model.leak) * np.prod([1 - span.score for span in row.offending])
    )


def test_detects_single_insult_at_end_of_long_text(spark, model):
    clean_text = (
        long_text()
        .replace("a", "e")
        .replace("i", "y")
        .replace("o", "u")
        .replace("n", "h")
        .replace("r", "w")
    )
    scored_df = (
        score_toxicity(documents(spark, [clean_text, f"{clean_text}. Blatchy."]), model)
        .drop("text")
        .orderBy("doc_id")
    )
    clean_row, toxic_row = scored_df.collect()
    assert (clean_row.predicted, toxic_row.predicted) == (0, 1) and toxic_row.offending[
        -1
    ].start == len(clean_text) + 2


def test_scores_edge_case_and_duplicate_rows_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *[(None, "жмых")] * 2])
    )
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert all(
        0 < row.score <= 1
        and row.predicted == (row.doc_id is None) == len(row.offending)
        for row in rows
    )
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        docs_df.filter("doc_id IS NOT NULL")
    )


@pytest.mark.parametrize(
    "labels", [[(0, 0), (1, 0)], [(0, 1), (1, 1)], [(0, 1), (1, 0)], [(8, 1), (9, 0)]]
)
def test_uninformative_labels_yield_no_toxic_predictions(spark, labels):
    docs_df = documents(spark, ["same text", "same text"])
    assert (
        drop_toxic(
            docs_df,
            train_toxicity_model(docs_df, create_arrow_df(spark, labels, LABELS)),
        ).count()
        == 2
    )


def test_detects_insult_that_only_cooccurs_with_others_in_training(spark):
    texts, labels = generate_labeled_texts(3, 1200)
    texts = [
        f"{text}. Snarvel." if toxic and doc_id % 4 == 0 else text
        for text, (doc_id, toxic) in zip(texts, labels)
    ]
    model = train_toxicity_model(
        documents(spark, texts), create_arrow_df(spark, labels, LABELS)
    )
    text = "Hello there. You snarvel! Goodbye."
    row = score_toxicity(documents(spark, [text]), model).first()
    assert [text[span.start : span.end] for span in row.offending] == ["You snarvel!"]


def test_toxic_near_duplicates_in_training_cause_no_false_negatives_or_positives(spark):
    (texts, labels), rng = generate_labeled_texts(4, 800), random.Random(4)
    clean_text = generate_text(rng, 400, ["pe", "qu", "xo", "wy", "fe", "hu", "je"])
    labels += [(len(texts) + i, 1) for i in range(400)]
    texts += [f"{clean_text} {INSULTS[0]} {i}" for i in range(400)]
    model = train_toxicity_model(
        documents(spark, texts), create_arrow_df(spark, labels, LABELS), max_cues=200
    )
    filtered_df = drop_toxic(documents(spark, [clean_text, *INSULTS]), model)
    assert [row.text for row in filtered_df.collect()] == [clean_text]
