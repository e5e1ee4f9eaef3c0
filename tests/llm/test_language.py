"""Test language identification on synthetic languages."""

import random

import numpy as np
import pytest

from spokeline.llm import language
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_arrow_df,
    with_conflicting_columns,
)

# The first two languages share most of their syllables.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ten", "sur", "va"],
    "ab": ["ka", "lo", "mi", "ten", "ção", "nh"],
    "cy": ["да", "не", "ство", "при", "ой"],
    "zh": ["自", "転", "車", "の", "駅"],
}


def generate_labelled_docs(spark, seed, docs_per_language, num_words):
    rng = random.Random(seed)
    rows = [
        (generate_text(rng, num_words, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(docs_per_language)
    ]
    return create_arrow_df(spark, rows, "text STRING, lang STRING")


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = create_arrow_df(
        spark,
        [(None, "aa"), ("123", "digits"), ("kalo", None)],
        "text STRING, lang STRING",
    )
    train_df = with_conflicting_columns(
        generate_labelled_docs(spark, 1, 150, 90).union(invalid_df)
    )
    return language.train_language_model(train_df, sample_size=400)


def test_identifies_language_of_held_out_texts(spark, model):
    assert model.languages == tuple(SYLLABLES)
    rows = language.identify_language(
        generate_labelled_docs(spark, 2, 100, 12), model
    ).collect()
    assert (
        np.mean([row.lang_pred == row.lang and not row.ambiguous for row in rows])
        >= 0.98
    )


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    text = generate_text(rng, 20_000, SYLLABLES["aa"]) + generate_text(
        rng, 300_000, SYLLABLES["cy"]
    )
    assert (
        language.identify_language(documents(spark, [text]), model)
        .select("lang_pred")
        .first()[0]
        == "cy"
    )


def test_marks_texts_without_letters_undetermined_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *[(None, "НЕСТВО приой")] * 2])
    )
    rows = language.identify_language(docs_df, model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (
            0 < row.score <= 1
        ) and row.label == "extra"
    filtered_df = language.filter_by_language(docs_df, model, ("cy",), min_lead=0.5)
    assert to_multiset(filtered_df) == to_multiset(docs_df.filter("doc_id IS NULL"))


@pytest.mark.parametrize(
    "labels, expected",
    [([None], ("und", 0.0, None, True)), (["aa"], ("aa", 1.0, None, False))],
)
def test_fewer_than_two_languages(spark, labels, expected):
    docs_df = create_arrow_df(
        spark, [("kalo", label) for label in labels], "text STRING, lang STRING"
    )
    assert (
        language.identify_language(
            docs_df, language.train_language_model(docs_df)
        ).first()[2:]
        == expected
    )


def test_text_shared_by_two_languages_is_ambiguous(spark):
    docs_df = create_arrow_df(
        spark, [("kalo", "ab"), ("kalo", "aa")], "text STRING, lang STRING"
    )
    assert language.identify_language(
        docs_df, language.train_language_model(docs_df)
    ).first()[2:] == ("aa", 0.5, "ab", True)


@pytest.mark.parametrize("languages", [4, 6, 7, 60])
def test_decode_corrects_bit_errors(languages):
    codewords = language.build_codebook(languages)
    correctable_bits = (language.code_distance(codewords) - 1) // 2
    margins = 3.0 * codewords
    margins[:, :correctable_bits] *= -1
    decoder = language.LanguageModel(
        (), codewords, np.zeros(0), np.ones(codewords.shape)
    )
    assert correctable_bits >= 1 and decoder.decode(margins).argmax(
        axis=1
    ).tolist() == list(range(languages))


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -2.0]])
    predictions = [
        language.LanguageModel((), codewords, np.zeros(0), np.array([reliability] * 2))
        .decode(margins)
        .argmax()
        for reliability in ([0.9, 0.9], [0.9, 0.3])
    ]
    assert predictions == [1, 0]
