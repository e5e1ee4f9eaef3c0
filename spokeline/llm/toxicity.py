"""Toxicity classification with multiple-instance learning: train on document labels, score sentences.

A document is clean only if all its sentences are, so sentence scores are aggregated with noisy-OR.
Fitting the aggregate to the document labels concentrates weight on the few words that explain them,
and the sentence scores then identify the offending sentences.
"""

import math
import string
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm import arrays
from spokeline.llm.minhash import MinHash
from spokeline.llm.tasks import (
    ArrowColumns,
    KernelOutput,
    make_batch_udf,
    column,
    map_slices,
    scratch_tables,
    text_column,
)
from spokeline.scratch import broadcast_if_small, checkpoint_with_size

_SENTENCE_SCHEMA = "STRUCT<start: LONG, end: LONG, score: DOUBLE>"
_PREDICTION_SCHEMA = (
    f"STRUCT<score: DOUBLE, predicted: INT, offending: ARRAY<{_SENTENCE_SCHEMA}>>"
)
_BAG_SCHEMA = "toxic BOOLEAN, draw LONG, sentences ARRAY<LONG>, cues ARRAY<LONG>"
_WITHOUT_PUNCTUATION = arrays.make_separator_table(string.punctuation)
_NON_ASCII_PUNCTUATION = "¡¿«»‘’‚“”„…–—、。！？，"
# A word's features are the word itself and its byte prefixes of these lengths, which approximate stemming.
_STEM_BYTES = range(4, 9)
_BIAS = -4.0
_MIN_LEAK = 1e-3
_MIN_LIFT = 3
# Z-score for the cue priors. It is high because cues are selected from many features (multiple comparisons).
_SAFETY_MARGIN = 4.0
_MIN_SENTENCE_SCORE = 0.25
# At this band size, texts with a Jaccard similarity below 0.5 rarely share a band.
_DEDUP_MINHASH = MinHash(bands=16, band_size=8)
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR classifier with sorted feature hashes (`cues`), their `weights`, and a `leak` term.

    A sentence without a cue scores 0, so length alone never makes a text toxic. The leak is the baseline
    hazard that a document is toxic without evidence from any sentence.
    """

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def predict(self, texts: pa.Array, threshold: float) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_idx, cue_idx = sentences.matches(self.cues)
        candidates, candidate_idx = np.unique(sentence_idx, return_inverse=True)
        hazards = _hazard(
            np.bincount(candidate_idx, self.weights[cue_idx], len(candidates))
        )
        text_idx = sentences.text[candidates]
        scores = -np.expm1(-self.leak - np.bincount(text_idx, hazards, len(texts)))

        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_idx, sentence_scores)
        is_offending = (scores[text_idx] >= threshold) & (
            sentence_scores >= max_scores[text_idx] / 2
        )
        spans = [
            *sentences.spans(candidates[is_offending]),
            sentence_scores[is_offending],
        ]
        offending = arrays.to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end", "score"]),
            np.searchsorted(text_idx[is_offending], np.arange(len(texts) + 1)),
        )
        prediction_fields = [scores, (scores >= threshold).astype(np.int32), offending]
        return pa.StructArray.from_arrays(
            prediction_fields, ["score", "predicted", "offending"]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    documents_per_label: int = 10_000,
    max_cues: int = 4096,
    max_fit_bytes: int = 64 * 1024 * 1024,
    sparsity: float = 0.5,
) -> ToxicityModel:
    """Train a model on the documents that `labels` marks as toxic (non-zero) or clean (0).

    Samples the full texts of at most `documents_per_label` ids per class by hash, and reweights them to
    the original class proportions. Spark counts their features and selects the `max_cues` most strongly
    associated with the toxic class. Only the cue occurrences are collected for fitting, and documents are
    downsampled if those exceed `max_fit_bytes`. `sparsity` is the L1 regularization strength.

    Null ids and null labels are ignored, and exact or near duplicates with the same label count once.
    If either class is missing, the model has no cues and classifies every text as clean.
    """
    binary_labels = labels.select(
        column(id_col).alias("id"),
        (column(label_col).cast("double") != 0).alias("toxic"),
    ).dropna()
    class_counts = dict(binary_labels.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), _MIN_LEAK)
    class_samples = [
        binary_labels.filter(predicate)
        .orderBy(F.xxhash64("id"))
        .limit(documents_per_label)
        for predicate in ("toxic", "NOT toxic")
    ]
    texts = docs.select(column(id_col).alias("id"), text_column(text_col).alias("text"))
    with scratch_tables(docs.sparkSession, "toxicity") as materialize:
        labelled = (
            texts.join(F.broadcast(reduce(DataFrame.union, class_samples)), "id")
            .drop("id")
            .distinct()
        )
        sample = _drop_near_duplicates(
            materialize(labelled.withColumn("draw", F.xxhash64("text")))
        )
        cues = _select_features(sample, max_cues)
        bags = checkpoint_with_size(
            map_slices(sample, partial(_build_bags, cues), _BAG_SCHEMA, "text")
        )
    downsample_factor = max(1, math.ceil(bags.byte_size / max_fit_bytes))
    training_bags = (
        bags.rows.filter(F.col("draw") % downsample_factor == 0)
        .toArrow()
        .sort_by([("draw", "ascending")])
    )
    toxic_sample_rate, clean_sample_rate = (
        min(1, documents_per_label / class_counts[label]) for label in (True, False)
    )
    return _fit_noisy_or(
        training_bags, cues, toxic_sample_rate / clean_sample_rate, sparsity
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add the columns `score`, `predicted` (1 if the score is at least `threshold`, else 0) and `offending`.

    `offending` lists the sentences of a toxic text that reach at least half its highest sentence score,
    each with `start` and `end` character offsets and its own `score`. Texts are never truncated. Null and
    empty texts get the score of a text without cues. Every row is scored, including duplicates. Input
    columns with the same names as the added ones are overwritten; the others are preserved.
    """
    prediction = _prediction_column(docs.sparkSession, model, text_col, threshold)
    return docs.withColumns(
        {name: prediction[name] for name in ("score", "predicted", "offending")}
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.filter(
        _prediction_column(docs.sparkSession, model, text_col, threshold)["predicted"]
        == 0
    )


class _Sentences:
    """Texts tokenized into sentences and words. Sentences end at line breaks and at spaces after `.`, `!` or `?`."""

    def __init__(self, texts: pa.Array):
        data, self._text_offsets = arrays.bytes_to_ragged(texts)
        is_boundary = np.append(data == ord("\n"), True)
        previous = data[:-1]
        is_boundary[1:-1] |= (data[1:] == ord(" ")) & (
            (previous == ord(".")) | (previous == ord("!")) | (previous == ord("?"))
        )
        is_boundary[self._text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self._strings = arrays.to_string_array(data, boundaries)
        self._first = np.searchsorted(boundaries, self._text_offsets)
        self.text = arrays.offsets_to_row_indices(self._first)
        self.words = arrays.Words.split(self._strings, _WITHOUT_PUNCTUATION)

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed features of each distinct word as a ragged array."""
        words = pc.utf8_trim(pc.utf8_lower(self.words.distinct), _NON_ASCII_PUNCTUATION)
        data, offsets = arrays.bytes_to_ragged(words)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.append(data, np.zeros(8, np.uint8)), 8
        )
        prefixes = windows[offsets[:-1]].view("<u8")[:, 0]
        stems = [prefixes & np.uint64(256**length - 1) for length in _STEM_BYTES]
        has_feature = np.diff(offsets)[:, None] >= [1, *_STEM_BYTES]
        features = np.column_stack([arrays.hash_strings(words), *stems])[has_feature]
        return features.view(np.int64), arrays.lengths_to_offsets(
            has_feature.sum(axis=1)
        )

    def matches(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cue occurrences as distinct (sentence index, cue index) pairs, sorted by sentence."""
        features, offsets = self.features()
        is_cue = pc.is_in(features, pa.array(cues)).to_numpy(zero_copy_only=False)
        cue_offsets = arrays.lengths_to_offsets(is_cue)[offsets]
        counts = np.diff(cue_offsets)[self.words.codes]
        token_idx = np.flatnonzero(counts)
        cue_idx = np.searchsorted(cues, features[is_cue])[
            arrays.ranges(cue_offsets[self.words.codes[token_idx]], counts[token_idx])
        ]
        sentence_idx = np.repeat(
            np.searchsorted(self.words.offsets, token_idx, "right") - 1,
            counts[token_idx],
        )
        return _distinct_pairs(sentence_idx, cue_idx)

    def spans(self, sentence_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given sentence's start and end character offsets in its text, excluding leading whitespace."""
        char_offsets = arrays.lengths_to_offsets(
            pc.utf8_length(self._strings).to_numpy()
        )
        ends = (
            char_offsets[sentence_idx + 1]
            - char_offsets[self._first[self.text[sentence_idx]]]
        )
        return (
            ends
            - pc.utf8_length(
                pc.utf8_ltrim_whitespace(self._strings.take(sentence_idx))
            ).to_numpy(),
            ends,
        )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop texts that share a MinHash band with a text that has the same label and a smaller hash (`draw`).

    Otherwise every word of a heavily duplicated toxic text would look like a cue.
    """
    duplicates = (
        map_slices(
            sample, _compute_band_keys, "toxic BOOLEAN, draw LONG, band LONG", "text"
        )
        .withColumn("first", F.expr("min(draw) OVER (PARTITION BY toxic, band)"))
        .filter("draw > first")
    )
    return sample.join(
        broadcast_if_small(duplicates.select("draw", "toxic")),
        ["draw", "toxic"],
        "left_anti",
    )


def _compute_band_keys(rows: ArrowColumns) -> KernelOutput:
    signatures = _DEDUP_MINHASH.samples(*_DEDUP_MINHASH.shingle_sets(rows["text"]))
    band_keys = (
        signatures.reshape(-1, _DEDUP_MINHASH.band_size).sum(axis=1).astype(np.int64)
    )
    text_idx = np.arange(len(band_keys)) // _DEDUP_MINHASH.bands
    yield rows["toxic"].take(text_idx), rows["draw"].take(text_idx), band_keys


def _select_features(sample: DataFrame, max_cues: int) -> np.ndarray:
    """Return the sorted hashes of the `max_cues` most significant features with enough lift in toxic texts."""
    class_counts = dict(sample.groupBy("toxic").count().collect())
    toxic_count = class_counts.get(True, 0)
    clean_count = class_counts.get(False, 0)
    if not toxic_count or not clean_count:
        return np.zeros(0, np.int64)
    # The null hypothesis is that the feature is equally frequent in both classes.
    log_likelihood_ratio = sum(
        F.expr(
            f"coalesce({count_col} * ln({count_col} / (in_toxic + in_clean) * {(toxic_count + clean_count) / class_size}D), 0)"
        )
        for count_col, class_size in (
            ("in_toxic", toxic_count),
            ("in_clean", clean_count),
        )
    )
    ranked_features = (
        map_slices(
            sample, _count_features, "feature LONG, in_toxic INT, in_clean INT", "text"
        )
        .groupBy("feature")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .filter(
            f"in_toxic >= {min(2, toxic_count)} AND in_toxic * {clean_count} >= {_MIN_LIFT} * in_clean * {toxic_count}"
        )
        .orderBy(log_likelihood_ratio.desc(), "feature")
    )
    return np.sort(
        np.array([row.feature for row in ranked_features.take(max_cues)], np.int64)
    )


def _count_features(rows: ArrowColumns) -> KernelOutput:
    """Yield each feature's document frequency in the toxic and clean texts of a slice."""
    sentences = _Sentences(rows["text"])
    text_idx, word_idx = _distinct_pairs(
        sentences.text[arrays.offsets_to_row_indices(sentences.words.offsets)],
        sentences.words.codes,
    )
    features, offsets = sentences.features()
    features, feature_codes = np.unique(features, return_inverse=True)
    counts = np.diff(offsets)[word_idx]
    text_idx, feature_idx = _distinct_pairs(
        np.repeat(text_idx, counts),
        feature_codes[arrays.ranges(offsets[word_idx], counts)],
    )
    is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)[text_idx]
    yield features, *(
        np.bincount(feature_idx[mask], minlength=len(features))
        for mask in (is_toxic, ~is_toxic)
    )


def _build_bags(cues: np.ndarray, rows: ArrowColumns) -> KernelOutput:
    """Encode each text's cue occurrences as a bag of (sentence index, cue index) pairs."""
    sentences = _Sentences(rows["text"])
    sentence_idx, cue_idx = sentences.matches(cues)
    offsets = np.searchsorted(
        sentences.text[sentence_idx], np.arange(len(rows["text"]) + 1)
    )
    yield rows["toxic"], rows["draw"], arrays.to_list_array(
        sentence_idx, offsets
    ), arrays.to_list_array(cue_idx, offsets)


def _fit_noisy_or(
    bags: pa.Table, cues: np.ndarray, clean_weight: float, sparsity: float
) -> ToxicityModel:
    """Maximize the log-likelihood of the labels, minus `sparsity` times the weights' L1 distance from their priors.

    Toxic documents increase a cue's weight, more so when little else explains their label; clean ones
    decrease it. As in iterative scaling, each update follows the log ratio of the positive and negative
    gradient terms. Weights are constrained to be non-negative.
    """
    is_toxic = bags["toxic"].to_numpy()
    cue_idx, offsets = arrays.lists_to_ragged(bags["cues"].combine_chunks())
    local_sentence_idx, bag_idx = arrays.lists_to_ragged(
        bags["sentences"].combine_chunks()
    )[0], arrays.offsets_to_row_indices(offsets)
    prior = _compute_prior_weights(
        *_distinct_pairs(bag_idx, cue_idx), is_toxic, len(cues), clean_weight
    )
    sentence_offsets = arrays.run_offsets(
        bag_idx * (local_sentence_idx.max(initial=0) + 1) + local_sentence_idx
    )
    sentence_idx, bag_idx = (
        arrays.offsets_to_row_indices(sentence_offsets),
        bag_idx[sentence_offsets[:-1]],
    )

    weights, leak = prior, _MIN_LEAK
    for _ in range(_TRAINING_STEPS):
        evidence = arrays.row_sums(weights[cue_idx], sentence_offsets)
        hazards = leak + np.bincount(bag_idx, _hazard(evidence), len(is_toxic))
        toxic_grad = is_toxic * np.exp(-hazards) / -np.expm1(-hazards)
        hazard_grad = 1 / (1 + np.exp(-_BIAS - evidence))
        positive_grad, negative_grad = (
            np.bincount(
                cue_idx, (hazard_grad * bag_grad[bag_idx])[sentence_idx], len(cues)
            )
            for bag_grad in (toxic_grad, clean_weight * ~is_toxic)
        )
        update_above_prior = weights + _LEARNING_RATE * np.log(
            (positive_grad + sparsity) / (negative_grad + 2 * sparsity)
        )
        update_below_prior = weights + _LEARNING_RATE * np.log(
            (positive_grad + 2 * sparsity) / (negative_grad + sparsity)
        )
        weights = np.maximum(np.clip(prior, update_above_prior, update_below_prior), 0)
        leak = np.clip(
            leak * toxic_grad.sum() / max(clean_weight * (~is_toxic).sum(), 1),
            _MIN_LEAK,
            0.1,
        )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], float(leak))


def _compute_prior_weights(
    bag_idx: np.ndarray,
    cue_idx: np.ndarray,
    is_toxic: np.ndarray,
    cue_count: int,
    clean_weight: float,
) -> np.ndarray:
    """Estimate each cue's prior weight independently, from distinct (`bag_idx`, `cue_idx`) pairs. Most are 0.

    Insults tend to co-occur, and a sparse fit would keep only enough of them to explain the labels. Under
    noisy-OR, a cue's standalone score is the relative reduction in the probability that a document is
    clean. That probability is estimated by the upper bound of its Wilson interval.
    """
    in_toxic, in_clean = (
        np.bincount(cue_idx[mask[bag_idx]], minlength=cue_count)
        for mask in (is_toxic, ~is_toxic)
    )
    margin = _SAFETY_MARGIN * np.sqrt(
        in_toxic * in_clean / np.maximum(in_toxic + in_clean, 1) + _SAFETY_MARGIN**2 / 4
    )
    odds_with_cue = (in_toxic + _SAFETY_MARGIN**2 / 2 - margin) / (
        in_clean + _SAFETY_MARGIN**2 / 2 + margin
    )
    baseline_odds = is_toxic.sum() / max((~is_toxic).sum(), 1)
    clean_prob_ratio = np.minimum(
        (clean_weight + baseline_odds) / (clean_weight + odds_with_cue), 1
    )
    weights = np.log((1 + math.exp(_BIAS)) / clean_prob_ratio - 1) - _BIAS
    return np.where(1 - clean_prob_ratio >= _MIN_SENTENCE_SCORE, weights, 0)


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return the negative log-probability that a sentence is clean. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, _BIAS + evidence) - np.logaddexp(0, _BIAS)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((first.astype(np.int64) << 32) | second)
    pairs = pairs[arrays.run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _prediction_column(
    spark: SparkSession, model: ToxicityModel, text_col: str, threshold: float
) -> Column:
    return make_batch_udf(
        spark, lambda texts: model.predict(texts, threshold), _PREDICTION_SCHEMA
    )(text_column(text_col))
