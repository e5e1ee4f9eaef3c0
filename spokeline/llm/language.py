"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 bits. One logistic classifier over character n-grams predicts
each bit, so nearest-codeword decoding tolerates a few bit errors. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2010): each bit's loss is weighted by its reliability for the language.
"""

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm import arrays
from spokeline.llm.tasks import (
    ArrowColumns,
    KernelOutput,
    make_batch_udf,
    column,
    map_groups,
    text_column,
)

UNDETERMINED = "und"

_PREDICTION_DDL = (
    "STRUCT<lang_pred: STRING, score: DOUBLE, runner_up: STRING, ambiguous: BOOLEAN>"
)
_LETTERS_ONLY = arrays.make_separator_table(string.digits + string.punctuation)
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_NO_NGRAM_BUCKET = 1 << _BUCKET_BITS
_MAX_LANGUAGES = 10_000
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
# Excerpts are split into examples of 1, 2, 4, ... words, so that scores are comparable across text lengths.
_EXAMPLE_STARTS = 2 ** np.arange(6) - 1
_TRAINING_STEPS = 40
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.1
_VALIDATION_INTERVAL = 5


@dataclass(frozen=True)
class LanguageModel:
    """Trained language classifier. `codewords` and `reliability` have one row per language; `weights` has one per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert the bit classifiers' margins (one row per text) to language probabilities."""
        num_bits = self.codewords.shape[1]
        loss_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (loss_weights * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        # The bits that distinguish two languages all use the same evidence, so scale the losses to count it only once.
        logits = (
            (losses.min(axis=1, keepdims=True) - losses)
            * num_bits
            / max(code_distance(self.codewords), 1)
        )
        return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_lead: float) -> pa.Array:
        # Two extra zero columns act as "no language" placeholders for the prediction and the runner-up.
        probabilities = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            features = _NgramFeatures(arrays.Words.split(texts, _LETTERS_ONLY))
            margins = np.array(
                [features.margins(weights) for weights in self.weights], float
            )
            probabilities[:, :-2] = self.decode(
                margins.reshape(len(self.weights), len(texts)).T
            )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        top_indices = np.argsort(-probabilities, axis=1, kind="stable")[:, :2]
        top_indices[~has_letter] = len(self.languages)
        best_score, runner_up_score = np.take_along_axis(
            probabilities, top_indices, axis=1
        ).T
        fields = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED, None]).take(
                top_indices[:, 0]
            ),
            "score": pa.array(best_score),
            "runner_up": pa.array([*self.languages, None, None], pa.string()).take(
                top_indices[:, 1]
            ),
            "ambiguous": pa.array(
                (best_score - runner_up_score < min_lead) | (best_score == 0)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def train_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_size: int = 6000,
    excerpt_chars: int = 400,
) -> LanguageModel:
    """Train a classifier for the languages in `label_col`, using one Spark task per codeword bit.

    Training uses about `sample_size` distinct texts, stratified evenly by language, and an excerpt of
    `excerpt_chars` characters from each. Texts and excerpt offsets are chosen by hash, so the model is
    independent of row order and partitioning. Rows with a null label or no letters are ignored.
    """
    spark = labelled_df.sparkSession
    rows = labelled_df.select(
        column(label_col).cast("string").alias("label"),
        text_column(text_col).alias("text"),
    )
    rows = rows.filter(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("draw", F.expr("shiftrightunsigned(xxhash64(text), 1)"))
    # Always sample the smallest hash, so that a language with only one distinct text is still represented.
    label_stats = rows.groupBy("label").agg(
        F.approx_count_distinct("draw").alias("texts"), F.min("draw").alias("first")
    )
    label_stats = sorted(label_stats.take(_MAX_LANGUAGES + 1))
    if len(label_stats) > _MAX_LANGUAGES:
        raise ValueError(
            f"{label_col} has over {_MAX_LANGUAGES} values, so they cannot be languages"
        )
    languages = tuple(row.label for row in label_stats)
    codewords = build_codebook(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codewords,
            np.zeros((0, _NO_NGRAM_BUCKET + 1), np.float32),
            np.ones(codewords.shape),
        )

    thresholds = [
        max(
            row.first,
            min((sample_size << 63) // (len(label_stats) * row.texts), 2**63 - 1),
        )
        for row in label_stats
    ]
    threshold_table = pa.table(
        {
            "label": languages,
            "language": np.arange(len(languages)),
            "last_draw": thresholds,
        }
    )
    start_expr = f"INT(1 + draw % greatest(length(text) - {excerpt_chars - 1}, 1))"
    sample = (
        rows.join(F.broadcast(spark.createDataFrame(threshold_table)), "label")
        .filter("draw <= last_draw")
        .selectExpr(
            "language",
            "draw",
            f"substring(text, {start_expr}, {excerpt_chars}) AS excerpt",
        )
        .distinct()
        .withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(codewords.shape[1] - 1)))
        )
        .repartitionById(codewords.shape[1], "bit")
    )
    schema = "bit INT, weights BINARY, reliability ARRAY<DOUBLE>"
    classifiers = sorted(
        map_groups(
            sample, ["bit"], partial(_fit_bit_classifier, codewords), schema
        ).collect()
    )
    weights = np.array(
        [np.frombuffer(classifier.weights, np.float32) for classifier in classifiers]
    )
    return LanguageModel(
        languages,
        codewords,
        weights,
        np.array([classifier.reliability for classifier in classifiers]).T,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", min_lead: float = 0.1
) -> DataFrame:
    """Add the columns `lang_pred`, `score` (its probability), `runner_up` and `ambiguous`.

    A prediction is ambiguous if its score exceeds the runner-up's by less than `min_lead`. Ties go to
    the language that sorts first. Texts are never truncated. If the text is null or has no letters, or
    the model has no languages, the result is `und` with score 0 and is ambiguous. Every row is scored,
    including duplicates. Existing columns with these names are overwritten; all others are preserved.
    """
    prediction = _predict_language(docs.sparkSession, model, text_col, min_lead)
    return docs.withColumns(
        {
            name: prediction[name]
            for name in ("lang_pred", "score", "runner_up", "ambiguous")
        }
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    text_col: str = "text",
    min_lead: float = 0.1,
) -> DataFrame:
    """Return the rows unambiguously classified as one of `languages` (default: any in the model), unchanged."""
    prediction = _predict_language(docs.sparkSession, model, text_col, min_lead)
    is_target_language = (
        F.lit(True) if languages is None else prediction["lang_pred"].isin(*languages)
    )
    return docs.filter(~prediction["ambiguous"] & is_target_language)


def build_codebook(num_languages: int) -> np.ndarray:
    """Build well-separated codewords: an exhaustive code for few languages, otherwise the best of many random codes."""
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 1 - 2 * (splits >> np.arange(num_languages)[:, None] & 1)
    rng = np.random.default_rng(num_languages)
    balanced_code = np.tile(
        1 - 2 * (np.arange(num_languages)[:, None] % 2),
        math.ceil(10 * math.log2(num_languages)),
    )
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(100)), key=code_distance
    )


def code_distance(codewords: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    num_bits = codewords.shape[1]
    distances = (num_bits - codewords @ codewords.T) // 2
    return int(distances[~np.eye(len(codewords), dtype=bool)].min(initial=num_bits))


class _NgramFeatures:
    """Hashed character n-gram features, stored once per distinct word, as a linear map from weights to margins."""

    def __init__(self, words: arrays.Words):
        self._words = words
        lowercased = pc.utf8_lower(words.distinct)
        padded = "".join(
            [
                " ",
                "  ".join(lowercased.to_numpy(zero_copy_only=False)),
                " " * _MAX_NGRAM_LENGTH,
            ]
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(lowercased).to_numpy() + 2
        offsets = arrays.lengths_to_offsets(lengths)
        chars_left = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
        buckets = np.empty((len(chars_left), _MAX_NGRAM_LENGTH), np.intp)
        hashes = np.zeros(len(chars_left), np.uint32)
        for i in range(_MAX_NGRAM_LENGTH):
            hashes = (
                (hashes >> np.uint32(15))
                ^ hashes
                ^ code_points[i : i + len(chars_left)]
            ) * np.uint32(0x9E3779B1)
            buckets[:, i] = np.where(
                chars_left > i, hashes >> np.uint32(32 - _BUCKET_BITS), _NO_NGRAM_BUCKET
            )
        # Ignore padding-only unigrams, which carry no language signal.
        buckets[code_points[: len(chars_left)] == ord(" "), 0] = _NO_NGRAM_BUCKET
        self._buckets = buckets.ravel()
        self._word_offsets = offsets * _MAX_NGRAM_LENGTH
        self._scale = 1 / np.sqrt(
            np.maximum(arrays.row_sums(lengths[words.codes], words.offsets), 1)
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        word_scores = arrays.row_sums(weights.take(self._buckets), self._word_offsets)
        return (
            arrays.row_sums(word_scores.take(self._words.codes), self._words.offsets)
            * self._scale
        )

    def gradient(self, margin_grads: np.ndarray) -> np.ndarray:
        """Backpropagate the loss gradient from the per-text margins to the weights."""
        token_grads = np.repeat(
            margin_grads * self._scale, np.diff(self._words.offsets)
        )
        word_grads = np.bincount(
            self._words.codes, token_grads, len(self._words.distinct)
        )
        gradient = np.bincount(
            self._buckets,
            np.repeat(word_grads, np.diff(self._word_offsets)),
            _NO_NGRAM_BUCKET + 1,
        )
        gradient[_NO_NGRAM_BUCKET] = 0
        return gradient


def _fit_bit_classifier(codewords: np.ndarray, sample: ArrowColumns) -> KernelOutput:
    """Fit one bit's classifier with AdaGrad and measure its per-language accuracy on held-out excerpts."""
    bit = sample["bit"][0].as_py()
    order = np.lexsort([sample["draw"].to_numpy(), sample["language"].to_numpy()])
    language_ids = sample["language"].to_numpy()[order]
    is_holdout = (
        np.arange(len(order)) - np.searchsorted(language_ids, language_ids) + 1
    ) % _VALIDATION_INTERVAL == 0
    words = arrays.Words.split(sample["excerpt"].take(order), _LETTERS_ONLY)
    excerpt_idx, example_idx = np.nonzero(
        _EXAMPLE_STARTS < np.diff(words.offsets)[:, None]
    )
    features = _NgramFeatures(
        words._replace(
            offsets=np.append(
                words.offsets[excerpt_idx] + _EXAMPLE_STARTS[example_idx],
                len(words.codes),
            )
        )
    )
    language_ids, is_holdout = language_ids[excerpt_idx], is_holdout[excerpt_idx]
    targets = codewords[language_ids, bit]

    weights = np.zeros(_NO_NGRAM_BUCKET + 1)
    squared_grad_sum = np.full(_NO_NGRAM_BUCKET + 1, 0.1)
    for _ in range(_TRAINING_STEPS):
        margin_grads = (
            -targets
            * np.exp(-np.logaddexp(0, targets * features.margins(weights)))
            * ~is_holdout
        )
        gradient = features.gradient(margin_grads) + _WEIGHT_DECAY * weights
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)

    is_correct = targets * features.margins(weights) > 0
    num_correct, num_holdout = (
        np.bincount(language_ids, mask, len(codewords))
        for mask in (is_correct & is_holdout, is_holdout)
    )
    yield [bit], [weights.astype(np.float32).tobytes()], [
        (num_correct + 1) / (num_holdout + 2)
    ]


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_col: str, min_lead: float
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_batch_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts, min_lead),
        _PREDICTION_DDL,
    )(text_column(text_col))
