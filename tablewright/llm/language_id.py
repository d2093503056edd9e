"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., 2013), whose L1 penalty leaves most of them exactly
zero, and the probabilities are calibrated with temperature scaling (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    create_map,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from tablewright.llm import arrays

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18

_NUM_FEATURES = 1 << FEATURE_BITS
_LETTER_PATTERN = r"\p{L}"
_SAMPLE_HASH_RANGE = 1 << 52
_TEMPERATURES = np.geomspace(0.05, 20, 121)

# The feature indices and values of one text.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language classifier.

    Training samples at most ``max_examples`` distinct, untruncated texts, split evenly across languages, but always
    at least one per language. One in every ``calibrate_every`` examples is held out for temperature calibration. The
    rest are repeated until ``min_updates`` is reached, so that small corpora are not underfitted.
    """

    max_examples: int = 4_000
    calibrate_every: int = 5
    min_updates: int = 6_000
    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``weights`` has one column per language and one row per entry in ``features``, the features with a nonzero weight
    after L1 regularisation.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    def prediction(self, text_col: str) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``; see ``identify_languages``."""
        return arrays.map_text_batches(
            self._predict,
            when(has_letter(text_col), col(text_col)),
            "lang_pred string, score double",
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            is_nonempty = pc.binary_length(texts).to_numpy() > 0
            probabilities = _softmax(
                self._logits(texts)[is_nonempty] / self.temperature
            )
            lang_indices[is_nonempty], scores[is_nonempty] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        predicted_langs = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [predicted_langs, scores], ["lang_pred", "score"]
        )

    def _logits(self, texts: pa.Array) -> np.ndarray:
        rows, features, values = _compute_tf_idf(texts, self.idf)
        feature_to_weight_row = np.full(_NUM_FEATURES, -1, np.int32)
        feature_to_weight_row[self.features] = np.arange(len(self.features))
        has_weight = feature_to_weight_row[features] >= 0
        rows, weight_rows, values = (
            rows[has_weight],
            feature_to_weight_row[features[has_weight]],
            values[has_weight],
        )
        return np.column_stack(
            [
                np.bincount(rows, lang_weights[weight_rows] * values, len(texts))
                for lang_weights in self.weights.T
            ]
        )


def has_letter(text_col: str) -> Column:
    return coalesce(col(text_col).rlike(_LETTER_PATTERN), lit(False))


def train_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on labelled rows whose text contains a letter, or return an empty model if there are none.

    Document frequencies are computed over all those rows. Training examples are sampled by text hash, so duplicates
    count once and the model is independent of ids and partitioning.
    """
    sample_hash = pmod(xxhash64(text_col), lit(_SAMPLE_HASH_RANGE))
    labelled_df = docs.select(
        sample_hash.alias("draw"),
        col(text_col).alias("text"),
        col(lang_col).alias("lang"),
    )
    labelled_df = labelled_df.filter(isnotnull("lang") & has_letter("text"))
    language_stats = _collect_language_stats(labelled_df)
    if not language_stats:
        return LanguageModel((), np.ones(0), np.zeros(0, int), np.zeros((0, 0)), 1.0)
    languages = tuple(sorted(stats.lang for stats in language_stats))
    idf = _compute_idf(labelled_df, sum(stats.rows for stats in language_stats))

    sample_df = _sample_per_language(
        labelled_df, language_stats, max(1, config.max_examples // len(language_stats))
    )
    examples = sample_df.select(
        "turn", "lang", _vectorize_text("text", idf).alias("vector")
    ).toArrow()
    vectors = [
        (row["features"].values.to_numpy(), row["values"].values.to_numpy())
        for row in examples["vector"]
    ]
    labels = pc.index_in(examples["lang"], pa.array(languages)).to_numpy()
    row_numbers = examples["turn"].to_numpy()
    order = np.lexsort((labels, row_numbers))
    is_holdout = row_numbers[order] % config.calibrate_every == 0

    weights = _fit_weights(
        [(vectors[i], labels[i]) for i in order[~is_holdout]], len(languages), config
    )
    temperature = _fit_temperature(
        [(vectors[i], labels[i]) for i in order[is_holdout]], weights
    )
    features = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(languages, idf, features, weights[features], temperature)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and ``score``, its calibrated probability.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Rows are scored independently, without a shuffle, so duplicates are
    preserved. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    predictions_df = docs.withColumn("lang_pred", model.prediction(text_col))
    return predictions_df.withColumns(
        {"score": col("lang_pred.score"), "lang_pred": col("lang_pred.lang_pred")}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose text contains a letter and whose top language probability is at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only rows without a letter are dropped.
    """
    with_letters_df = docs.filter(has_letter(text_col))
    return (
        with_letters_df.filter(model.prediction(text_col)["score"] >= min_score)
        if model.languages
        else with_letters_df
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hashed feature and count of each distinct n-gram in the lower-cased texts, sorted by row."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    code_points = arrays.to_code_points(arrays.to_flat_bytes(padded)[0])
    key_type = np.uint32 if len(texts) <= 1 << (32 - FEATURE_BITS) else np.uint64
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=key_type) << FEATURE_BITS,
        pc.utf8_length(padded).to_numpy(),
    )
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes[:-1] >> 15) ^ hashes[:-1] ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        within_text = row_prefixes[: len(hashes)] == row_prefixes[offset:]
        keys.append(
            (row_prefixes[offset:] | hashes >> (32 - FEATURE_BITS))[within_text]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = arrays.find_run_starts(sorted_keys)
    unique_keys = sorted_keys[run_starts].astype(np.int64)
    return (
        unique_keys >> FEATURE_BITS,
        unique_keys & (_NUM_FEATURES - 1),
        np.diff(run_starts, append=len(sorted_keys)),
    )


def _compute_tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sublinear TF-IDF values, L2-normalised per text, in the same layout as ``_count_ngrams``."""
    rows, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[features]
    return rows, features, values / np.sqrt(np.bincount(rows, values**2))[rows]


def _vectorize_text(text_col: str, idf: np.ndarray) -> Column:
    def vectorize_batch(texts: pa.Array) -> pa.Array:
        rows, features, values = _compute_tf_idf(texts, idf)
        sizes = np.bincount(rows, minlength=len(texts))
        fields = [
            arrays.to_list_array(features.astype(np.int32), sizes),
            arrays.to_list_array(values.astype(np.float32), sizes),
        ]
        return pa.StructArray.from_arrays(fields, ["features", "values"])

    return arrays.map_text_batches(
        vectorize_batch, text_col, "features array<int>, values array<float>"
    )


def _compute_idf(labelled_df: DataFrame, row_count: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for texts in (batch.column(0) for batch in batches):
            for batch_slice in arrays.iter_bounded_slices(
                pc.binary_length(texts).to_numpy(), arrays.SLICE_SIZE
            ):
                counts += np.bincount(
                    _count_ngrams(texts[batch_slice])[1], minlength=_NUM_FEATURES
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts_df = labelled_df.select(make_valid_utf8("text")).mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_frequencies = np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), _NUM_FEATURES
    )
    return (1 + np.log((1 + row_count) / (1 + doc_frequencies))).astype(np.float32)


def _collect_language_stats(labelled_df: DataFrame) -> list[Row]:
    """Collect the row count, approximate distinct text count and minimum sample hash for each language."""
    aggregations = {
        "rows": count("*"),
        "texts": approx_count_distinct("draw"),
        "lowest_draw": F.min("draw"),
    }
    return (
        labelled_df.groupBy("lang")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .collect()
    )


def _sample_per_language(
    labelled_df: DataFrame, language_stats: list[Row], max_per_language: int
) -> DataFrame:
    """Sample between one and ``max_per_language`` distinct texts per language, with their row number in ``turn``.

    Rows are prefiltered by hash, so little more than the sample itself is shuffled.
    """

    def compute_hash_threshold(stats: Row) -> int:
        return max(
            stats.lowest_draw,
            int(
                _SAMPLE_HASH_RANGE * min((1.2 * max_per_language + 20) / stats.texts, 1)
            ),
        )

    thresholds = create_map(
        *(
            lit(item)
            for stats in language_stats
            for item in (stats.lang, compute_hash_threshold(stats))
        )
    )
    candidates_df = labelled_df.filter(col("draw") <= thresholds[col("lang")])
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return (
        candidates_df.distinct()
        .withColumn("turn", row_number)
        .filter(col("turn") <= max_per_language)
    )


def _fit_weights(
    examples: list[tuple[SparseVector, int]], num_classes: int, config: TrainingConfig
) -> np.ndarray:
    """Fit weights with FTRL-Proximal: each is the closed-form minimiser of its past losses plus the penalties."""

    def solve_weights(linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        quadratic = (
            config.smoothing + np.sqrt(grad_sq_sum)
        ) / config.learning_rate + config.l2
        return (np.clip(linear, -config.l1, config.l1) - linear) / quadratic

    linear_accum, grad_sq_accum = np.zeros((2, _NUM_FEATURES, num_classes), np.float32)
    for step in range(max(config.min_updates, len(examples))):
        (features, values), label = examples[step % len(examples)]
        linear, grad_sq_sum = linear_accum.take(features, axis=0), grad_sq_accum.take(
            features, axis=0
        )
        weights = solve_weights(linear, grad_sq_sum)
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        new_grad_sq_sum = grad_sq_sum + gradient**2
        linear_accum[features] = (
            linear
            + gradient
            - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum))
            / config.learning_rate
            * weights
        )
        grad_sq_accum[features] = new_grad_sq_sum
    return solve_weights(linear_accum, grad_sq_accum)


def _fit_temperature(
    examples: list[tuple[SparseVector, int]], weights: np.ndarray
) -> float:
    """Return the temperature that minimises cross-entropy on the held-out examples.

    Label smoothing adds one pseudo-error; otherwise a perfectly classified sample would push every score to 1.
    """
    if not examples:
        return 1.0
    logits = np.array(
        [values @ weights[features] for (features, values), _ in examples], float
    )
    smoothing = 1 / (len(examples) + 1)
    targets = (
        np.eye(weights.shape[1])[[label for _, label in examples]] * (1 - smoothing)
        + smoothing / weights.shape[1]
    )

    def loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return -np.sum(
            targets
            * (
                scaled_logits
                - np.logaddexp.reduce(scaled_logits, axis=1, keepdims=True)
            )
        )

    return float(min(_TEMPERATURES, key=loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
