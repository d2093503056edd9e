"""Predict a genre from a movie's plot, so that movies with a missing genre can still be included in the report."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

from tablewright.functions.text import list_items
from tablewright.operators.serial import assign_serial
from tablewright.plans.catalog import filter_unique_ids
from tablewright.plans.tables import open_tables
from tablewright.session import run_concurrently, register_pickle_by_value, union_all
from tablewright.sources.scratch import store

register_pickle_by_value(__name__)

# Together these limit how much of the model is in memory at once. Additional labels are scored in extra passes.
HASHED_WORDS = 1 << 15
LABELS_PER_PASS = 128


def predict_genres(movies: DataFrame) -> DataFrame:
    """Return ``movie_id, labelled, predicted_genre`` for rows of ``movie_id, genre, plot, fullplot`` with unique ids.

    Uses complement naive Bayes, which handles imbalanced classes well. Features are the words of both plot columns,
    with one training example per movie label. Movies are split into two folds by a hash of their id, and each fold
    is predicted by a model trained on the other to prevent label leakage. A prediction is null only if no other
    movie has a label.
    """
    words = regexp_extract_all(
        lower(concat_ws(" ", "plot", "fullplot")), lit(r"[\p{L}\p{N}]+"), 0
    )
    labels = array_remove(array_distinct(coalesce(list_items("genre"), array())), "")
    documents = movies.select(
        "movie_id",
        xxhash64("movie_id").alias("draw"),
        labels.alias("labels"),
        (size(labels) > 0).alias("labelled"),
        transform(words, lambda word: pmod(F.hash(word), lit(HASHED_WORDS))).alias(
            "words"
        ),
    )
    features = store(documents)

    # Split at the midpoint of the labelled movies' hash range so that both folds contain labels.
    min_hash, max_hash = (
        features.filter("labelled").agg(F.min("draw"), F.max("draw")).first()
    )
    in_first_fold = col("draw") <= ((min_hash or 0) + (max_hash or 0)) // 2
    folds = [features.filter(in_first_fold), features.filter(~in_first_fold)]
    return union_all(
        run_concurrently(
            movies.sparkSession, lambda split: _predict(*split), [folds, folds[::-1]]
        )
    )


def predict_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each staged movie with a unique id."""
    return predict_genres(
        filter_unique_ids(open_tables(spark, data_dir)["staging_movie"])
    )


def _predict(training: DataFrame, held_out: DataFrame) -> DataFrame:
    examples = training.select("words", explode("labels").alias("genre"))
    genres = assign_serial(
        examples.select("genre").distinct(), "label", ["genre"], start=0
    )
    if not (label_count := genres.count()):
        return held_out.select(
            "movie_id", "labelled", lit(None).cast("string").alias("predicted_genre")
        )
    counts = store(
        examples.select("genre", explode("words").alias("word"))
        .groupBy("genre", "word")
        .count()
    )
    totals = counts.groupBy("word").sum("count").toArrow()
    word_totals = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), HASHED_WORDS)

    pass_results = [
        _select_best_genre(
            genres.filter(col("label").between(start, start + LABELS_PER_PASS - 1)),
            counts,
            word_totals,
            held_out,
        )
        for start in range(0, label_count, LABELS_PER_PASS)
    ]
    best_genre = min_by("genre", struct(-col("score"), "genre")).alias(
        "predicted_genre"
    )
    return union_all(pass_results).groupBy("movie_id", "labelled").agg(best_genre)


def _select_best_genre(
    genres: DataFrame, counts: DataFrame, word_totals: np.ndarray, movies: DataFrame
) -> DataFrame:
    """Return each movie's highest-scoring ``genre`` among ``genres``, with its ``score``.

    The score is the negative log-likelihood of the movie's words under the complement class (all other genres).
    """
    names = sorted(row.genre for row in genres.collect())
    genre_index = array_position(lit(names), col("genre")) - 1
    genre_counts = (
        counts.filter(col("genre").isin(names))
        .select("word", genre_index, "count")
        .toArrow()
    )
    complement = np.tile(word_totals[:, None] + 1.0, len(names))
    complement[genre_counts[0].to_numpy(), genre_counts[1].to_numpy()] -= genre_counts[
        2
    ].to_numpy()
    weights = -np.log(complement / complement.sum(axis=0)).astype(np.float32)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            scores = np.array(
                [
                    weights[words.values.to_numpy()].sum(axis=0, dtype=float)
                    for words in batch["words"]
                ]
            )
            best = batch.drop_columns("words").append_column(
                "genre", pa.array(names).take(scores.argmax(axis=1))
            )
            yield best.append_column("score", pa.array(scores.max(axis=1)))

    output_schema = (
        movies.select("movie_id", "labelled")
        .schema.add("genre", "string")
        .add("score", "double")
    )
    return store(
        movies.select("movie_id", "labelled", "words").mapInArrow(
            score_batches, output_schema
        )
    )
