import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tablewright.llm.language_id import (
    FEATURE_BITS,
    LanguageModel,
    TrainingConfig,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tablewright.llm.queries import document_languages
from tests.helpers import to_multiset

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SENTENCES = [
    ("the weather is nice and the children are outside", "en"),
    ("what would you like to think about this", "en"),
    ("das Wetter ist schön und die Kinder sind draußen", "de"),
    ("ich möchte nicht darüber nachdenken", "de"),
    ("погода хорошая и дети на улице", "ru"),
]
FAST_TRAINING = TrainingConfig(min_updates=200)


@pytest.fixture
def labelled(frame):
    invalid_rows = [(8, None, "xx"), (9, "123", "xx"), (None, "no label", None)]
    return frame(
        LABELLED_SCHEMA,
        *((n, *sentence) for n, sentence in enumerate(SENTENCES)),
        (0, *SENTENCES[0]),
        *invalid_rows,
    )


def test_held_out_predictions_are_accurate_and_calibrated(
    spark, sample_dir, sample_rows
):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in sample_rows("documents", "0.1")
    }
    rows = document_languages(spark, sample_dir("0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert len(rows) == len(true_labels)
    accuracy, confidence = np.mean(
        [
            (row.lang_pred == true_labels[row.doc_id], row.score)
            for row in rows
            if row.held_out
        ],
        axis=0,
    )
    assert accuracy >= 0.96 and abs(confidence - accuracy) <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, frame, tmp_path):
    rows = [
        (n, "some text", "leak" if zlib.crc32(str(n).encode()) % 4 == 2 else "en")
        for n in range(20)
    ]
    frame(LABELLED_SCHEMA, *rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        (row.lang_pred, row.score)
        for row in document_languages(spark, str(tmp_path)).collect()
    } == {("en", 1.0)}


def test_model_is_sparse_and_independent_of_partitioning(labelled):
    model, repartitioned_model = (
        train_language_model(labelled.repartition(n), FAST_TRAINING) for n in (1, 5)
    )
    assert model.languages == ("de", "en", "ru") and np.array_equal(
        model.weights, repartitioned_model.weights
    )
    sparser_model = train_language_model(
        labelled, TrainingConfig(min_updates=200, l1=0.5)
    )
    assert 0 < len(sparser_model.features) < len(model.features)


def test_duplicates_do_not_skew_training_sample_or_drop_languages(
    spark, labelled, documents
):
    duplicates_df = spark.range(30_000).selectExpr(
        "7L AS doc_id", "'le temps est beau' AS text", "'fr' AS lang"
    )
    config = TrainingConfig(max_examples=12, min_updates=200)
    assert train_language_model(duplicates_df, config).languages == ("fr",)

    english_duplicates_df = duplicates_df.withColumns(
        {"text": lit(SENTENCES[0][0]), "lang": lit("en")}
    )
    model = train_language_model(
        labelled.union(duplicates_df).union(english_duplicates_df), config
    )
    rows = identify_languages(
        documents((1, "beau temps"), (2, "would you think")), model
    ).collect()
    assert [row.lang_pred for row in rows] == ["fr", "en"] and all(
        row.score > 0.5 for row in rows
    )


def test_prediction_memory_does_not_scale_with_language_count():
    texts = pa.array([text for text, _ in SENTENCES] * 200)
    features = np.arange(1 << FEATURE_BITS)

    def measure_peak_bytes(language_count):
        weights = np.broadcast_to(np.float32(1), (len(features), language_count))
        model = LanguageModel(
            tuple(map(str, range(language_count))),
            np.ones(len(features)),
            features,
            weights,
            1.0,
        )
        tracemalloc.start()
        model._predict(texts)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(100) < 1.5 * measure_peak_bytes(2)


def test_edge_case_rows(labelled, documents):
    model = train_language_model(labelled, FAST_TRAINING)
    expected_by_text = {
        None: "und",
        "": "und",
        "12 !? 😀": "und",
        "ДЕТИ": "ru",
        "die Kinder": "de",
        "the children " * 100_000: "en",
    }
    docs = documents(
        *((1, text) for text in expected_by_text), (1, "ДЕТИ")
    ).withColumns({"score": lit("x"), "lang_pred": lit(1)})
    rows = identify_languages(docs, model).select("lang_pred", "score").collect()
    assert [row.lang_pred for row in rows] == [*expected_by_text.values(), "ru"]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )
    assert identify_languages(documents(), model).count() == 0
    assert to_multiset(
        filter_by_language_score(
            documents((1, "die Kinder"), (2, "漢字"), (3, "42")), model
        )
    ) == to_multiset(documents((1, "die Kinder")))


def test_empty_model_predicts_undetermined_and_filter_keeps_valid_text(
    frame, documents
):
    model = train_language_model(frame(LABELLED_SCHEMA))
    docs = documents((1, "prose"), (2, None))
    assert to_multiset(
        identify_languages(docs, model).select("lang_pred", "score")
    ) == to_multiset([("und", 0.0)] * 2)
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        1
    ]
