"""Corpus preprocessing: language filtering, near-deduplication, decontamination, PII redaction and tokenization.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All stages except
the last return their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.language_id import filter_by_language_score, train_language_model
from tablewright.llm.piece_encoding import encode_texts
from tablewright.llm.pii import redact_pii_spans
from tablewright.llm.queries import read_table, load_default_vocabulary
from tablewright.llm.text_dedup import drop_near_duplicates
from tablewright.sources.scratch import materialize_result


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a language classifier on the documents' labels and drop texts unlikely to be in a known language.

    Null texts and texts without letters are dropped. Unlabeled documents can pass the filter, and duplicate rows are
    either all kept or all dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cluster texts that share 80% of their 5-word shingles and keep the document with the smallest id per cluster.

    Duplicate rows collapse to one. Documents with no words or a null id are never clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which passages from the ``benchmark`` table in ``data_dir`` cover at least 5% of the words.

    Each row is evaluated on its own text, so null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. Keeps all rows and null texts."""
    return redact_pii_spans(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or replace the token ``ids``, their count ``n_tokens``, and ``lossless`` (whether they decode to the text).

    Null text is treated as empty, and no rows are dropped.
    """
    encoded = encode_texts(docs, load_default_vocabulary(), with_decoded=True)
    lossless = col("decoded") == coalesce("text", lit(""))
    return encoded.withColumns(
        {"n_tokens": size("ids").cast("long"), "lossless": lossless}
    ).drop("decoded")


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, materializing each stage's output as Parquet."""

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, data_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        # Nesting the calls frees each stage's input as soon as its output is written.
        return materialize_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), data_dir)
        )

    return run_stages(len(STAGES))
