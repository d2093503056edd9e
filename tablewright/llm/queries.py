"""Queries that run each corpus operator on a data directory and reduce the results to comparable counts and digests.

The directory contains ``documents``, ``benchmark``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tablewright.llm.decontamination import compute_benchmark_overlap
from tablewright.llm.embedding_dedup import find_near_duplicate_vectors
from tablewright.llm.html_extraction import extract_main_text
from tablewright.llm.language_id import identify_languages, train_language_model
from tablewright.llm.license_signatures import COMMON_NAME_SIGNATURES, SIGNATURES
from tablewright.llm.licenses import find_licenses
from tablewright.llm.piece_encoding import Vocabulary, encode_texts
from tablewright.llm.pii import detect_pii
from tablewright.llm.pii_patterns import VALIDATED_KINDS
from tablewright.llm.sharding import read_shards, reshard, row_size
from tablewright.llm.text_comparison import SimilarityConfig
from tablewright.llm.text_dedup import find_near_duplicate_groups
from tablewright.llm.url_filter import (
    ALLOW,
    BLOCK,
    SITE,
    classify_urls,
    build_site_rules,
    build_blocklist_rules,
)
from tablewright.session import create_local_df
from tablewright.sources.files import literal
from tablewright.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
SITE_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal(f"{data_dir}/{name}.parquet"))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load ``PIECE_MODEL`` from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    encoded_df = encode_texts(
        read_table(spark, data_dir, "documents"),
        load_default_vocabulary(),
        with_decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        _count_items("ids").alias("n_tokens"),
        _digest(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the highest detection confidence as ``score``.

    The *base* columns count and locate all matches of the four ``COMMON_NAME_SIGNATURES``, including those inside a
    more specific match.
    """
    licenses_df = find_licenses(read_table(spark, data_dir, "documents"))
    common_rule_ids = [
        SIGNATURES.index(signature) for signature in COMMON_NAME_SIGNATURES
    ]
    base = F.filter(
        "detections", lambda detection: detection.rule.isin(common_rule_ids)
    )
    resolved = F.filter("detections", lambda detection: ~detection.suppressed)
    return licenses_df.select(
        "doc_id",
        "n_words",
        _count_items(base).alias("n_base"),
        array_min(base.start).alias("first_word"),
        array_max(base.start).alias("last_word"),
        _join_distinct_labels(base.label).alias("base_labels"),
        _join_distinct_labels(concat(base.label, resolved.label)).alias("labels"),
        coalesce(array_max(resolved.confidence), lit(0.0)).alias("score"),
        _join_distinct_labels(resolved.label).alias("resolved_labels"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its character count."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's validated PII, along with all detected spans."""

    def format_spans(spans: Column | str) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    def count_validated(kind: str) -> Column:
        return _count_items(
            F.filter(validated_spans, lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    validated_spans = F.filter("spans", lambda span: span.validated)
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_validated, VALIDATED_KINDS),
        _digest(format_spans(validated_spans)).alias("base_sha256"),
        array_join(format_spans("spans"), ",").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's 13-gram benchmark overlap: matched words, matched items and a contamination flag."""
    overlap_df = compute_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count_items("item_ids").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def equal_shards(
    spark: SparkSession, shard_dir: str, num_shards: int = 40
) -> DataFrame:
    """Reshard a directory of documents into shards of near-equal byte size and return each document's new location."""
    output_dir = new_scratch_path(spark, "shards")
    reshard(spark, shard_dir, output_dir, [1] * num_shards)
    return read_shards(spark, output_dir).select(
        "doc_id",
        row_size("text").alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine >= 0.9), its duplicate group and whether it is the group's first."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability. A quarter are ``held_out`` for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(docs_df.filter("not held_out"))
    return identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching ``rule`` in ``SITE_RULES``, or else by a blocklist ``pattern``."""
    site_rules_df = build_site_rules(
        create_local_df(spark, SITE_RULES, "verdict string, host string, path string")
    )
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"),
        site_rules_df.unionByName(build_blocklist_rules(spark)),
    )
    is_site_rule = col("part") == SITE
    rule = when(is_site_rule, col("rule"))
    pattern = when(~is_site_rule, col("rule"))
    return classified_df.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a 4-word shingle Jaccard similarity of at least 0.8, and flag each group's first."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def _count_items(items: Column | str) -> Column:
    return size(items).cast("long")


def _digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
