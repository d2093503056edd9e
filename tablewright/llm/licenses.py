"""Finding licence statements with ordered signature rules, in built-in functions only."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode_outer,
    flatten,
    from_json,
    inline_outer,
    isnotnull,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_like,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tablewright.llm.license_signatures import SIGNATURES, Signature
from tablewright.llm.words import tokenize_words

_DOCUMENT_COLUMNS = ("key", "n_words", "row")


def find_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """For each row: ``key``, ``n_words`` and its ``detections``, in the order of the text.

    A detection has the words ``start`` and ``end`` (from 0, end exclusive), the ``rule`` (its place among the
    ``signatures``) with its ``label`` and ``confidence``, and ``suppressed``. It is suppressed if it lies within a
    longer detection, as "CC BY" does in "CC BY-NC", or else if it overlaps one of an earlier rule that does not.

    A rule runs only on the texts that have its keyword, and only numbers are shuffled. Null and empty texts have no
    words. Rows are judged one by one even if they repeat or have no key; other columns are ignored.
    """
    worded = docs.select(
        col(key).alias("key"),
        monotonically_increasing_id().alias("row"),
        tokenize_words(text).alias("words"),
    )
    detections = _resolve_overlaps(
        _add_match_offsets(_match_signatures(worded, signatures))
    )

    meanings = [
        {"label": signature.label, "confidence": signature.confidence}
        for signature in signatures
    ]
    meaning = _typed_literal(
        meanings, "array<struct<label: string, confidence: double>>"
    )[col("rule")]
    described = [meaning[field].alias(field) for field in ("label", "confidence")]
    detection = when(
        isnotnull("rule"), struct("start", "end", "rule", *described, "suppressed")
    )
    listed = detections.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_list(detection)).alias("detections")
    )
    return listed.select(col("key").alias(key), "n_words", "detections")


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _match_signatures(worded: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """One row per match: its ``rule``, its ``length`` in words, and the ``gap`` since that rule's previous match.

    A document without any match gets one row of nulls.
    """
    by_keyword = defaultdict(list)
    for rule, signature in enumerate(signatures):
        by_keyword[signature.keyword].append(
            {"rule": rule, "pattern": f" (?:{signature.pattern})(?= )"}
        )
    rules_of = _typed_literal(
        by_keyword, "map<string, array<struct<rule: int, pattern: string>>>"
    )

    gated = worded.withColumn("keywords", array_intersect("words", map_keys(rules_of)))
    spaced = when(
        size("keywords") > 0, concat(lit(" "), array_join("words", " "), lit(" "))
    )
    prepared = gated.withColumns(
        {"spaced": spaced, "n_words": size("words").cast("long")}
    )

    def word_count(part: Column) -> Column:
        return octet_length(part) - octet_length(replace(part, lit(" ")))

    def matches_of(rule: Column) -> Column:
        found = regexp_extract_all("spaced", rule.pattern, 0).alias("found")
        pieces = arrays_zip(split("spaced", rule.pattern).alias("before"), found)
        return transform(
            F.filter(pieces, lambda piece: isnotnull(piece.found)),
            lambda piece, nth: struct(
                rule.rule.alias("rule"),
                nth.alias("nth"),
                word_count(piece.before).alias("gap"),
                word_count(piece.found).alias("length"),
            ),
        )

    candidates = flatten(transform("keywords", lambda keyword: rules_of[keyword]))
    matching = F.filter(candidates, lambda rule: regexp_like("spaced", rule.pattern))
    matched = prepared.select(
        *_DOCUMENT_COLUMNS, flatten(transform(matching, matches_of)).alias("matches")
    )
    # Everything after this is per document. The row number stays out of the key, since a retry may change it.
    return matched.repartition("key", "n_words").select(
        *_DOCUMENT_COLUMNS, inline_outer("matches")
    )


def _add_match_offsets(matches: DataFrame) -> DataFrame:
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy(*_DOCUMENT_COLUMNS, "rule").orderBy("nth")
    )
    return matches.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )


def _resolve_overlaps(located: DataFrame) -> DataFrame:
    enclosing_first = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy(
        "start", desc("end"), "rule"
    )
    reached = F.max("end").over(
        enclosing_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    nested = located.withColumn(
        "contained", coalesce(reached >= col("end"), lit(False))
    )

    by_word = nested.withColumn(
        "word", explode_outer(sequence("start", col("end") - 1))
    )
    first_rule = F.min(when(~col("contained"), col("rule"))).over(
        Window.partitionBy(*_DOCUMENT_COLUMNS, "word")
    )
    contested = by_word.withColumn(
        "lost", col("contained") | (first_rule < col("rule"))
    )
    return contested.groupBy(*_DOCUMENT_COLUMNS, "start", "end", "rule").agg(
        bool_or("lost").alias("suppressed")
    )
