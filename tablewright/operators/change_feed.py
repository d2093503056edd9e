"""Validate and apply change feeds: batches of pending upserts and deletes for a table.

A feed row has ``batch_no`` (higher is later), ``change_id`` (unique; orders rows within a batch), ``op`` and then the
table's columns. ``op`` must be exactly ``upsert`` or ``delete``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tablewright.functions.logic import first_matching_label, is_true
from tablewright.operators.constraints import REASON
from tablewright.operators.mutations import (
    Mutation,
    apply_statements,
    infer_operation,
    exclude_keys,
)
from tablewright.operators.skew import Lookup, broadcast_or_salt, lookup_join
from tablewright.operators.versioned import get_latest_per_key

FEED_ORDER = ("batch_no", "change_id")
_EFFECT_COLUMNS = (
    "inserts",
    "updates",
    "unchanged",
    "deletes",
    "missed_deletes",
    "bad_ops",
)


def has_valid_op() -> Column:
    return is_true(col("op").isin("upsert", "delete"))


def find_invalid_op_rows(feed: DataFrame) -> DataFrame:
    return feed.filter(~has_valid_op()).withColumn(REASON, lit("bad_op"))


def validate_batches(feed: DataFrame, key: str) -> DataFrame:
    """Count ``bad_ops`` and ``repeated_ids`` per batch. A batch is ``accepted`` if both are zero."""
    return _summarize_batches(
        feed.withColumn("effect", when(~has_valid_op(), "bad_ops")), key, ["bad_ops"]
    )


def preview_batches(target: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Dry-run each batch against the current target, reporting its change counts and whether it would be accepted."""
    row = struct(*target.columns)
    joined = lookup_join(
        feed, Lookup(target.select(key, row.alias("stored")), key, "left")
    )
    is_delete = col("op") == "delete"
    is_new = isnull("stored")
    effect = first_matching_label(
        {
            "bad_ops": ~has_valid_op(),
            "missed_deletes": is_delete & is_new,
            "deletes": is_delete,
            "inserts": is_new,
            "unchanged": row == col("stored"),
            "updates": lit(True),
        }
    )
    return _summarize_batches(joined.withColumn("effect", effect), key, _EFFECT_COLUMNS)


def apply_batches(
    target: DataFrame, feed: DataFrame, batch_results: DataFrame, key: str
) -> Mutation:
    """Apply the batches that ``validate_batches`` accepted, in order. Changes keep ``change_id`` and ``batch_no``."""
    accepted = Lookup(
        batch_results.filter("accepted").select("batch_no"), "batch_no", "left_semi"
    )
    statements = broadcast_or_salt(feed, accepted).select(
        "change_id",
        "batch_no",
        col("batch_no").alias("statement"),
        (col("op") == "delete").alias("is_delete"),
        struct(*target.columns).alias("row"),
    )
    return apply_statements(target, statements, key)


def merge_latest(target: DataFrame, feed: DataFrame, key: str) -> Mutation:
    """Merge the latest valid change per key into the target as one statement. Upserts with a null key are inserted."""
    valid = feed.filter(has_valid_op())
    row = struct(*target.columns)
    keyed_rows = valid.filter(isnotnull(key))
    null_key_rows = valid.filter(isnull(key))
    new_row = when(col("op") == "upsert", row).alias("new")
    latest_changes = get_latest_per_key(keyed_rows, key, FEED_ORDER).select(
        key, new_row
    )

    upserts = (
        latest_changes.select("new")
        .union(null_key_rows.select(new_row))
        .filter("new is not null")
        .select("new.*")
    )
    merged = exclude_keys(target, keyed_rows.select(key).distinct(), [key]).unionByName(
        upserts
    )
    joined = latest_changes.join(target.select(key, row.alias("old")), key, "left")
    candidate_changes = joined.unionByName(
        null_key_rows.select(new_row), allowMissingColumns=True
    )
    changes = candidate_changes.filter("old is not null or new is not null")
    return Mutation(
        merged,
        changes.select(infer_operation("old", "new").alias("operation"), "old", "new"),
    )


def _summarize_batches(df: DataFrame, key: str, effects: Sequence[str]) -> DataFrame:
    key_counts = df.groupBy("batch_no", key).agg(
        count(key).alias("_named"),
        *(count_if(col("effect") == effect).alias(effect) for effect in effects),
    )
    return (
        key_counts.groupBy("batch_no")
        .agg(
            *(F.sum(effect).alias(effect) for effect in effects),
            expr("count_if(_named > 1) AS repeated_ids"),
        )
        .withColumn("accepted", expr("bad_ops = 0 and repeated_ids = 0"))
    )
