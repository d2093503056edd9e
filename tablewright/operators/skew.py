"""Joins, aggregations and row expansion that keep tasks small even when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    grouping,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tablewright.functions.logic import is_true
from tablewright.session import get_shuffle_partitions
from tablewright.sources.scratch import checkpoint

# A key is hot if it has at least HOT_KEY_ROWS rows and would fill HOT_KEY_PARTITIONS average shuffle partitions.
HOT_KEY_ROWS = 5_000
HOT_KEY_PARTITIONS = 1.0
SAMPLE_FRACTION = 0.01
MAX_BROADCAST_KEYS = 500_000
MAX_BROADCAST_BYTES = 64 << 20
COPIES_PER_TASK = 5_000
ROWS_PER_TASK = 500_000

HotKeys = Mapping[str, Sequence]


@dataclass(frozen=True)
class Lookup:
    """A lookup table to join to a fact table on the shared column ``key``. ``how`` must not be right or full."""

    table: DataFrame
    key: str
    how: str = "inner"


def sample_rows(df: DataFrame) -> DataFrame:
    return df.sample(SAMPLE_FRACTION, seed=1)


def find_hot_keys_in_sample(sample: DataFrame, *columns: str) -> HotKeys:
    """Return each column's hot keys, which may include null, given a sample from ``sample_rows``.

    Hot keys only affect how work is distributed, never the results. A hot key fills a shuffle partition, so a
    column has at most as many hot keys as there are partitions.
    """
    counts = sample.groupingSets([[], *([column] for column in columns)], *columns).agg(
        count("*").alias("_rows"), array(*map(grouping, columns)).alias("_ignored")
    )
    frequent = counts.filter(col("_rows") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    num_partitions = max(get_shuffle_partitions(sample.sparkSession), 4)
    # The grand total for the sample sorts first.
    top_counts = frequent.orderBy(desc("_rows"), desc("_ignored")).take(
        len(columns) * num_partitions + 1
    )
    min_hot_fraction = HOT_KEY_PARTITIONS / num_partitions
    hot: dict[str, list] = {column: [] for column in columns}
    for row in top_counts[1:]:
        if row["_rows"] >= min_hot_fraction * top_counts[0]["_rows"]:
            column = columns[row["_ignored"].index(0)]
            hot[column].append(row[column])
    return hot


def find_hot_keys(df: DataFrame, *columns: str) -> HotKeys:
    """Find the hot keys of ``columns`` in a single scan that reads only those columns."""
    return (
        find_hot_keys_in_sample(sample_rows(df.select(*columns)), *columns)
        if columns
        else {}
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast threshold, making join skew irrelevant."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold > 0
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def is_hot_key(column: str, hot_keys: Sequence) -> Column:
    is_match = is_true(
        col(column).isin([_literal(key) for key in hot_keys if key is not None])
    )
    return is_match | isnull(column) if None in hot_keys else is_match


def _literal(key: object) -> Column:
    if isinstance(key, Row):
        return struct(
            *(_literal(value).alias(name) for name, value in key.asDict().items())
        )
    return lit(key)


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt values needed to distribute a hot key evenly across the shuffle partitions."""
    return min(8 * get_shuffle_partitions(spark), 16_384)


def estimate_task_count(spark: SparkSession, rows: int) -> int | None:
    """Return the task count for ``rows`` rows, rounded up to a multiple of the cores, or None if one task is enough.

    Spark sizes tasks by compressed bytes. Narrow rows compress so well that a task can receive many millions of
    them, which take gigabytes of memory in a hash table or a sort buffer.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores * ceil(rows / (cores * ROWS_PER_TASK)) if rows > ROWS_PER_TASK else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """If ``tasks`` is set, shuffle by ``keys`` for a join, window or aggregation into partitions AQE won't coalesce."""
    return df.repartition(tasks, *keys) if tasks else df


def aggregate_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    tasks: int | None,
) -> DataFrame:
    """Run an aggregation across ``tasks`` partitions. It must group by at least ``keys`` and keep those columns.

    When most groups are tiny, map-side aggregation saves nothing and holds a whole input split in
    memory, so only the rows of hot keys are aggregated before the shuffle.
    """
    if not tasks:
        return agg_fn(df)
    key_hash = xxhash64(*keys)
    hot_hashes = find_hot_keys(df.select(key_hash.alias("digest")), "digest")["digest"]
    if not hot_hashes:
        return agg_fn(repartition_by_keys(df, keys, tasks))
    non_hot_result = agg_fn(
        repartition_by_keys(df.filter(~key_hash.isin(hot_hashes)), keys, tasks)
    )
    return repartition_by_keys(
        non_hot_result.unionByName(agg_fn(df.filter(key_hash.isin(hot_hashes)))),
        keys,
        tasks,
    )


def distinct_rows(df: DataFrame, tasks: int | None) -> DataFrame:
    """Deduplicate rows. Optimized for tables in which most rows are already unique."""
    return aggregate_by_keys(df, df.columns, lambda subset: subset.distinct(), tasks)


def lookup_join(
    fact: DataFrame,
    *lookups: Lookup,
    hot: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a fact table to each lookup in turn, salting the fact table's hot keys.

    Hot keys are salted by input partition id, which also distributes exact duplicates, and only the lookup rows
    of hot keys are replicated. Spark's built-in skew join handling does not apply when the lookup is aggregated
    on the join key. No broadcast is forced; Spark auto-broadcasts lookups it knows to be small.
    Pass ``hot`` if the hot keys are already known, or cheaper to find in a DataFrame other than ``fact``.
    If ``tasks`` is given, non-broadcast joins use that many partitions.
    """
    if hot is None:
        hot = find_hot_keys(
            fact,
            *dict.fromkeys(
                lookup.key for lookup in lookups if not is_broadcastable(lookup.table)
            ),
        )
    if any(hot.get(lookup.key) for lookup in lookups):
        fact = fact.withColumn("_origin", spark_partition_id())
    for lookup in lookups:
        if hot_keys := hot.get(lookup.key):
            fact = _salted_join(fact, lookup, hot_keys, tasks)
        elif tasks and not is_broadcastable(lookup.table):
            # Repartition both sides, or an already partitioned lookup would impose its own partition count.
            join_keys = [lookup.key]
            fact = repartition_by_keys(fact, join_keys, tasks).join(
                repartition_by_keys(lookup.table, join_keys, tasks),
                join_keys,
                lookup.how,
            )
        else:
            fact = fact.join(lookup.table, lookup.key, lookup.how)
    return fact.drop("_origin")


def broadcast_or_salt(
    fact: DataFrame,
    lookup: Lookup,
    row_bytes: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join to a computed, usually small lookup: broadcast it if its row count allows, and salt hot keys otherwise.

    Spark cannot estimate the size of such a lookup at planning time, and would shuffle the fact table first.
    For variable-width rows, pass each row's size as ``row_bytes`` to decide by total bytes instead of row count.
    """
    lookup_df = checkpoint(lookup.table)
    if row_bytes is None:
        can_broadcast = lookup_df.count() <= MAX_BROADCAST_KEYS
    else:
        can_broadcast = (
            lookup_df.agg(F.sum(row_bytes)).first()[0] or 0
        ) <= MAX_BROADCAST_BYTES
    if can_broadcast:
        return fact.join(broadcast(lookup_df), lookup.key, lookup.how)
    return lookup_join(fact, Lookup(lookup_df, lookup.key, lookup.how), tasks=tasks)


def _salted_join(
    fact: DataFrame, lookup: Lookup, hot_keys: Sequence, tasks: int | None
) -> DataFrame:
    num_salts = when(
        is_hot_key(lookup.key, hot_keys), salt_count(fact.sparkSession)
    ).otherwise(1)
    salted = fact.withColumn("_salt", pmod("_origin", num_salts))
    replicated = lookup.table.filter(isnotnull(lookup.key)).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    join_keys = [lookup.key, "_salt"]
    return (
        repartition_by_keys(salted, join_keys, tasks)
        .join(replicated, join_keys, lookup.how)
        .drop("_salt")
    )


def repeat_rows(df: DataFrame, count_col: str, copy_no: str | None = None) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, optionally numbering copies from 0 in ``copy_no``.

    Large counts are split into blocks that are repartitioned before they are exploded.
    """
    columns = [column for column in df.columns if column != count_col]
    last_index = col(count_col) - 1
    block_size = greatest(
        lit(COPIES_PER_TASK), F.ceil(col(count_col) / salt_count(df.sparkSession))
    )
    blocks = df.filter(last_index >= 0).withColumn(
        "_from", explode(sequence(lit(0), last_index, block_size))
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(df.sparkSession), *columns, "_from"
    )
    copy_index = explode(
        sequence("_from", least(col("_from") + block_size - 1, last_index))
    )
    return repartitioned.select(*columns, copy_index.alias(copy_no or "_copy_no")).drop(
        "_copy_no"
    )
