"""Generate serial ids without a database sequence or a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tablewright.session import create_local_df
from tablewright.sources.scratch import checkpoint

MAX_RUNS = 500_000


def next_serial(df: DataFrame, column: str) -> int:
    """Return the highest existing id plus one, or 1 if there are no ids."""
    return (df.agg(F.max(column)).first()[0] or 0) + 1


def assign_serial(
    df: DataFrame, column: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Add a bigint ``column`` of consecutive ids from ``start``, ordered by ``order_by`` ascending with nulls first.

    The rows are range-partitioned and sorted; each partition is numbered independently and offset by the row count
    of the preceding partitions. If ``order_by`` is unique, the ids do not depend on input layout or partitioning.
    """
    indexed_df = _checkpoint_row_positions(df.orderBy(*order_by))
    runs = _summarize_runs(indexed_df)
    return _assign_ids_from_runs(indexed_df, column, runs, runs.collect(), start)


def assign_serial_by_group(
    df: DataFrame, column: str, group_col: str, start: int = 1
) -> DataFrame:
    """Like ``assign_serial``, but order the ids only by the non-null numeric column ``group_col``.

    The order within a group is unspecified, which avoids shuffling the rows unless there are very many groups.
    """
    indexed_df = _checkpoint_row_positions(df.sortWithinPartitions(group_col))
    runs = _summarize_runs(indexed_df, group_col)
    run_stats = runs.take(MAX_RUNS + 1)
    if len(run_stats) <= MAX_RUNS:
        return _assign_ids_from_runs(indexed_df, column, runs, run_stats, start)
    with_tiebreaker = indexed_df.drop("_part").withColumnRenamed("_slot", "_tie")
    return assign_serial(with_tiebreaker, column, [group_col, "_tie"], start).drop(
        "_tie"
    )


def _checkpoint_row_positions(sorted_df: DataFrame) -> DataFrame:
    """Checkpoint each row's partition and position, so that recomputing a lost task cannot change its id."""
    return checkpoint(
        sorted_df.withColumns(
            {"_part": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )


def _summarize_runs(indexed_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the first position and row count of each *run*: the consecutive rows of one group in one partition."""
    return indexed_df.groupBy(*group_cols, "_part").agg(F.min("_slot"), count("*"))


def _assign_ids_from_runs(
    indexed_df: DataFrame,
    column: str,
    runs: DataFrame,
    run_stats: list[Row],
    start: int,
) -> DataFrame:
    offset_rows, next_id = [], start
    for *run_key, first_position, row_count in sorted(run_stats):
        offset_rows.append((*run_key, next_id - first_position))
        next_id += row_count
    # Safe to broadcast: one row per run.
    offsets = broadcast(
        create_local_df(
            indexed_df.sparkSession, offset_rows, runs.schema[:-2].add("_shift", "long")
        )
    )
    with_offsets = indexed_df.join(offsets, runs.columns[:-2])
    return with_offsets.select(
        *indexed_df.drop("_part", "_slot").columns, expr("_slot + _shift").alias(column)
    )
