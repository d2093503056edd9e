"""Skew-tolerant window functions over each key's ordered rows. Hot keys are split across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tablewright.operators.skew import is_hot_key
from tablewright.session import get_shuffle_partitions
from tablewright.sources.scratch import store

MAX_CHUNKS = 4096


@dataclass(frozen=True)
class NearestNonNull:
    """The nearest non-null value in the key's preceding rows, or in its following rows if ``later`` is set."""

    value: Column
    later: bool = False

    def of_chunk(self, order: str) -> Column:
        agg_fn = min_by if self.later else max_by
        return agg_fn(self.value, when(self.value.isNotNull(), col(order)))

    def over(self, value: Column, window: WindowSpec, order: str) -> Column:
        ordered_window = window.orderBy(desc(order) if self.later else order)
        return last(value, ignorenulls=True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, chunk_value: Column, carry_over: Column) -> Column:
        return coalesce(chunk_value, carry_over)


@dataclass(frozen=True)
class PrecedingSum:
    """The sum of a value over the key's preceding rows, or 0 if there are none."""

    value: Column

    def of_chunk(self, order: str) -> Column:
        return F.sum(self.value)

    def over(self, value: Column, window: WindowSpec, order: str) -> Column:
        preceding_window = window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return coalesce(F.sum(value).over(preceding_window), lit(0))

    def combine(self, chunk_value: Column, carry_over: Column) -> Column:
        return chunk_value + coalesce(carry_over, lit(0))


def with_running_measures(
    df: DataFrame,
    key: str,
    order: str,
    hot: Sequence,
    **measures: NearestNonNull | PrecedingSum,
) -> DataFrame:
    """Add one column per measure. ``key`` must be non-null, and ``order`` must be numeric and unique within a key.

    Non-hot keys use a regular window. The rows of the ``hot`` keys are split into chunks at quantiles of ``order``;
    each chunk is a separate window partition, combined with the values carried over from the key's other chunks.
    """
    if not hot:
        key_window = Window.partitionBy(key)
        return df.withColumns(
            {
                name: measure.over(measure.value, key_window, order)
                for name, measure in measures.items()
            }
        )

    chunked = _with_chunks(store(df), is_hot_key(key, hot), order)
    chunk_aggregates = (
        chunked.filter(is_hot_key(key, hot))
        .groupBy(key, "_chunk")
        .agg(
            *(measure.of_chunk(order).alias(name) for name, measure in measures.items())
        )
    )
    carry_exprs = [
        measure.over(col(name), Window.partitionBy(key), "_chunk").alias(name)
        for name, measure in measures.items()
    ]
    carry_over = chunk_aggregates.select(
        key, "_chunk", struct(*carry_exprs).alias("_carried")
    )
    chunk_window = Window.partitionBy(key, "_chunk")
    results = {
        name: measure.combine(
            measure.over(measure.value, chunk_window, order), col("_carried")[name]
        )
        for name, measure in measures.items()
    }
    return (
        chunked.join(carry_over, [key, "_chunk"], "left")
        .withColumns(results)
        .select(*df.columns, *measures)
    )


def _with_chunks(df: DataFrame, is_hot: Column, order: str) -> DataFrame:
    num_chunks = min(4 * get_shuffle_partitions(df.sparkSession), MAX_CHUNKS)
    quantiles = df.filter(is_hot).approxQuantile(
        order, [i / num_chunks for i in range(1, num_chunks)], 0.25 / num_chunks
    )
    splits = [float("-inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=order, outputCol="_chunk").transform(
        df
    )
    return bucketed.withColumn(
        "_chunk", when(is_hot, col("_chunk").cast("int")).otherwise(0)
    )
