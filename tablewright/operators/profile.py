"""Column profiling for schema design. All columns of a table share one scan, and only aggregates are shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    expr,
    inline,
    length,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    xxhash64,
)

from tablewright.session import labelled_union, create_local_df
from tablewright.sources.scratch import checkpoint

# 2**15 registers give a standard error of about 0.6%.
_SKETCH_BITS = 15
# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
_SKETCH_GROUPS = 256
# A proportion estimated from this many values has a standard error of at most 0.4%.
CONTAINMENT_SAMPLE_SIZE = 16_384


def get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def multivalued_cells(df: DataFrame) -> DataFrame:
    """Count the cells holding a comma-separated list per string column. A heuristic, as free text has commas too."""
    return _aggregate_per_column(
        df,
        get_string_columns(df),
        filled_cells="count_if({0} != '')",
        multivalued_cells="count_if(contains({0}, ','))",
        max_items="coalesce(max(octet_length(nullif({0}, '')) - octet_length(replace({0}, ',')) + 1), 0)",
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact ``row_count`` and ``null_count`` and a HyperLogLog ``distinct_estimate``."""
    # Hash the values first so that the sketch supports every data type and does not skip empty strings.
    partial_aggs = [f"""struct(count(*) AS cells, count(`{column}`) AS filled,
                   hll_sketch_agg(nvl2(`{column}`, xxhash64(`{column}`), NULL), {_SKETCH_BITS}) AS sketch)
            AS `{column}`""" for column in df.columns]
    groups = df.withColumn("_group", spark_partition_id() % _SKETCH_GROUPS).groupBy(
        "_group"
    )
    return _aggregate_per_column(
        groups.agg(*map(expr, partial_aggs)),
        df.columns,
        row_count="coalesce(sum({0}.cells), 0)",
        null_count="coalesce(sum({0}.cells - {0}.filled), 0)",
        distinct_estimate="least(hll_sketch_estimate(hll_union_agg({0}.sketch)), sum({0}.filled))",
    )


def compute_length_quantiles(df: DataFrame) -> DataFrame:
    """Return each string column's non-null count and its median, 99th percentile and maximum length.

    Strings have few distinct lengths, so a length histogram is exact and no larger than a quantile sketch.
    """
    columns = get_string_columns(df)
    lengths = df.select(
        posexplode(array(*map(length, columns))).alias("place", "length")
    )
    histogram = lengths.filter("length is not null").groupBy("place", "length").count()
    column_window = Window.partitionBy("place")
    cumulative_fraction = F.sum("count").over(column_window.orderBy("length")) / F.sum(
        "count"
    ).over(column_window)
    quantiles = (
        histogram.withColumn("share_no_longer", cumulative_fraction)
        .groupBy("place")
        .agg(
            expr("sum(count) AS value_count"),
            expr("min(length) FILTER (WHERE share_no_longer >= 0.5) AS p50_length"),
            expr("min(length) FILTER (WHERE share_no_longer >= 0.99) AS p99_length"),
            expr("max(length) AS max_length"),
        )
    )
    column_names = create_local_df(
        df.sparkSession, enumerate(columns), "place int, column_name string"
    )
    return (
        column_names.join(quantiles, "place", "left")
        .drop("place")
        .fillna(0, ["value_count"])
    )


def estimate_containment(
    children: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
    sample_size: int = CONTAINMENT_SAMPLE_SIZE,
) -> DataFrame:
    """Estimate the fraction of each child's distinct values found in each parent. All inputs have a single column.

    Each child is sampled uniformly by taking the distinct values with the lowest hashes (bottom-k sampling), and
    every parent is scanned once against that sample. Unlike intersecting two sketches, this stays accurate for a
    small child and a huge parent. Containment is null for a child with no non-null values.
    """
    values = {name: child.toDF("value").dropna() for name, child in children.items()}
    approx_counts = {
        name: child.agg(approx_count_distinct("value", 0.1))
        for name, child in values.items()
    }

    def sample_bottom_k(name: str, approx_count: int) -> DataFrame:
        # Before the shuffle, filter out values whose hashes are far too high to be in the bottom k.
        normalized_hash = xxhash64("value") / 2.0**64 + 0.5
        candidates = (
            values[name]
            .filter(normalized_hash * approx_count <= 3 * sample_size)
            .distinct()
        )
        return candidates.orderBy(xxhash64("value"), "value").limit(sample_size)

    samples = {
        name: sample_bottom_k(name, count)
        for name, count in labelled_union("child", approx_counts).collect()
    }
    sample = checkpoint(labelled_union("child_column", samples))
    parent_keys = labelled_union(
        "parent_column",
        {name: parent.toDF("value") for name, parent in parents.items()},
    )
    # Safe to broadcast: at most sample_size rows per child.
    match_counts = (
        parent_keys.join(broadcast(sample), "value")
        .distinct()
        .groupBy("child_column", "parent_column")
        .count()
    )
    sample_counts = sample.groupBy("child_column").agg(F.count("*").alias("sampled"))
    column_pairs = [(child, parent) for child in children for parent in parents]
    return (
        create_local_df(
            sample.sparkSession,
            column_pairs,
            "child_column string, parent_column string",
        )
        .join(match_counts, ["child_column", "parent_column"], "left")
        .join(sample_counts, "child_column", "left")
        .selectExpr(
            "child_column",
            "parent_column",
            "coalesce(count, 0) / sampled AS containment",
        )
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **measures: str
) -> DataFrame:
    """Return one row per column with its name and the given SQL aggregates, where ``{0}`` is the column placeholder."""

    def build_stats_struct(column: str):
        agg_exprs = (
            expr(f"{sql.format(f'`{column}`')} AS {name}")
            for name, sql in measures.items()
        )
        return struct(lit(column).alias("column_name"), *agg_exprs)

    return df.agg(array(*map(build_stats_struct, columns)).alias("profile")).select(
        inline("profile")
    )
