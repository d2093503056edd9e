"""Split buckets of any size into bounded tiles, so that each required pair is compared exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tablewright.operators.skew import Lookup, broadcast_or_salt

TILE_COLUMNS = ("bucket", "low_chunk", "high_chunk")


def deal_into_tiles(
    members: DataFrame, chunk_rows: int, weight: Column | None = None
) -> DataFrame:
    """Replicate each ``bucket, node, family, ...`` row to its tiles, adding ``TILE_COLUMNS`` and ``chunk``.

    Buckets are split into chunks of about ``chunk_rows`` nodes, so most fit in a single chunk. A tile is either one
    chunk, compared with itself, or two chunks, compared with each other. If ``weight`` is given, each member counts
    as that many rows.

    A ``family`` is a set of nodes that do not need to be compared with each other; null means no family. A family
    large enough to fill a chunk gets dedicated chunks, which are never paired with each other. This keeps the cost
    of a very large group of near duplicates linear rather than quadratic.
    """
    sizes = members.groupBy("bucket", "family").agg(
        F.sum(lit(1) if weight is None else weight).alias("count")
    )
    skewed_buckets = Lookup(_split_skewed_buckets(sizes, chunk_rows), "bucket", "left")
    joined = broadcast_or_salt(
        members, skewed_buckets, row_bytes=48 * (1 + size("parts"))
    )
    parts = coalesce(
        "parts",
        expr(
            "array(named_struct('family', cast(null AS long), 'first', 0L, 'chunks', 1L))"
        ),
    )
    own_part = coalesce(
        get(F.filter(parts, lambda part: part.family == col("family")), 0), parts[0]
    )
    chunked = joined.withColumn("own", own_part).withColumn(
        "chunk", expr("own.first + pmod(xxhash64(node), own.chunks)")
    )

    paired_parts = F.filter(
        parts,
        lambda part: isnull(part.family) | ~part.family.eqNullSafe(col("own.family")),
    )
    paired_chunks = flatten(
        transform(
            paired_parts,
            lambda part: sequence(part.first, part.first + part.chunks - 1),
        )
    )
    return chunked.withColumn("partner", explode(paired_chunks)).select(
        *members.columns,
        "chunk",
        least("chunk", "partner").alias("low_chunk"),
        greatest("chunk", "partner").alias("high_chunk"),
    )


def _split_skewed_buckets(sizes: DataFrame, chunk_rows: int) -> DataFrame:
    """Return the chunk ranges (``parts``) of each multi-chunk bucket: pooled small families, then each large one."""
    large_family = when(col("count") >= chunk_rows, col("family")).alias("family")
    parts = sizes.groupBy("bucket", large_family).agg(
        ceil(F.sum("count") / chunk_rows).alias("chunks")
    )
    first_chunk = F.sum("chunks").over(
        Window.partitionBy("bucket").orderBy("family")
    ) - col("chunks")
    buckets = parts.withColumn("first", first_chunk).groupBy("bucket")
    layouts = buckets.agg(
        sort_array(collect_list(struct("family", "first", "chunks"))).alias("parts"),
        F.sum("chunks").alias("chunks"),
    )
    return layouts.filter("chunks > 1").drop("chunks")
