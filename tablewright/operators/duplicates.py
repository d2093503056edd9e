"""Find and merge duplicate rows that represent the same entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    posexplode,
)

from tablewright.functions.text import folded_name
from tablewright.operators.graph import connected_components
from tablewright.operators.normalize import ListColumn
from tablewright.operators.skew import Lookup, lookup_join
from tablewright.sources.scratch import checkpoint


def find_duplicate_names(dimension: DataFrame, list_col: ListColumn) -> DataFrame:
    """Return an ``old_id, new_id`` mapping from each duplicate row to the lowest id with exactly the same name."""
    name_stats = dimension.groupBy(list_col.name).agg(
        F.min(list_col.id).alias("new_id"), count("*").alias("copies")
    )
    duplicates = lookup_join(
        dimension, Lookup(name_stats.filter("copies > 1"), list_col.name)
    )
    return duplicates.select(col(list_col.id).alias("old_id"), "new_id").filter(
        "old_id != new_id"
    )


def name_variants(
    dimension: DataFrame, bridge: DataFrame, list_col: ListColumn
) -> DataFrame:
    """Find dimension rows with duplicate names, ignoring case and whitespace.

    Returns ``item_id, item_name, link_count`` and ``keep_id``, the id in the group with the most bridge rows. Ties are
    broken by lowest id.
    """
    link_counts = bridge.groupBy(list_col.id).agg(count("*").alias("link_count"))
    items = checkpoint(
        dimension.join(link_counts, list_col.id, "left").select(
            col(list_col.id).alias("item_id"),
            col(list_col.name).alias("item_name"),
            expr("coalesce(link_count, 0) AS link_count"),
            folded_name(list_col.name).alias("folded"),
        )
    )
    groups = items.groupBy("folded").agg(
        expr("min_by(item_id, struct(-link_count, item_id)) AS keep_id"),
        count("*").alias("members"),
    )
    variants = lookup_join(items, Lookup(groups.filter("members > 1"), "folded"))
    return variants.select("item_id", "item_name", "link_count", "keep_id")


def remap_foreign_key(
    child_df: DataFrame, column: str, id_mapping: DataFrame
) -> DataFrame:
    """Replace each ``old_id`` in a foreign key column with its ``new_id``. Unmapped values are unchanged."""
    lookup_df = id_mapping.select(
        col("old_id").alias(column), col("new_id").alias("_new_id")
    )
    joined_df = lookup_join(child_df, Lookup(lookup_df, column, "left"))
    return joined_df.withColumn(column, coalesce("_new_id", column)).select(
        *child_df.columns
    )


def merge_items(
    dimension: DataFrame, bridge: DataFrame, list_col: ListColumn, id_mapping: DataFrame
) -> dict[str, DataFrame]:
    """Drop replaced dimension rows, then remap and deduplicate the bridge. Returns both tables keyed by name."""
    replaced_ids = id_mapping.select(col("old_id").alias(list_col.id))
    return {
        list_col.dimension.name: dimension.join(replaced_ids, list_col.id, "left_anti"),
        list_col.bridge.name: remap_foreign_key(
            bridge, list_col.id, id_mapping
        ).distinct(),
    }


def cluster_by_shared_values(
    df: DataFrame, key: str, identifiers: Sequence[Column]
) -> DataFrame:
    """Cluster rows that share a non-null identifier, directly or transitively.

    Returns ``key, cluster_id, cluster_size``. Values of different identifiers never match. Each row gets an edge only
    to the lowest key with the same value, so the edge count stays linear no matter how many rows share a value.
    """
    exploded_df = df.select(key, posexplode(array(*identifiers))).filter(
        "col is not null"
    )
    identifiers_df = exploded_df.select(
        key, concat_ws(":", "pos", "col").alias("identifier")
    )
    groups = identifiers_df.groupBy("identifier").agg(
        F.min(key).alias("first_holder"), count("*").alias("holders")
    )
    edges = lookup_join(
        identifiers_df, Lookup(groups.filter("holders > 1"), "identifier")
    ).select(key, "first_holder")

    non_root_nodes = connected_components(edges).toDF(key, "cluster_id")
    cluster_sizes = non_root_nodes.groupBy("cluster_id").agg(
        expr("count(*) + 1 AS cluster_size")
    )
    root_nodes = cluster_sizes.withColumn(key, col("cluster_id"))
    clustered_df = lookup_join(
        non_root_nodes, Lookup(cluster_sizes, "cluster_id")
    ).unionByName(root_nodes)
    return df.join(clustered_df, key, "left").select(
        key,
        coalesce("cluster_id", key).alias("cluster_id"),
        expr("coalesce(cluster_size, 1) AS cluster_size"),
    )
