"""Near-duplicate clustering of vectors, using a random-projection forest for candidates and exact verification.

Pairs are never materialized as rows. A task that compares a leaf returns, per vector, a link count and one edge to
its component. A pair that shares several leaves is counted only in the first of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from tablewright.llm import arrays
from tablewright.llm.projection_forest import Forest, build_forest, l2_normalize
from tablewright.llm.tiles import TILE_COLUMNS, deal_into_tiles
from tablewright.operators.graph import connected_components, label_components
from tablewright.operators.skew import Lookup, broadcast_or_salt
from tablewright.sources.scratch import store, materialize_result

# Minimum number of sampled vectors for a cluster to count as dense.
_MIN_DENSE_CLUSTER_SIZE = 8
# A bucket ID packs the leaf ID into its low bits and the vector dimension into the high bits.
_LEAF_BITS = 40


@dataclass(frozen=True)
class SimilaritySearchConfig:
    """Similarity search settings. Vectors are linked when their cosine similarity is at least ``cosine``.

    Splits are fitted on at most ``sample_rows`` vectors, but every vector is indexed. Tree depth targets about
    ``leaf_rows`` vectors per leaf, and the number of trees is chosen to achieve ``recall`` for pairs exactly at the
    threshold. Recall is higher for more similar pairs.
    """

    cosine: float = 0.9
    recall: float = 0.995
    min_trees: int = 8
    leaf_rows: int = 1_024
    spill: float = 0.1
    sample_rows: int = 8_192

    def __post_init__(self) -> None:
        if not (0 < self.cosine <= 1 and 0 < self.recall <= 1):
            raise ValueError("cosine and recall must be above 0 and at most 1")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: SimilaritySearchConfig = SimilaritySearchConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates and return each row's integer ``key``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other directly linked rows, using double-precision cosine similarity. ``component_id`` is
    the smallest key in the connected component, and that row is marked ``kept``. Vectors of different dimensions are
    never linked. A vector that is null, empty or zero, or has a null or non-finite element, has no links. Neither does
    a row with a null key, which is kept and has no component. Rows with duplicate keys each get an output row and
    share their links to other vectors. Other columns are ignored.
    """
    element_type = (
        "float"
        if embeddings.select(vector).dtypes[0][1] == "array<float>"
        else "double"
    )
    vectors_df = embeddings.select(
        col(key).cast("long").alias("node"),
        col(vector).cast(f"array<{element_type}>").alias("vector"),
    )
    clusters_df = materialize_result(
        embeddings.sparkSession, lambda: _cluster_vectors(vectors_df, config)
    )
    is_canonical = col("node").eqNullSafe(col("component_id"))
    return clusters_df.select(
        col("node").alias(key), "n_links", "component_id", is_canonical.alias("kept")
    )


def _cluster_vectors(df: DataFrame, config: SimilaritySearchConfig) -> DataFrame:
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("node") & is_finite & exists("vector", lambda x: x != 0)
    fingerprint = concat_ws(
        " ", xxhash64("vector"), xxhash64(F.size("vector"), "vector")
    )
    fingerprinted_df = df.withColumn("fingerprint", when(is_valid, fingerprint))
    by_vector = fingerprinted_df.filter(is_valid).groupBy("fingerprint", "vector")
    distinct_df = store(
        by_vector.agg(F.min("node").alias("node"), count("*").alias("copies"))
    )
    if not (distinct_count := distinct_df.count()):
        return df.select(
            "node",
            lit(0).cast("long").alias("n_links"),
            col("node").alias("component_id"),
        )

    edges_df = store(_find_links(distinct_df, distinct_count, config))
    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = connected_components(edges_df.select("node", "root"))
    clustered_df = distinct_df.join(link_counts_df, "node", "left").join(
        components_df, "node", "left"
    )
    linked_df = clustered_df.select(
        "fingerprint",
        (col("copies") - 1 + coalesce("links", lit(0))).alias("links"),
        coalesce("component", "node").alias("leader"),
    ).filter("links > 0")
    joined_df = broadcast_or_salt(
        fingerprinted_df.drop("vector"), Lookup(linked_df, "fingerprint", "left")
    )
    return joined_df.selectExpr(
        "node",
        "coalesce(links, 0) AS n_links",
        "coalesce(leader, node) AS component_id",
    )


def _find_links(
    distinct_df: DataFrame, distinct_count: int, config: SimilaritySearchConfig
) -> DataFrame:
    """Return ``node, links, root`` rows: a partial link count, without double counting, and a connected node."""
    sample = _sample_unit_vectors(distinct_df, distinct_count, config.sample_rows)
    # Two vectors within half the threshold angle of the same centre are always linked, so they need no comparison.
    half_cosine = math.sqrt((1 + config.cosine) / 2) + 1e-9
    centres, is_unclustered = _find_dense_clusters(sample, config.cosine, half_cosine)
    depth = math.ceil(
        math.log2(max(distinct_count * is_unclustered.mean() / config.leaf_rows, 2))
    )
    forest = build_forest(
        sample[is_unclustered],
        depth,
        config.spill,
        config.cosine,
        config.recall,
        config.min_trees,
    )

    assignment = arrays.map_list_batches(
        partial(_places, forest, centres, half_cosine),
        "vector",
        "family long, buckets array<long>",
    )
    assigned_df = store(
        distinct_df.withColumn("place", assignment).select(
            "node", "copies", "vector", "place.*"
        )
    )
    bucketed_df = assigned_df.withColumn("bucket", explode("buckets")).drop("buckets")
    by_tile = deal_into_tiles(bucketed_df, 2 * config.leaf_rows).groupBy(*TILE_COLUMNS)
    tile_links_df = by_tile.applyInArrow(
        lambda tile: _find_links_in_tile(forest, config.cosine, tile),
        "node long, links long, root long",
    )

    by_cluster = assigned_df.dropna(subset="family").groupBy("family")
    totals_df = by_cluster.agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    dense_links_df = broadcast_or_salt(
        assigned_df, Lookup(totals_df, "family")
    ).selectExpr("node", "total - copies AS links", "root")
    return tile_links_df.unionByName(dense_links_df)


def _sample_unit_vectors(
    distinct_df: DataFrame, distinct_count: int, size: int
) -> np.ndarray:
    """Sample up to ``size`` unit vectors of the most common dimension, independently of partitioning."""
    sample_hash = pmod(xxhash64("fingerprint"), lit(1 << 40))
    sampled_df = distinct_df.filter(
        sample_hash <= (1.2 * size + 32) / distinct_count * (1 << 40)
    )
    vectors = (
        sampled_df.orderBy(sample_hash)
        .select("vector")
        .limit(size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    dims = vectors.value_lengths().to_numpy()
    return l2_normalize(
        _to_scaled_matrix(vectors.filter(dims == np.bincount(dims).argmax()))
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-dimension vectors as rows of doubles, each scaled by a power of two so products cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_dense_clusters(
    sample: np.ndarray, min_cosine: float, half_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres of the sample's large near-duplicate clusters and a mask of its unclustered vectors."""
    batches = arrays.iter_bounded_slices(
        np.full(len(sample), len(sample)), arrays.SLICE_SIZE
    )
    degrees = np.concatenate(
        [
            np.count_nonzero(sample[batch] @ sample.T >= min_cosine, axis=1)
            for batch in batches
        ]
    )
    centres = []
    is_unclustered = np.ones(len(sample), bool)
    is_candidate = degrees >= _MIN_DENSE_CLUSTER_SIZE
    for row in np.argsort(-degrees, kind="stable"):
        if is_candidate[row]:
            is_neighbour = is_unclustered & (sample @ sample[row] >= min_cosine)
            (centre,) = l2_normalize(sample[is_neighbour].sum(axis=0, keepdims=True))
            is_member = is_unclustered & (sample @ centre >= half_cosine)
            is_candidate &= ~is_neighbour & ~is_member
            if np.count_nonzero(is_member) >= _MIN_DENSE_CLUSTER_SIZE:
                centres.append(centre)
                is_unclustered &= ~is_member
    return np.reshape(centres, (-1, sample.shape[1])), is_unclustered


def _places(
    forest: Forest, centres: np.ndarray, half_cosine: float, vectors: pa.Array
) -> pa.Array:
    """Assign each vector to its dense cluster (``family``), if any, and to its forest leaves (``buckets``)."""
    dims = vectors.value_lengths().to_numpy()
    cluster_ids = np.full(len(vectors), -1)
    vector_indices = []
    buckets = []
    for dim in np.unique(dims).tolist():
        same_dim_rows = np.flatnonzero(dims == dim)
        unit_vectors = l2_normalize(_to_scaled_matrix(vectors.take(same_dim_rows)))
        rows, leaves = forest.leaves(unit_vectors)
        vector_indices.append(same_dim_rows[rows])
        buckets.append(dim << _LEAF_BITS | leaves)
        if len(centres) and dim == centres.shape[1]:
            cosines = unit_vectors @ centres.T
            cluster_ids[same_dim_rows] = np.where(
                cosines.max(axis=1) >= half_cosine, cosines.argmax(axis=1), -1
            )
    vector_indices = np.concatenate(vector_indices)
    bucket_lists = arrays.to_list_array(
        np.concatenate(buckets)[np.argsort(vector_indices, kind="stable")],
        np.bincount(vector_indices),
    )
    return pa.StructArray.from_arrays(
        [pa.array(cluster_ids, mask=cluster_ids < 0), bucket_lists],
        ["family", "buckets"],
    )


def _find_links_in_tile(forest: Forest, min_cosine: float, tile: pa.Table) -> pa.Table:
    """Compare the vectors in one tile and return ``node, links, root`` for each linked node."""
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
    nodes, copies, chunks = (
        tile[column].to_numpy() for column in ("node", "copies", "chunk")
    )
    cluster_ids = tile["family"].fill_null(-1).to_numpy()
    bucket, low_chunk, high_chunk = (tile[column][0].as_py() for column in TILE_COLUMNS)
    low = np.flatnonzero(chunks == low_chunk)
    high = np.flatnonzero(chunks == high_chunk)
    sq_norms = np.sum(vectors**2, axis=1)
    leaf = bucket & ((1 << _LEAF_BITS) - 1)

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows in (
        low[batch]
        for batch in arrays.iter_bounded_slices(
            np.full(len(low), len(high)), arrays.SLICE_SIZE
        )
    ):
        is_match = (
            vectors[rows]
            @ vectors[high].T
            / np.sqrt(np.outer(sq_norms[rows], sq_norms[high]))
            >= min_cosine
        )
        is_match &= (cluster_ids[rows, None] != cluster_ids[high]) | (
            cluster_ids[high] < 0
        )
        if low_chunk == high_chunk:
            is_match &= rows[:, None] < high
        left = is_match.any(axis=1)
        right = is_match.any(axis=0)
        left, right, is_match = rows[left], high[right], is_match[np.ix_(left, right)]
        is_match &= ~_share_earlier_leaf(forest, leaf, vectors[left], vectors[right])
        link_counts[left] += is_match @ copies[right]
        link_counts[right] += copies[left] @ is_match
        left_indices, right_indices = np.nonzero(is_match)
        roots = label_components(
            roots[np.stack([left[left_indices], right[right_indices]])], len(tile)
        )[roots]
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _share_earlier_leaf(
    forest: Forest, leaf: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the left-right vector pairs that share a leaf with an ID below ``leaf``."""
    rows, leaves = forest.leaves(l2_normalize(np.concatenate([left, right])))
    is_left = rows < len(left)
    seen = np.zeros((len(left), len(right)), bool)
    for leaf_id in np.intersect1d(leaves[is_left & (leaves < leaf)], leaves[~is_left]):
        seen[
            np.ix_(
                rows[is_left & (leaves == leaf_id)],
                rows[~is_left & (leaves == leaf_id)] - len(left),
            )
        ] = True
    return seen
