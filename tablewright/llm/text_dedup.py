"""Near-duplicate text detection using HyperMinHash, verified against the full shingle sets.

Documents with identical sets are collapsed into one node, and nodes that share a band of registers go to the same LSH
bucket. Buckets are never expanded into all pairs. Members are first compared with a single *pivot*, which connects a
group of near duplicates in linear time. Only members that remain in different components are then compared pairwise,
in bounded tiles: first by sketch, to form candidate clusters, and then by text. Each tile returns at most one edge
per member.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tablewright.llm import arrays, hyperminhash
from tablewright.llm.text_comparison import (
    SimilarityConfig,
    plausible_for_pivot,
    plausible_in_tiles,
    find_similar_in_tile,
    similar_to_pivot,
)
from tablewright.llm.tiles import TILE_COLUMNS, deal_into_tiles
from tablewright.operators.graph import connected_components
from tablewright.operators.skew import Lookup, broadcast_or_salt
from tablewright.session import get_shuffle_partitions
from tablewright.sources.scratch import checkpoint, store, materialize_result

CHUNK_ROWS = 512

# When sizing tiles of full texts, a text counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 500
_NARROW_BAND = 3
_PAIR = "pivot long, node long"


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest key in the connected component of matches, and ``kept`` marks that document.
    Shingles come from ``hyperminhash.build_shingle_set`` over the whole text. Null texts and texts without words
    never match. Rows with a null key never match either; they are kept and have no component. Rows with the same key
    each get an output row and share their matches with other texts. Other columns are ignored.
    """
    texts = docs.select(col(key).cast("long").alias("node"), col(text).alias("text"))
    groups = materialize_result(
        docs.sparkSession, lambda: _cluster_texts(texts, config)
    )
    is_canonical = col("node").eqNullSafe(col("component_id"))
    return groups.select(
        col("node").alias(key), "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the original rows whose keys ``find_near_duplicate_groups`` keeps, deduplicated by key and text."""
    groups = find_near_duplicate_groups(docs, config, key, text).toDF(
        "key", "n_shingles", "component_id", "kept"
    )
    by_key = groups.groupBy(struct("key").alias("id")).agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    duplicate_keys = store(by_key.filter("not kept or n > 1").drop("n"))
    rows = docs.select(
        struct(col(key).cast("long").alias("key")).alias("id"), struct("*").alias("row")
    )
    flagged = broadcast_or_salt(rows, Lookup(duplicate_keys, "id", "left"))
    unique_rows = flagged.filter(isnull("kept")).select("row.*")
    if duplicate_keys.filter("kept").isEmpty():
        return unique_rows
    return unique_rows.union(
        flagged.filter("kept").select("row.*").dropDuplicates([key, text])
    )


def _cluster_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch = partial(hyperminhash.sketch, width=config.shingle_words)
    sketched = texts.select(
        "node",
        arrays.map_text_batches(sketch, "text", hyperminhash.SKETCH_TYPE).alias(
            "sketch"
        ),
    )
    is_matchable = isnotnull("node") & (col("n_shingles") > 0)
    sketches = store(sketched.select("node", "sketch.*"))
    sets = store(_deduplicate_shingle_sets(sketches.filter(is_matchable), config))

    encoded = texts.filter(isnotnull("text")).withColumn(
        "text", make_valid_utf8("text").cast("binary")
    )
    labelled = sets.join(_find_components(sets, encoded, config), "node", "left")
    duplicates = labelled.filter("copies > 1 or component is not null")
    canonical_ids = duplicates.select(
        "fingerprint", coalesce("component", "node").alias("leader")
    )
    rows = sketches.select(
        "node",
        "n_shingles",
        when(is_matchable, col("fingerprint")).alias("fingerprint"),
    )
    joined = broadcast_or_salt(rows, Lookup(canonical_ids, "fingerprint", "left"))
    return joined.select(
        "node", "n_shingles", coalesce("leader", "node").alias("component_id")
    )


def _deduplicate_shingle_sets(
    sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one node per distinct shingle set, with its number of ``copies`` and its LSH ``buckets``."""
    grouped = sketches.groupBy("fingerprint", "n_shingles", "registers")
    sets = grouped.agg(F.min("node").alias("node"), count("*").alias("copies"))
    key_fn = partial(
        hyperminhash.band_keys,
        width=hyperminhash.choose_band_width(config.percent / 100, config.miss_rate),
    )
    return sets.withColumn(
        "buckets", arrays.map_binary_batches(key_fn, "registers", "array<long>")
    )


def _find_components(
    sets: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    # Skip sets so small that one extra shingle puts them below the threshold: they can only match exact duplicates.
    large_enough = 100 * col("n_shingles") >= config.percent * (col("n_shingles") + 1)
    members = store(
        _assign_bucket_pivots(
            sets.filter(large_enough).select("node", explode("buckets").alias("bucket"))
        )
    )
    sketches = sets.select("node", "n_shingles", "registers")

    with_pivots = _colocate_with_pivots(members.select("pivot", "node"), sketches)
    candidate_pairs = with_pivots.mapInArrow(
        partial(plausible_for_pivot, config), _PAIR
    )
    pivot_edges = _colocate_with_pivots(candidate_pairs, texts).mapInArrow(
        partial(similar_to_pivot, config), _PAIR
    )
    components = connected_components(pivot_edges)

    unresolved = _prune_isolated_nodes(
        store(_filter_unresolved_buckets(members, components)), sketches, config
    )
    candidates = _merge_candidate_buckets(unresolved, sketches, config)
    if candidates.isEmpty():
        return components
    with_sizes = broadcast_or_salt(
        sketches.drop("registers"),
        Lookup(_join_components(candidates, components), "node"),
    )
    tile_assignments = deal_into_tiles(
        checkpoint(with_sizes), CHUNK_ROWS, 1 + col("n_shingles") / _SHINGLES_PER_ROW
    )
    tiles = broadcast_or_salt(texts, Lookup(tile_assignments, "node")).groupBy(
        *TILE_COLUMNS
    )
    tile_edges = tiles.applyInArrow(
        lambda tile: find_similar_in_tile(config, tile), _PAIR
    )
    return connected_components(components.union(tile_edges))


def _assign_bucket_pivots(members: DataFrame) -> DataFrame:
    """Return ``bucket, node, pivot`` for each non-pivot member.

    All buckets choose their pivot by the same hash order, so a node has only a few distinct pivots across its buckets.
    """
    buckets = members.groupBy("bucket").agg(
        min_by("node", xxhash64("node")).alias("pivot"), count("*").alias("n")
    )
    return broadcast_or_salt(
        members, Lookup(buckets.filter("n > 1").drop("n"), "bucket")
    ).filter("node != pivot")


def _join_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``bucket, node, family``, where ``family`` is the node's current connected component."""
    labelled = broadcast_or_salt(members, Lookup(components, "node", "left"))
    return labelled.select(
        "bucket", "node", coalesce("component", "node").alias("family")
    )


def _filter_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components."""
    labelled = _join_components(members, components)
    return broadcast_or_salt(
        labelled, Lookup(_find_cross_component_values(labelled, "bucket"), "bucket")
    )


def _prune_isolated_nodes(
    unresolved: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop nodes that share too few bands with all other components combined to match any one of them.

    Boilerplate shared by many texts fills buckets with such nodes; this removes them in linear time.
    """
    if (min_shared_bands := config.fewest_equal_bands(_NARROW_BAND)) <= 0:
        return unresolved
    nodes = broadcast_or_salt(
        sketches, Lookup(unresolved.select("node", "family").distinct(), "node")
    )
    keys = arrays.map_binary_batches(
        partial(hyperminhash.band_keys, width=_NARROW_BAND), "registers", "array<long>"
    )
    bands = store(nodes.select("node", "family", keys.alias("keys"))).select(
        "node", "family", explode("keys").alias("band")
    )
    shared_band_counts = (
        broadcast_or_salt(
            bands,
            Lookup(_find_cross_component_values(bands, "band"), "band", "left_semi"),
        )
        .groupBy("node")
        .count()
    )
    candidates = shared_band_counts.filter(col("count") >= min_shared_bands).select(
        "node"
    )
    return broadcast_or_salt(unresolved, Lookup(candidates, "node", "left_semi"))


def _find_cross_component_values(members: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur in more than one component."""
    flagged = members.groupBy(column).agg(
        (F.min("family") != F.max("family")).alias("mixed")
    )
    return flagged.filter("mixed").select(column)


def _merge_candidate_buckets(
    unresolved: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node, bucket``, with one new bucket per connected component of candidate pairs.

    Near duplicates collide in many bands. Merging their buckets lets the texts be fetched and compared only once.
    """
    tiles = (
        deal_into_tiles(unresolved, CHUNK_ROWS)
        .join(sketches, "node")
        .groupBy(*TILE_COLUMNS)
    )
    tile_rows = tiles.agg(
        collect_list(
            struct("node", "family", "chunk", "n_shingles", "registers")
        ).alias("rows")
    )
    components = connected_components(
        tile_rows.mapInArrow(partial(plausible_in_tiles, config), _PAIR)
    )
    return components.union(
        components.select("component", "component").distinct()
    ).toDF("node", "bucket")


def _colocate_with_pivots(pairs: DataFrame, node_data: DataFrame) -> DataFrame:
    """Return ``node_data`` for the nodes in ``pairs``, sorted so that each pivot's row precedes its paired nodes.

    A pivot's pairs are distributed across many tasks. Its data is replicated once per task, not once per pair.
    """
    salt = pmod(
        xxhash64("node"), lit(get_shuffle_partitions(pairs.sparkSession))
    ).alias("block")
    endpoints = pairs.select(
        "pivot", salt, explode(array("pivot", "node")).alias("end")
    ).distinct()
    joined = broadcast_or_salt(
        node_data, Lookup(endpoints.withColumnRenamed("end", "node"), "node")
    )
    return joined.repartition("pivot", "block").sortWithinPartitions(
        "pivot", col("node") != col("pivot")
    )
