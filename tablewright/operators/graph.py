"""Graph traversal to arbitrary depth in a logarithmic number of checkpointed iterations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tablewright.operators import skew
from tablewright.operators.skew import Lookup, lookup_join
from tablewright.session import register_pickle_by_value, union_all
from tablewright.sources.scratch import checkpoint

register_pickle_by_value(__name__)

EDGES_PER_TASK = 1_000_000
_BATCHES_PER_STRETCH = 100
# Each iteration doubles the distance covered, so only a cycle can exceed this limit.
_MAX_DOUBLINGS = 62


def resolve_chains(links: DataFrame) -> DataFrame:
    """Given acyclic links ``(node, next node)``, at most one per node, return ``node, last, steps``.

    ``last`` is the terminal node of the chain, which has no outgoing link. Uses pointer jumping: each iteration
    advances every unresolved node to its target's current target. Resolved nodes are not rewritten.
    """
    current_df = checkpoint(
        links.toDF("node", "last").selectExpr("*", "1L AS steps", "false AS finished")
    )
    resolved_dfs = []
    for _ in range(_MAX_DOUBLINGS):
        paths_df = union_all([*resolved_dfs, current_df])
        unresolved_df = current_df.filter("not finished")
        unresolved_count = unresolved_df.count()
        if unresolved_count == 0:
            return paths_df.drop("finished")
        resolved_dfs.append(current_df.filter("finished"))
        next_hop_lookup = Lookup(
            paths_df.toDF("last", "further", "further_steps", "then_finished"),
            "last",
            "left",
        )
        current_df = checkpoint(
            _skew_aware_join(
                unresolved_df, unresolved_count, next_hop_lookup
            ).selectExpr(
                "node",
                "coalesce(further, last) AS last",
                "steps + coalesce(further_steps, 0) AS steps",
                "coalesce(then_finished, true) AS finished",
            )
        )
    raise ValueError("the links contain a cycle")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph and return ``node, component``.

    ``component`` is the component's minimum node, which gets no row of its own. Each iteration links every node to
    its smallest lower neighbour, contracts the resulting trees, and continues with the edges between trees. The
    node count halves at least every two iterations. Once at most ``EDGES_PER_TASK`` edges remain, a single task
    resolves them. No step collects more edges than that, regardless of component size or node degree.
    """
    remaining_df = _normalize_edges(edges_df)
    root_mappings = []
    while (edge_count := remaining_df.count()) > EDGES_PER_TASK:
        remaining_df = checkpoint(
            remaining_df.mapInArrow(_contract_to_stars_in_chunks, remaining_df.schema)
        )
        roots_df = resolve_chains(remaining_df.groupBy("high").agg(F.min("low"))).drop(
            "steps"
        )
        root_mappings.append(roots_df)
        root_lookups = [
            Lookup(roots_df.toDF(endpoint, f"{endpoint}_root"), endpoint, "left")
            for endpoint in ("high", "low")
        ]
        contracted_df = _skew_aware_join(remaining_df, edge_count, *root_lookups)
        remaining_df = _normalize_edges(
            contracted_df.select(
                coalesce("high_root", "high"), coalesce("low_root", "low")
            )
        )

    components_df = checkpoint(
        remaining_df.coalesce(1)
        .mapInArrow(_contract_to_stars, remaining_df.schema)
        .toDF("node", "component")
    )
    # Propagate each root's final component back to the nodes contracted in earlier iterations.
    for roots_df in reversed(root_mappings):
        joined_df = lookup_join(
            roots_df, Lookup(components_df.toDF("last", "component"), "last", "left")
        )
        propagated_df = joined_df.select(
            "node", coalesce("component", "last").alias("component")
        )
        components_df = checkpoint(propagated_df.unionByName(components_df))
    return components_df


def label_components(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    """Return the minimum reachable node for each zero-indexed node, given edges as a ``(2, edge count)`` array."""
    labels = np.arange(node_count)
    while not np.array_equal(*(roots := labels[endpoints])):
        np.minimum.at(labels, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    """Orient edges as ``high, low`` and remove self-loops and duplicates."""
    oriented_df = (
        edges_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    return checkpoint(oriented_df.distinct())


def _contract_to_stars_in_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compress paths within a partition, processing its edges in chunks to bound memory use."""
    for chunk in batched(batches, _BATCHES_PER_STRETCH):
        yield from _contract_to_stars(chunk)


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges with one edge from each non-root node to the minimum node reachable through them."""
    if not (buffered_batches := list(batches)):
        return
    edges = pa.Table.from_batches(buffered_batches)
    nodes, endpoints = np.unique(
        [edges["high"].to_numpy(), edges["low"].to_numpy()], return_inverse=True
    )
    labels = label_components(endpoints.reshape(2, -1), len(nodes))
    non_root_mask = labels != np.arange(len(nodes))
    yield pa.record_batch(
        [nodes[non_root_mask], nodes[labels[non_root_mask]]], schema=edges.schema
    )


def _skew_aware_join(rows: DataFrame, row_count: int, *lookups: Lookup) -> DataFrame:
    """Join the lookups, skipping hot key detection when there are too few rows to contain a hot key."""
    return lookup_join(
        rows, *lookups, hot={} if row_count < skew.HOT_KEY_ROWS else None
    )
