"""Near-duplicate criteria, and the sketch and text comparisons that run on executors."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablewright.llm import arrays, hyperminhash
from tablewright.operators.graph import label_components

_PAIR_BATCH_SIZE = 8_192

Counts = int | np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    A pair exactly at the threshold shares no LSH band with probability at most ``miss_rate``, and is filtered out
    only if its estimate is ``slack`` standard errors too low. Both false negative rates drop quickly above the
    threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5
    slack: float = 4.5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and percent must be from 1 to 100"
            )

    def links(
        self, overlap: Counts, left_size: Counts, right_size: Counts
    ) -> bool | np.ndarray:
        """Return whether sets of the given sizes with ``overlap`` common shingles meet the Jaccard threshold."""
        return (overlap > 0) & (
            100 * overlap >= self.percent * (left_size + right_size - overlap)
        )

    def fewest_equal_bands(self, width: int) -> float:
        """Return the minimum number of ``width``-register bands that matching texts share, allowing for ``slack``."""
        bands = hyperminhash.BUCKETS // width
        match_rate = (self.percent / 100) ** width
        # Densification (borrowed registers) correlates the bands of short texts, raising the variance by up to 50%.
        return bands * match_rate - self.slack * math.sqrt(
            1.5 * bands * match_rate * (1 - match_rate)
        )


def plausible_for_pivot(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate ``pivot, node`` pairs by comparing sketches. Each pivot's row must come first in its group."""
    last_pivot: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*last_pivot, batch])
        is_pivot = rows["node"].to_numpy() == rows["pivot"].to_numpy()
        pivot_indices = np.maximum.accumulate(
            np.where(is_pivot, np.arange(len(rows)), 0)
        )
        _, candidates = _filter_candidate_pairs(
            likeness, rows, pivot_indices[~is_pivot], np.flatnonzero(~is_pivot)
        )
        yield rows.select(["pivot", "node"]).take(candidates)
        last_pivot = [rows.take(pivot_indices[-1:])]


def similar_to_pivot(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``pivot, node`` pairs verified by exact Jaccard similarity. Each pivot must come first in its group."""
    current_pivot, pivot_sets = None, []
    for batch in batches:
        is_match = np.zeros(len(batch), bool)
        for row, (pivot, node) in enumerate(
            zip(batch["pivot"].to_pylist(), batch["node"].to_pylist(), strict=True)
        ):
            if pivot != current_pivot:
                current_pivot, pivot_sets = pivot, []
            shingles = hyperminhash.build_shingle_set(
                batch["text"][row].as_py(), likeness.shingle_words
            )
            if node != pivot:
                is_match[row] = any(
                    likeness.links(len(shingles & other), len(shingles), len(other))
                    for other in pivot_sets
                )
            elif shingles not in pivot_sets:
                pivot_sets.append(shingles)
        yield batch.select(["pivot", "node"]).filter(is_match)


def plausible_in_tiles(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting all candidate matches from different families within each tile of sketches."""
    for tiles in batches:
        rows = pa.RecordBatch.from_struct_array(tiles["rows"].flatten())
        tile_ids = arrays.lengths_to_row_indices(
            tiles["rows"].value_lengths().to_numpy()
        )
        family_ids = rows["family"].to_numpy()
        roots = np.arange(len(rows))
        is_cross_chunk = (
            tiles["low_chunk"].to_numpy() != tiles["high_chunk"].to_numpy()
        )[tile_ids]
        for left, right in _iter_cross_pairs(
            tile_ids, np.where(is_cross_chunk, rows["chunk"].to_numpy(), family_ids)
        ):
            unlinked = (family_ids[left] != family_ids[right]) & (
                roots[left] != roots[right]
            )
            roots = label_components(
                roots[
                    _filter_candidate_pairs(
                        likeness, rows, left[unlinked], right[unlinked]
                    )
                ],
                len(rows),
            )[roots]
        yield pa.record_batch(_build_root_edges(rows["node"].to_numpy(), roots))


def find_similar_in_tile(likeness: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return edges connecting the near duplicates in a tile.

    All exact intersection sizes are computed at once by multiplying the document-shingle matrix by its transpose.
    """
    vocab: dict[tuple, int] = {}
    sets = (
        hyperminhash.build_shingle_set(text.as_py(), likeness.shingle_words)
        for text in tile["text"]
    )
    encoded = [
        np.array([vocab.setdefault(shingle, len(vocab)) for shingle in shingles], int)
        for shingles in sets
    ]
    sizes = np.array(list(map(len, encoded)))
    shingles = np.concatenate(encoded)
    is_shared = np.bincount(shingles)[shingles] > 1
    rows = arrays.lengths_to_row_indices(sizes)[is_shared]
    cols = np.unique(shingles[is_shared], return_inverse=True)[1]

    overlap = np.zeros((len(tile), len(tile)), int)
    blocks, cols = np.divmod(cols, max(arrays.SLICE_SIZE // len(tile), 1))
    for in_block in (blocks == block for block in np.unique(blocks)):
        incidence = np.zeros((len(tile), cols[in_block].max() + 1), np.float32)
        incidence[rows[in_block], cols[in_block]] = 1
        overlap += (incidence @ incidence.T).astype(int)
    edges = np.stack(
        np.nonzero(np.triu(likeness.links(overlap, sizes[:, None], sizes), 1))
    )
    return pa.table(
        _build_root_edges(tile["node"].to_numpy(), label_components(edges, len(tile)))
    )


def _filter_candidate_pairs(
    likeness: SimilarityConfig,
    rows: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the row index pairs that could meet the threshold, based on their set sizes and sketches."""
    sizes = rows["n_shingles"].to_numpy()
    registers = hyperminhash.unpacked(rows["registers"])
    size_ok = 100 * np.minimum(
        sizes[left], sizes[right]
    ) >= likeness.percent * np.maximum(sizes[left], sizes[right])
    left, right = left[size_ok], right[size_ok]
    estimate, buckets = hyperminhash.estimate_jaccard(
        registers[left], registers[right], sizes[left], sizes[right]
    )
    threshold = likeness.percent / 100
    is_candidate = estimate >= threshold - likeness.slack * np.sqrt(
        threshold * (1 - threshold) / buckets
    )
    return np.stack([left[is_candidate], right[is_candidate]])


def _iter_cross_pairs(
    tile_ids: np.ndarray, group_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs that are in the same tile but in different groups."""
    order = np.lexsort((group_ids, tile_ids))

    def find_run_ends(*keys: np.ndarray) -> np.ndarray:
        bounds = np.append(arrays.find_run_starts(*keys), len(order))
        return np.repeat(bounds[1:], np.diff(bounds))

    group_ends = find_run_ends(tile_ids[order], group_ids[order])
    n_pairs = find_run_ends(tile_ids[order]) - group_ends
    for batch in arrays.iter_bounded_slices(n_pairs, _PAIR_BATCH_SIZE):
        yield np.repeat(order[batch], n_pairs[batch]), order[
            arrays.concat_ranges(group_ends[batch], n_pairs[batch])
        ]


def _build_root_edges(nodes: np.ndarray, roots: np.ndarray) -> dict[str, np.ndarray]:
    """Build an edge from each non-root row's node to its root's node."""
    is_non_root = roots != np.arange(len(roots))
    return {"pivot": nodes[roots[is_non_root]], "node": nodes[is_non_root]}
