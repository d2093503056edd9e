"""Random-projection trees with spill (Dasgupta and Freund, 2008; Liu et al., 2004), over unit vectors.

Each tree level projects onto one random direction, and each node splits near the mean of its vectors. A vector close
to a split is assigned to both children, so near neighbours are rarely separated. A tree stores only its directions and
splits, so any task can compute the leaves of any vector independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Deeper nodes get too few samples to fit individually, so those with the same ancestor at this level share splits.
_FITTED_LEVELS = 8
# Pseudo-count of the prior that shrinks each node's split towards the overall sample mean.
_PRIOR_VECTORS = 8
# Maximum split jitter, in standard deviations. Without it, vectors near the mean would lie on every split.
_JITTER = 0.5
_NUM_PROBES = 4_096


@dataclass(frozen=True)
class Tree:
    directions: np.ndarray
    splits: np.ndarray
    margins: np.ndarray

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and leaf IDs. A row that spills appears once per leaf."""
        projections = (
            unit_vectors
            @ self.directions[np.arange(unit_vectors.shape[1]) % len(self.directions)]
        )
        rows = np.arange(len(unit_vectors))
        nodes = np.zeros(len(unit_vectors), np.int64)
        for level, margin in enumerate(self.margins):
            offsets = (
                projections[rows, level]
                - self.splits[level, _fitted_ancestor(nodes, level)]
            )
            left, right = offsets < margin, offsets > -margin
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes


@dataclass(frozen=True)
class Forest:
    """A tree ensemble. ``recall`` is the measured fraction of pairs at the cosine threshold that share a leaf."""

    trees: tuple[Tree, ...]
    recall: float

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``Tree.leaves`` for all trees, with leaf IDs that are unique across the forest."""
        rows, leaves = zip(
            *(tree.leaves(unit_vectors) for tree in self.trees), strict=True
        )
        return np.concatenate(rows), np.concatenate(
            [leaf_ids * len(leaves) + i for i, leaf_ids in enumerate(leaves)]
        )


def build_forest(
    sample: np.ndarray,
    depth: int,
    spill: float,
    cosine: float,
    target_recall: float,
    min_trees: int,
) -> Forest:
    """Add trees until ``target_recall`` is met on sample vectors and synthetic neighbours at similarity ``cosine``.

    ``spill`` is the half-width of the overlap at a split, in standard deviations of the projections.
    """
    rng = np.random.default_rng(0)
    if len(sample) < 2 * _PRIOR_VECTORS:
        sample = l2_normalize(rng.standard_normal((_NUM_PROBES, sample.shape[1])))
    probes = sample[np.arange(_NUM_PROBES) % len(sample)]
    noise = rng.standard_normal(probes.shape)
    orthogonal = l2_normalize(
        noise - np.sum(noise * probes, axis=1, keepdims=True) * probes
    )
    neighbours = l2_normalize(cosine * probes + np.sqrt(1 - cosine**2) * orthogonal)

    trees = []
    shares_leaf = np.zeros(_NUM_PROBES, bool)
    while len(trees) < min_trees or shares_leaf.mean() < target_recall:
        trees.append(tree := _build_tree(sample, depth, spill, rng))
        leaf_row_keys = [
            leaves * _NUM_PROBES + rows
            for rows, leaves in map(tree.leaves, (probes, neighbours))
        ]
        shares_leaf[np.intersect1d(*leaf_row_keys) % _NUM_PROBES] = True
    return Forest(tuple(trees), float(shares_leaf.mean()))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _fitted_ancestor(nodes: np.ndarray, level: int) -> np.ndarray:
    return nodes >> max(0, level - _FITTED_LEVELS)


def _build_tree(
    sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator
) -> Tree:
    directions = rng.standard_normal((sample.shape[1], depth))
    width = 1 << min(depth, _FITTED_LEVELS)
    splits = np.zeros((depth, width))
    margins = np.zeros(depth)
    nodes = np.zeros(len(sample), np.int64)
    for level, projections in enumerate((sample @ directions).T):
        ancestors = _fitted_ancestor(nodes, level)
        totals = (
            np.bincount(ancestors, projections, width)
            + _PRIOR_VECTORS * projections.mean()
        )
        means = totals / (np.bincount(ancestors, minlength=width) + _PRIOR_VECTORS)
        stddev = np.std(projections - means[ancestors])
        splits[level] = means + stddev * rng.uniform(-_JITTER, _JITTER, width)
        margins[level] = spill * stddev + np.finfo(float).tiny
        nodes = 2 * nodes + (projections > splits[level, ancestors])
    return Tree(directions, splits, margins)
