"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments of tokenized lines.

A segmentation of a line labels a set of non-overlapping candidates and leaves all other tokens *outside*. Its score
is the sum of the feature weights of the labelled segments, plus a transition weight for each pair of adjacent labelled
segments. Features are segment-level, so boundaries and labels are predicted jointly.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from tablewright.llm import arrays

NO_LABEL = -1

_ERROR_TOLERANCE = 1e-4


class Segments(NamedTuple):
    """Parallel arrays of each candidate's line index, half-open token range and feature hashes."""

    line: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Segments:
        return Segments(*(column[selection] for column in self))

    @staticmethod
    def joined(batches: list[Segments]) -> Segments:
        return Segments(*map(np.concatenate, zip(*batches, strict=True)))


@dataclass(frozen=True)
class SemiCrf:
    """A trained semi-Markov CRF.

    ``weights`` has one column per label and one row per known feature, plus a final row of zeros for unknown features.
    """

    known_features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, segments: Segments) -> np.ndarray:
        return _compute_scores(self.weights, _rows(self.known_features, segments))

    def viable(self, segments: Segments) -> Segments:
        """Prune candidates that cannot improve a segmentation, even with the best transition weight on both sides."""
        return segments.take(
            self.scores(segments).max(axis=1) + 2 * max(self.transitions.max(), 0) > 0
        )

    def decode(self, segments: Segments) -> list[tuple[int, int]]:
        """Return the (candidate index, label) pairs of each line's highest-scoring segmentation."""
        scores = self.scores(segments)
        order = np.lexsort((segments.end, segments.start, segments.line))
        bounds = [*arrays.find_run_starts(segments.line[order]), len(order)]
        return [
            pair
            for lo, hi in pairwise(bounds)
            for pair in self._viterbi(segments, scores, order[lo:hi].tolist())
        ]

    def _viterbi(
        self, segments: Segments, scores: np.ndarray, candidates: list[int]
    ) -> list[tuple[int, int]]:
        candidates_by_start = defaultdict(list)
        paths_by_end = defaultdict(dict)
        for candidate in candidates:
            candidates_by_start[segments.start[candidate]].append(candidate)
        # A path is a score and a linked list of backpointers. ``paths_by_end`` holds the best path for each end
        # position and label of the last segment; ``outside_path`` is the best path whose last token is outside.
        outside_path = (0.0, None)
        for position in sorted({*candidates_by_start, *segments.end[candidates]}):
            adjacent_paths = paths_by_end[position].items()
            for candidate in candidates_by_start[position]:
                paths = paths_by_end[segments.end[candidate]]
                for label, score in enumerate(scores[candidate].tolist()):
                    options = [
                        (total + self.transitions[prev_label, label], backpointer)
                        for prev_label, (total, backpointer) in adjacent_paths
                    ]
                    total, backpointer = max(
                        [outside_path, *options], key=lambda path: path[0]
                    )
                    if label not in paths or total + score > paths[label][0]:
                        paths[label] = (total + score, (candidate, label, backpointer))
            outside_path = max(
                [outside_path, *paths_by_end.pop(position).values()],
                key=lambda path: path[0],
            )
        decoded, backpointer = [], outside_path[1]
        while backpointer:
            candidate, label, backpointer = backpointer
            decoded.append((candidate, label))
        return decoded[::-1]


def train_semi_crf(
    segments: Segments,
    labels: np.ndarray,
    num_labels: int,
    epochs: int = 4,
    lines_per_batch: int = 64,
    learning_rate: float = 0.3,
) -> SemiCrf:
    """Maximise the conditional likelihood of the candidates' ``labels``, mostly ``NO_LABEL``, with AdaGrad."""
    order = np.argsort(segments.line, kind="stable")
    segments = segments.take(order)
    labels = labels[order]
    counts = pd.Series(segments.features.ravel()).value_counts()
    known_features = pd.Index(
        np.union1d(counts.index[counts >= 5], segments.features[labels != NO_LABEL])
    )
    feature_ids = _rows(known_features, segments)
    targets = (labels[:, None] == np.arange(num_labels)).astype(float)
    batch_bounds = list(
        pairwise(
            [*arrays.find_run_starts(segments.line // lines_per_batch), len(labels)]
        )
    )

    weights, weight_grad_sq = np.zeros(
        (2, len(known_features) + 1, num_labels), np.float32
    )
    transitions, transition_grad_sq = np.zeros((2, num_labels, num_labels))
    for batch_slice in (slice(*bounds) for bounds in batch_bounds * epochs):
        batch = segments.take(batch_slice)
        marginals, expected_transitions = compute_marginals(
            batch, _compute_scores(weights, feature_ids[batch_slice]), transitions
        )
        errors = targets[batch_slice] - marginals
        has_error = np.abs(errors).max(axis=1) > _ERROR_TOLERANCE
        active_ids, inverse = np.unique(
            feature_ids[batch_slice][has_error].ravel(), return_inverse=True
        )
        gradient = np.column_stack(
            [
                np.bincount(inverse, np.repeat(column, feature_ids.shape[1]))
                for column in errors[has_error].T
            ]
        )
        weight_grad_sq[active_ids] += gradient**2
        weights[active_ids] += (
            learning_rate * gradient / np.sqrt(weight_grad_sq[active_ids] + 0.01)
        )
        weights[-1] = 0
        gradient = (
            _count_transitions(batch, labels[batch_slice], num_labels)
            - expected_transitions
        )
        transition_grad_sq += gradient**2
        transitions += learning_rate * gradient / np.sqrt(transition_grad_sq + 0.01)
    return SemiCrf(known_features, weights, transitions)


def compute_marginals(
    segments: Segments, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each candidate's label probabilities and the expected transition counts using forward-backward."""
    line = np.unique(segments.line, return_inverse=True)[1]
    length = segments.end.max()
    # State 0 is the outside state; transitions into and out of it have zero weight.
    state_transitions = np.pad(transitions, (1, 0))
    alpha, alpha_in = _forward_pass(
        line, segments.start, segments.end, length, scores, state_transitions
    )
    beta, beta_out = (
        sums[::-1]
        for sums in _forward_pass(
            line,
            length - segments.end,
            length - segments.start,
            length,
            scores,
            state_transitions.T,
        )
    )
    log_z = alpha_in[length, :, :1]
    marginals = np.exp(
        alpha_in[segments.start, line, 1:]
        + scores
        + beta_out[segments.end, line, 1:]
        - log_z[line]
    )
    expected_transitions = np.exp(
        (alpha - log_z)[:, :, 1:, None] + transitions + beta[:, :, None, 1:]
    ).sum(axis=(0, 1))
    return marginals, expected_transitions


def _forward_pass(
    line: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    length: int,
    scores: np.ndarray,
    state_transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-space forward scores ``alpha`` and ``alpha_in``, indexed by position, line and state.

    ``alpha`` sums over the paths that end in a state, and ``alpha_in`` over those that transition into it next.
    """
    alpha = np.full((length + 1, line.max() + 1, len(state_transitions)), -np.inf)
    alpha_in = np.zeros_like(alpha)
    for position in range(1, length + 1):
        idx = np.flatnonzero(end == position)
        alpha[position, :, 0] = alpha_in[position - 1, :, 0]
        np.logaddexp.at(
            alpha[position, :, 1:],
            line[idx],
            alpha_in[start[idx], line[idx], 1:] + scores[idx],
        )
        max_score = alpha[position].max(axis=1, keepdims=True)
        alpha_in[position] = max_score + np.log(
            np.exp(alpha[position] - max_score) @ np.exp(state_transitions)
        )
    return alpha, alpha_in


def _count_transitions(
    segments: Segments, labels: np.ndarray, num_labels: int
) -> np.ndarray:
    labelled = segments.take(labels != NO_LABEL)
    labels = labels[labels != NO_LABEL]
    prev_idx, next_idx = np.nonzero(
        (labelled.line[:, None] == labelled.line)
        & (labelled.end[:, None] == labelled.start)
    )
    counts = np.zeros((num_labels, num_labels))
    np.add.at(counts, (labels[prev_idx], labels[next_idx]), 1)
    return counts


def _rows(known_features: pd.Index, segments: Segments) -> np.ndarray:
    return (
        known_features.get_indexer(segments.features.ravel())
        .reshape(segments.features.shape)
        .astype(np.int32)
    )


def _compute_scores(weights: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
    return sum(weights.take(column, axis=0) for column in feature_ids.T)
