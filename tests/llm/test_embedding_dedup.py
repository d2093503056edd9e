import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm.embedding_dedup import (
    SimilaritySearchConfig,
    find_near_duplicate_vectors,
)
from tablewright.llm.projection_forest import build_forest, l2_normalize
from tablewright.llm.queries import near_duplicate_embeddings
from tablewright.llm.tiles import TILE_COLUMNS, deal_into_tiles
from tests.helpers import to_multiset
from tests.llm.helpers import get_component_min_ids

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_neighbours(unit_vectors, cosine, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - np.sum(noise * unit_vectors, axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = get_component_min_ids(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_finds_pairs_just_above_threshold_and_none_below(frame):
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalize(rng.standard_normal((1_500, 32)) + 0.5)
    vectors = np.concatenate(
        [
            unit_vectors,
            make_neighbours(unit_vectors[:1_000], 0.901, rng),
            make_neighbours(unit_vectors[1_000:], 0.899, rng),
        ]
    )
    actual = sorted(
        find_near_duplicate_vectors(
            frame(VECTOR_SCHEMA, *enumerate(vectors.tolist())),
            SimilaritySearchConfig(leaf_rows=64),
        ).collect()
    )
    expected = brute_force_dedup(vectors)
    assert all(
        row.n_links <= expected_row[1] and row.component_id >= expected_row[2]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row.n_links for row in actual) >= 0.98 * sum(
        expected_row[1] for expected_row in expected
    )


def test_dense_cluster_with_duplicates_and_border_points_matches_brute_force(
    frame, as_if_large
):
    rng = np.random.default_rng(2)
    centre = l2_normalize(np.ones((400, 16)))
    cluster = make_neighbours(
        centre,
        np.concatenate([np.full(300, 0.995), rng.uniform(0.85, 0.98, 100)])[:, None],
        rng,
    )
    vectors = np.concatenate(
        [
            rng.standard_normal((200, 16)),
            cluster,
            cluster[280:320],
            cluster[280:320],
            3 * cluster[-5:],
        ]
    )
    config = SimilaritySearchConfig(leaf_rows=32, min_trees=16)
    result_df = find_near_duplicate_vectors(
        frame(VECTOR_SCHEMA, *enumerate(vectors.tolist())), config
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(vectors))


def test_deeper_forests_use_more_trees_to_maintain_recall():
    sample = l2_normalize(np.random.default_rng(3).standard_normal((4_000, 64)))
    shallow, deep = (
        build_forest(sample, depth, 0.1, 0.9, 0.99, 1) for depth in (4, 20)
    )
    assert len(shallow.trees) < len(deep.trees) < 40 and deep.recall >= 0.99


def test_edge_case_vectors(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(30, [3.0, 1.0, 0.0]), (31, [3.0, 0.0, 1.0]), (40, [5.0]), (40, [5.0])]
    expected = [(n, 0, n, True) for n in range(12)] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]
    expected += [
        (None, 0, None, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
        (40, 1, 40, True),
        (40, 1, 40, True),
    ]
    embeddings = frame(
        f"{VECTOR_SCHEMA}, node int, vector int", *((*row, 1, 2) for row in rows)
    )
    assert to_multiset(find_near_duplicate_vectors(embeddings)) == to_multiset(expected)
    assert find_near_duplicate_vectors(frame(VECTOR_SCHEMA)).count() == 0


def test_sample_data_matches_brute_force(spark, sample_dir, sample_rows):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(sample_rows("embeddings"), key=lambda row: row["vec_id"])
        ]
    )
    assert to_multiset(
        near_duplicate_embeddings(spark, sample_dir("0.01"))
    ) == to_multiset(brute_force_dedup(vectors))


@pytest.mark.parametrize(
    "families",
    [[None] * 30, [1] * 40 + [2] * 25 + [3, 3, None, None], [1] * 30 + [2] * 30],
)
def test_cross_family_pairs_occur_in_exactly_one_bounded_tile(frame, families):
    members = frame(
        "bucket long, node long, family long",
        *((7, *member) for member in enumerate(families)),
    )
    tiles = {}
    for row in deal_into_tiles(members, 8).collect():
        tiles.setdefault(tuple(row[column] for column in TILE_COLUMNS), []).append(row)
    pair_counts = Counter(
        frozenset([a.node, b.node])
        for (_, low, high), rows in tiles.items()
        for a, b in combinations(rows, 2)
        if low == high or a.chunk != b.chunk
    )
    for (a, family_a), (b, family_b) in combinations(enumerate(families), 2):
        assert pair_counts[frozenset([a, b])] == (
            family_a != family_b or family_a in (None, 3)
        )
    assert max(map(len, tiles.values())) <= 32
