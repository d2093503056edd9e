import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import hyperminhash, queries_sql, text_dedup
from tablewright.llm.queries import near_duplicate_documents
from tablewright.llm.text_comparison import SimilarityConfig
from tablewright.llm.text_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import to_multiset
from tests.llm.helpers import (
    ascii_lower,
    assert_matches_corpus_sql,
    get_component_min_ids,
    prose,
)


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + bool(words))
    }


def brute_force_dedup(texts):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    min_ids = get_component_min_ids(
        range(len(shingle_sets)),
        [(i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)],
    )
    return [
        (n, len(shingle_sets[n]), min_ids[n], min_ids[n] == n)
        for n in range(len(shingle_sets))
    ]


def sketches(texts):
    sketch_array = hyperminhash.sketch(pa.array(texts), 1)
    return sketch_array.field("registers"), sketch_array.field("n_shingles").to_numpy()


@settings(max_examples=200)
@given(st.lists(st.text("aAbÉé \t\x0b\x1c\x85\xa0\x00"), min_size=1), st.integers(1, 5))
def test_sketches_and_shingle_sets_match_reference_shingling(texts, width):
    sketch_rows = hyperminhash.sketch(pa.array(texts), width).to_pylist()
    shingle_sets = [frozenset(shingles(text, width)) for text in texts]
    assert [row["n_shingles"] for row in sketch_rows] == list(map(len, shingle_sets))
    assert [
        len(hyperminhash.build_shingle_set(text.encode(), width)) for text in texts
    ] == list(map(len, shingle_sets))
    assert len({row["fingerprint"] for row in sketch_rows}) == len(set(shingle_sets))


@pytest.mark.parametrize(("size", "shared"), [(20, 10), (900, 800), (3_000, 0)])
def test_corrected_jaccard_estimate_is_unbiased_with_small_registers(
    monkeypatch, size, shared
):
    monkeypatch.setattr(hyperminhash, "MANTISSA_BITS", 2)
    left, left_sizes = sketches([prose(f"t{n}w", size) for n in range(100)])
    right, right_sizes = sketches(
        [prose(f"t{n}w", size, size - shared) for n in range(100)]
    )
    estimates, _ = hyperminhash.estimate_jaccard(
        *map(hyperminhash.unpacked, (left, right)), left_sizes, right_sizes
    )
    assert estimates.mean() == pytest.approx(shared / (2 * size - shared), abs=0.01)


@pytest.mark.parametrize("size", [5, 50, 1_000])
def test_sets_at_threshold_share_band_key_and_disjoint_sets_do_not(size):
    width = hyperminhash.choose_band_width(0.8, 1e-5)
    full_keys, subset_keys = (
        hyperminhash.band_keys(
            sketches([prose(f"t{n}w", count) for n in range(300)])[0], width
        ).to_pylist()
        for count in (size, size * 4 // 5)
    )
    assert all(set(a) & set(b) for a, b in zip(full_keys, subset_keys, strict=True))
    assert len({key for keys in full_keys for key in keys}) == sum(map(len, full_keys))


@pytest.mark.parametrize("size", ["small", "as_if_large"])
def test_transitive_chains_dense_clusters_and_borderline_pairs_match_brute_force(
    documents, request, monkeypatch, configure, size
):
    if size != "small":
        request.getfixturevalue(size)
        monkeypatch.setattr(text_dedup, "CHUNK_ROWS", 16)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    texts = [prose("chain", 100, 6 * step) for step in range(30)]
    texts += [f"{prose('crowd', 60)} extra{n}" for n in range(80)]
    texts += [
        f"{prose('crowd', 60)} {prose(f'own{n // 2}x', 14 + n % 3)}" for n in range(60)
    ]
    texts += [prose("edge", count) for count in (83, 84, 104)] + [
        prose("tie", 8),
        prose("tie", 9),
        prose("tie", 7),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "É",
        "é",
        "a " * 50,
        "a " * 5,
        prose("long", 50_000),
        prose("long", 45_000),
    ]
    random.Random(0).shuffle(texts)
    assert to_multiset(
        find_near_duplicate_groups(documents(*enumerate(texts)))
    ) == to_multiset(brute_force_dedup(texts))


@pytest.mark.parametrize("size", [5, 20, 250, 1_000])
def test_sets_at_threshold_share_minimum_number_of_narrow_bands(size):
    full_keys, subset_keys = (
        hyperminhash.band_keys(
            sketches([prose(f"t{n}w", count) for n in range(1_000)])[0], 3
        ).to_pylist()
        for count in (size, size * 4 // 5)
    )
    assert min(
        len(set(a) & set(b)) for a, b in zip(full_keys, subset_keys, strict=True)
    ) >= SimilarityConfig().fewest_equal_bands(3)


def test_documents_sharing_only_boilerplate_are_not_compared(documents, monkeypatch):
    original_tile_fn = text_dedup.deal_into_tiles
    candidate_counts = []
    monkeypatch.setattr(
        text_dedup,
        "deal_into_tiles",
        lambda df, *args: candidate_counts.append(df.count())
        or original_tile_fn(df, *args),
    )
    docs_df = documents(
        *((n, f"{prose('licence', 60)} {prose(f'own{n}x', 90)}") for n in range(2_000))
    )
    assert find_near_duplicate_groups(docs_df).filter("not kept").isEmpty()
    assert sum(candidate_counts) < 20


def test_drop_near_duplicates_keeps_one_row_per_group(documents):
    expected_rows = [
        (1, prose("w", 50)),
        (3, None),
        (4, None),
        (None, prose("w", 50)),
        (5, "one"),
        (5, "another"),
    ]
    docs_df = documents(
        *expected_rows, expected_rows[0], (2, prose("w", 49)), (6, "ONE")
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        documents(*expected_rows)
    )


def test_near_duplicates_match_sql_on_sample_data(spark, sample_dir):
    result_df = near_duplicate_documents(spark, sample_dir("0.01"))
    assert_matches_corpus_sql(
        result_df, sample_dir("0.01"), queries_sql.NEAR_DUPLICATE_DOCUMENTS
    )
