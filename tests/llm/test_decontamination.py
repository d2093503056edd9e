import random

import pytest

from tablewright.llm import queries_sql
from tablewright.llm.decontamination import (
    ContaminationConfig,
    compute_benchmark_overlap,
    drop_contaminated,
)
from tablewright.llm.queries import benchmark_contamination
from tests.helpers import to_multiset
from tests.llm.helpers import assert_matches_corpus_sql, prose, tokenize_words

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows, items, window_size=13):
    windows = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window_size, 0) + bool(words)):
            windows.setdefault(tuple(words[start : start + window_size]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, windows)):
            for start in range(len(words) - length + 1):
                if item_ids := windows.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("size", ["small", "as_if_large"])
def test_edge_cases_match_brute_force(documents, frame, request, size):
    if size != "small":
        request.getfixturevalue(size)
    items = [
        (1, prose("q", 20)),
        (10, prose("q", 13, 7)),
        (2, "Short, ÉTÉ!"),
        (2, "Short, ÉTÉ!"),
        (3, "lone"),
    ]
    items += [(4, None), (5, "..."), (None, "has no id"), (6, "la " * 14)]
    texts = [
        None,
        "",
        "lone",
        "short été",
        "SHORT-ÉTÉ",
        "it has no id",
        "la " * 12,
        "la " * 40,
        prose("Q", 20),
    ]
    texts += [
        prose("q", 12) + " x " + prose("q", 8, 12),
        prose("w", 30_000) + " " + prose("q", 13, 3),
    ]
    texts += [
        prose("q", 13) + " " + prose("w", padding_words) for padding_words in (247, 248)
    ]
    rows = [*enumerate(texts), (2, "lone"), (2, "other"), (None, "lone wolf")]
    assert to_multiset(
        compute_benchmark_overlap(documents(*rows), frame(ITEM_SCHEMA, *items))
    ) == to_multiset(list(brute_force_contamination(rows, items)))


@pytest.mark.parametrize("shingle_words", [1, 3, 9])
def test_small_vocabulary_texts_match_brute_force(documents, frame, shingle_words):
    rng = random.Random(shingle_words)
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(4, 9)))) for n in range(12)]
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 60)))) for n in range(60)]
    config = ContaminationConfig(window_words=6, shingle_words=shingle_words)
    assert to_multiset(
        compute_benchmark_overlap(documents(*rows), frame(ITEM_SCHEMA, *items), config)
    ) == to_multiset(list(brute_force_contamination(rows, items, 6)))


def test_drops_only_contaminated_rows(documents, frame):
    clean_rows = [(1, "clean"), (None, None), (2, "twice"), (2, "twice")]
    docs = documents(*clean_rows, (1, "the test question"), (None, "a test question"))
    assert to_multiset(
        drop_contaminated(docs, frame(ITEM_SCHEMA, (1, "test question")))
    ) == to_multiset(documents(*clean_rows))


def test_empty_tables(documents, frame):
    assert to_multiset(
        compute_benchmark_overlap(documents((1, "a b")), frame(ITEM_SCHEMA))
    ) == to_multiset([(1, 2, 0, [], False)])
    assert (
        compute_benchmark_overlap(documents(), frame(ITEM_SCHEMA, (1, "a"))).count()
        == 0
    )


def test_sample_data_matches_sql(spark, sample_dir):
    result_df = benchmark_contamination(spark, sample_dir("0.001"))
    assert result_df.filter("contaminated").count() > 0
    assert_matches_corpus_sql(
        result_df, sample_dir("0.001"), queries_sql.BENCHMARK_CONTAMINATION
    )
