"""Test that operators for large, skewed data match naive implementations and balance rows across partitions."""

import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tablewright.operators import serial, skew
from tablewright.operators.graph import connected_components, resolve_chains
from tablewright.operators.running import (
    PrecedingSum,
    NearestNonNull,
    with_running_measures,
)
from tablewright.operators.serial import assign_serial, assign_serial_by_group
from tablewright.operators.skew import Lookup, find_hot_keys, lookup_join, repeat_rows
from tablewright.plans.report import rental_detail
from tests.helpers import to_multiset, get_physical_plan, write_tables


@pytest.fixture
def largest_share(configure):
    """Disable AQE and auto-broadcast, and return a function computing the largest partition's fraction of rows."""
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_max_partition_fraction(df):
        sizes = Counter(
            df.withColumn("partition", spark_partition_id())
            .toArrow()["partition"]
            .to_pylist()
        )
        return max(sizes.values()) / sizes.total()

    return get_max_partition_fraction


def test_hot_keys_are_detected_by_sampling(spark):
    df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -7, id) AS a", "IF(id % 3 = 0, NULL, string(id)) AS b", "id"
    )
    assert find_hot_keys(df, "a", "b", "id") == {"a": [-7], "b": [None], "id": []}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, frame, as_if_large, how):
    fact_df = spark.range(0, 90, 1, 5).selectExpr(
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN id END AS k", "id"
    )
    lookup_df = frame("k bigint, v string", (1, "a"), (1, "b"), (6, "c"), (None, "d"))
    assert to_multiset(
        lookup_join(fact_df, Lookup(lookup_df, "k", how))
    ) == to_multiset(fact_df.join(lookup_df, "k", how))


@pytest.mark.parametrize("key", ["1L", "bigint(NULL)"])
def test_join_distributes_duplicate_rows_across_partitions(spark, largest_share, key):
    duplicates_df = spark.range(0, 200_000, 1, 64).selectExpr(f"{key} AS id")
    assert (
        largest_share(
            lookup_join(
                duplicates_df,
                Lookup(spark.range(9).groupBy("id").count(), "id", "left"),
            )
        )
        < 0.3
    )


def test_report_view_salts_hot_director_key(spark, as_if_large, tmp_path):
    movie_ids = range(1, 7)
    data_dir = write_tables(
        tmp_path,
        movie=[
            (movie_id, f"Part {movie_id}", None, None, None, None)
            for movie_id in movie_ids
        ],
        genre=[(1, "Drama")],
        director=[(77, "Unknown"), (78, "Ana")],
        movie_genre=[(movie_id, 1) for movie_id in movie_ids],
        movie_director=[(6, 78), *((movie_id, 77) for movie_id in movie_ids)],
        rental_customer=[(1, "Bo", None, None, None, None)],
        movie_rental=[
            (movie_id, 1, movie_id, None, None, None, None) for movie_id in movie_ids
        ],
    )
    report_df = rental_detail(spark, data_dir).select(
        "title", "director_name", "genre_name"
    )
    expected = [
        (f"Part {movie_id}", "Ana, Unknown" if movie_id == 6 else "Unknown", "Drama")
        for movie_id in movie_ids
    ]
    assert to_multiset(report_df) == to_multiset(expected)
    assert re.search(r"director_id#\d+L = 77", get_physical_plan(report_df))
    assert re.search(
        r"hashpartitioning\(director_id#\d+L, salt#", get_physical_plan(report_df)
    )


def test_repeat_rows_distributes_copies_across_partitions(
    frame, monkeypatch, largest_share
):
    monkeypatch.setattr(skew, "COPIES_PER_TASK", 10)
    repeated_df = repeat_rows(
        frame("v string, n bigint", (None, 995), ("a", 1), ("b", 0), ("c", -1)),
        "n",
        "copy",
    )
    assert to_multiset(repeated_df) == to_multiset(
        [("a", 0), *((None, i) for i in range(995))]
    )
    assert largest_share(repeated_df) < 0.3


@pytest.mark.parametrize("partitions", [1, 7])
def test_serial_ids_do_not_depend_on_partitioning(frame, configure, partitions):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [None, *sorted(f"{prefix}{n}" for prefix in "aB😀～" for n in range(60))]
    shuffled_df = frame(
        "name string", *((name,) for name in Random(1).sample(names, len(names)))
    ).repartition(partitions)
    assert dict(assign_serial(shuffled_df, "id", ["name"], 2**40).collect()) == {
        n: 2**40 + i for i, n in enumerate(names)
    }


@pytest.mark.parametrize("max_runs", [3, 1000])
def test_serial_ids_by_group_are_consecutive_and_in_group_order(
    spark, monkeypatch, max_runs
):
    monkeypatch.setattr(serial, "MAX_RUNS", max_runs)
    df = spark.range(0, 200, 1, 6).selectExpr("int(id * 7 % 5) AS g")
    numbered_rows = sorted(
        assign_serial_by_group(df, "id", "g", 10).select("id", "g").collect()
    )
    assert numbered_rows == [(10 + i, i // 40) for i in range(200)]


@pytest.mark.parametrize("hot", [[], [0, 99]])
def test_running_measures_match_with_and_without_hot_keys(frame, hot):
    rng = Random(2)
    sort_keys = sorted(
        {rng.choice([-(2**62), 0, 2**62]) + rng.randrange(10**6) for _ in range(300)}
    )
    rows = [
        (rng.choice([0, 0, 1, 2]), sort_key, rng.choice([None] * 6 + [1, 5]))
        for sort_key in sort_keys
    ]
    expected = []
    for key, sort_key, value in rows:
        preceding = [v for k, o, v in rows if k == key and o < sort_key and v]
        following = [v for k, o, v in rows if k == key and o > sort_key and v]
        prev_value = preceding[-1] if preceding else None
        next_value = following[0] if following else None
        expected.append((key, sort_key, value, prev_value, next_value, sum(preceding)))
    value_col = col("v")
    measures = {
        "before": NearestNonNull(value_col),
        "after": NearestNonNull(value_col, later=True),
        "total": PrecedingSum(value_col),
    }
    assert to_multiset(
        with_running_measures(
            frame("k int, o bigint, v int", *rows), "k", "o", hot, **measures
        )
    ) == to_multiset(expected)


def test_hot_key_window_is_distributed_across_partitions(spark, largest_share):
    df = spark.range(20_000).selectExpr("1 AS k", "id")
    assert (
        largest_share(
            with_running_measures(df, "k", "id", [1], before=NearestNonNull(col("id")))
        )
        < 0.3
    )


def test_chains_resolve_to_terminal_nodes(frame):
    edges = [*pairwise(range(70)), (100, 60), (101, 100), (200, 201)]
    expected = [
        *((node, 69, 69 - node) for node in range(69)),
        (100, 69, 10),
        (101, 69, 11),
        (200, 201, 1),
    ]
    assert to_multiset(
        resolve_chains(frame("a bigint, b bigint", *edges))
    ) == to_multiset(expected)


@pytest.mark.parametrize("in_one_task", [True, False])
def test_connected_components_match_naive_implementation(
    frame, as_if_large, configure, in_one_task
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", in_one_task)
    rng = Random(3)
    chain = pairwise(rng.sample(range(100), 100))
    star = [(500, leaf) for leaf in range(200, 240)]
    edges = [*chain, *star, (7, 7), (900, 900)]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    components = []
    for edge in map(set, edges):
        components = [component for component in components if not component & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(frame("a bigint, b bigint", *edges))
    ) == to_multiset(expected)
