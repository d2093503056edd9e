import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tablewright.llm.flow import Arc, min_cost_flow
from tablewright.llm.queries import equal_shards
from tablewright.llm.sharding import (
    plan_transfers,
    read_shards,
    reshard,
    row_size,
    write_shards,
)
from tests.helpers import to_multiset


def get_shard_sizes(shards):
    return dict(shards.groupBy("shard").agg(F.sum(row_size("text"))).collect())


def assert_slots_are_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_brute_force_assignment(seed):
    rng = random.Random(seed)
    costs = [[rng.randrange(9) for _ in range(5)] for _ in range(5)]
    arcs = [
        Arc(("from", i), ("to", j), 3, costs[i][j]) for i in range(5) for j in range(5)
    ]
    arcs += [
        arc
        for i in range(5)
        for arc in (Arc("source", ("from", i), 3), Arc(("to", i), "sink", 3))
    ]
    flows = min_cost_flow(arcs, "source", "sink")
    min_cost = min(
        sum(costs[i][j] for i, j in enumerate(assignment))
        for assignment in permutations(range(5))
    )
    assert flows[25:] == [3] * 10
    assert (
        sum(flow * arc.cost for flow, arc in zip(flows, arcs, strict=True))
        == 3 * min_cost
    )


@settings(max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(1, 10**12))),
    st.lists(st.integers(0, 5), min_size=1).filter(any),
)
def test_transfer_plan_meets_target_sizes_and_moves_only_surplus(
    existing_files, capacities
):
    files = {f"file{n}": file for n, file in enumerate(existing_files)}
    plan = plan_transfers(files, capacities)
    sizes_before = Counter()
    sizes_after = Counter()
    for name, (shard, size) in files.items():
        assert sum(plan.pieces[name].values()) == size
        sizes_before[shard] += size
        sizes_after.update(plan.pieces[name])
    assert all(
        abs(sizes_after[n] * sum(capacities) - sizes_before.total() * c)
        <= sum(capacities)
        for n, c in enumerate(capacities)
    )
    moved_bytes = sum(
        size
        for name, pieces in plan.pieces.items()
        for shard, size in pieces.items()
        if shard != files[name][0]
    )
    assert plan.moved_bytes == moved_bytes == (sizes_before - sizes_after).total()


def test_adding_shard_rewrites_only_split_files(spark, documents, tmp_path):
    docs = documents(*((n, f"text {n % 1_500} " * 5) for n in range(2_000)))
    old_path = str(tmp_path / "old [1]")
    new_path = str(tmp_path / "new%20")
    write_shards(docs, old_path, 4, files_per_shard=6)
    plan = reshard(spark, old_path, new_path, [1, 1, 1, 1, 1])
    before_df = read_shards(spark, old_path)
    after_df = read_shards(spark, new_path)

    assert (
        to_multiset(after_df.drop("shard", "slot"))
        == to_multiset(docs)
        == to_multiset(before_df.drop("shard", "slot"))
    )
    assert_slots_are_contiguous(after_df.collect())
    sizes = get_shard_sizes(after_df).values()
    assert len(sizes) == 5 and max(sizes) - min(sizes) < 0.02 * max(sizes)
    moved_df = after_df.join(before_df, ["doc_id", "shard"], "left_anti")
    assert sum(get_shard_sizes(moved_df).values()) == pytest.approx(
        plan.moved_bytes, rel=0.02
    )
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 20
    assert after_df.select("text", "shard").distinct().count() == 1_500
    with pytest.raises(FileExistsError):
        reshard(spark, old_path, new_path, [1])


def test_shrinking_to_weighted_shards_handles_hot_key_and_edge_cases(
    spark, documents, tmp_path, as_if_large
):
    rows = [
        *((n, "hot " * 10) for n in range(900)),
        *((n, f"é{n}") for n in range(900)),
        (None, None),
        (None, None),
        (1, ""),
    ]
    docs = documents(*rows)
    conflicting_df = docs.withColumns({"shard": lit("old"), "slot": lit("old")})
    conflicting_df.repartition(5).write.parquet(str(tmp_path / "plain"))
    reshard(spark, str(tmp_path / "plain"), str(tmp_path / "new"), [1, 0, 3])
    after_df = read_shards(spark, str(tmp_path / "new"))
    assert to_multiset(after_df.drop("shard", "slot")) == to_multiset(docs)
    sizes = get_shard_sizes(after_df)
    assert sizes.keys() == {0, 2} and sizes[2] == pytest.approx(3 * sizes[0], rel=0.05)


def test_initial_write_distributes_hot_key_across_shards(
    spark, documents, tmp_path, as_if_large
):
    write_shards(documents(*((n, "hot") for n in range(100))), str(tmp_path), 3)
    assert len(get_shard_sizes(read_shards(spark, str(tmp_path)))) == 3


def test_resharding_empty_table_returns_no_rows(spark, documents, tmp_path):
    write_shards(documents(), str(tmp_path / "old"), 2)
    assert (
        reshard(
            spark, str(tmp_path / "old"), str(tmp_path / "new"), [1, 1, 1]
        ).moved_bytes
        == 0
    )
    assert read_shards(spark, str(tmp_path / "new")).count() == 0


def test_sample_file_splits_into_forty_balanced_shards(spark, sample_dir, sample_rows):
    rows = equal_shards(spark, f"{sample_dir('0.1')}/documents.parquet").collect()
    texts = [
        (doc["doc_id"], doc["text"].encode()) for doc in sample_rows("documents", "0.1")
    ]
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    )
    assert_slots_are_contiguous(rows)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(40)]
    assert max(sizes) - min(sizes) <= 2 * max(row.size for row in rows)
