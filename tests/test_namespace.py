from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tablewright.errors import ConcurrentCommit
from tablewright.operators.versioned import VersionedTable
from tablewright.sources.namespace import Namespace, StoredTable, CommitSpec
from tablewright.sources.scratch import new_scratch_path
from tests.helpers import to_multiset


def test_multi_table_commit_is_atomic(spark, namespace):
    namespace.commit(CommitSpec(replace={"a": spark.range(1), "b": spark.range(1)}))
    failing_df = spark.range(1).selectExpr("bigint(raise_error('no space left')) AS id")
    with pytest.raises(SparkRuntimeException):
        namespace.commit(
            CommitSpec(
                replace={"a": spark.range(5)},
                append={"b": failing_df},
                marks={"done": True},
            )
        )
    reopened = Namespace(spark, namespace.root)
    assert (reopened["a"].count(), reopened["b"].count(), reopened.marks) == (1, 1, {})


def test_replacing_table_from_itself_preserves_open_snapshot(spark, namespace):
    namespace.commit(CommitSpec(replace={"a": spark.range(3)}))
    snapshot_df = namespace["a"]
    namespace.commit(CommitSpec(replace={"a": snapshot_df.filter("id > 0")}))
    assert (snapshot_df.count(), namespace["a"].count()) == (3, 2)


def test_concurrent_commit_is_rejected(spark, namespace):
    stale_writer = Namespace(spark, namespace.root)
    namespace.commit(CommitSpec(replace={"a": spark.range(1)}))
    with pytest.raises(ConcurrentCommit):
        stale_writer.commit(CommitSpec(replace={"a": spark.range(2)}))
    assert Namespace(spark, namespace.root)["a"].count() == 1


def test_append_does_not_modify_source_files(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/source")
    source_files = sorted((tmp_path / "source").iterdir())
    namespace = Namespace(
        spark,
        f"{tmp_path}/t [1]",
        {"a": StoredTable("`id` bigint", [f"{tmp_path}/source"])},
    )
    namespace.commit(CommitSpec(append={"a": spark.range(2, 3)}))
    assert to_multiset(Namespace(spark, namespace.root)["a"]) == to_multiset(
        [(0,), (1,), (2,)]
    )
    assert sorted((tmp_path / "source").iterdir()) == source_files


def test_schema_mismatch_and_conflicting_updates_are_rejected(spark, namespace):
    namespace.commit(CommitSpec(replace={"a": spark.range(1)}))
    with pytest.raises(ValueError, match="cannot append"):
        namespace.commit(CommitSpec(append={"a": spark.range(1).toDF("other")}))
    with pytest.raises(ValueError, match="twice"):
        CommitSpec.combining(
            [
                CommitSpec(replace={"a": spark.range(1)}),
                CommitSpec(append={"a": spark.range(1)}),
            ]
        )


def test_versions_resolve_consistently_across_compaction(namespace, frame):
    table = VersionedTable("t", "id", ("version",), compact_every=2)
    steps = [
        (
            [(1, "a", 5, False), (2, None, 5, True), (None, "n", 1, False)],
            [(1, "a"), (None, "n")],
        ),
        (
            [(1, "old", 4, False), (None, "n", 1, False)],
            [(1, "a"), (None, "n"), (None, "n")],
        ),
        (
            [(1, "b", 6, False), (None, None, 2, True)],
            [(1, "b"), (None, "n"), (None, "n")],
        ),
        ([(2, "late", 4, False)], [(1, "b"), (None, "n"), (None, "n")]),
    ]
    for versions, expected in steps:
        namespace.commit(
            table.merge(
                namespace,
                frame("id int, v string, version int, is_deleted boolean", *versions),
            )
        )
        assert to_multiset(table.current(namespace).drop("version")) == to_multiset(
            expected
        )
        assert len(namespace.stored("t").paths) <= 2


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "any")
