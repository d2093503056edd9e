"""Test that task count scales with row count while task size stays bounded. All test data is synthetic."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tablewright.operators import skew
from tablewright.operators.loading import filter_new_rows
from tablewright.plans import insights, rentals
from tablewright.plans.tables import MOVIE_RENTAL, open_output
from tablewright.sources.namespace import CommitSpec
from tablewright.streaming.rentals import stream_rental_validation
from tests.helpers import to_multiset, get_physical_plan, write_files, write_tables

ROWS_PER_TASK = 200
RENTALS = [
    (
        n,
        n % 1000,
        n % 500,
        date(2025, 1 + n // 1000, 1),
        date(2025, 6, 1),
        None,
        "late" if n % 4 else "lost",
    )
    for n in range(3000)
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write source tables in which 20% of the rentals reference a missing movie."""
    return write_tables(
        tmp_path_factory.mktemp("rentals"),
        movie_rental=RENTALS + RENTALS[:30],
        rental_customer=[
            (n, f"Customer {n}", None, None, None, None) for n in range(1000)
        ],
        movie=[(n, f"Part {n}", 2000, None, None, None) for n in range(400)],
        genre=[(1, "Drama")],
        movie_genre=[(n, 1) for n in range(400)],
    )


def fullest_task(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_max_rental_rows_per_file(output_dir) -> int:
    """Return the largest rental file's row count, a proxy for task size since each task writes its own files."""
    file_metadata = (
        pq.read_metadata(path) for path in Path(output_dir).rglob("part-*.parquet")
    )
    return max(
        metadata.num_rows
        for metadata in file_metadata
        if "rental_id" in metadata.schema.names
    )


def test_upserts_are_applied_and_counted_in_small_tasks(spark, data_dir, tmp_path):
    input_dir = write_files(tmp_path, {"rentals.csv": ",".join(MOVIE_RENTAL.columns)})
    out = str(tmp_path / "out")
    outcomes_df = rentals.write_under_rules(
        spark, data_dir, f"{input_dir}/rentals.csv", out
    ).filter("stage = 'upsert'")
    assert to_multiset(outcomes_df.select("outcome", "inserted")) == {
        ("applied", 1): 2400,
        ("foreign_key", 0): 600,
    }
    assert to_multiset(open_output(spark, out)["movie_rental"]) == to_multiset(
        [row for row in RENTALS if row[2] < 400]
    )
    assert get_max_rental_rows_per_file(out) < 2 * ROWS_PER_TASK
    assert fullest_task(outcomes_df.filter("outcome = 'applied'")) < 2 * ROWS_PER_TASK


def test_hot_key_is_partially_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    df = spark.range(0, 8000, 1, 8).selectExpr("IF(id % 8 = 0, id, NULL) AS k")
    aggregation_inputs = []

    def count_by_key(subset_df):
        aggregation_inputs.append(subset_df)
        return subset_df.groupBy("k").count()

    assert to_multiset(
        skew.aggregate_by_keys(df, ["k"], count_by_key, 8)
    ) == to_multiset([(None, 7000), *((n, 1) for n in range(0, 8000, 8))])
    assert max(map(fullest_task, aggregation_inputs)) <= 1000


def test_batch_load_is_validated_in_small_tasks(spark, data_dir, tmp_path):
    outcomes_df = rentals.load_customers_and_rentals(spark, data_dir, str(tmp_path))
    assert to_multiset(outcomes_df.select("outcome")) == {
        ("loaded",): 3400,
        ("unknown_movie",): 600,
    }
    assert get_max_rental_rows_per_file(tmp_path) < 2 * ROWS_PER_TASK


def test_large_micro_batch_is_validated_in_small_tasks(spark, data_dir, tmp_path):
    counts_df = stream_rental_validation(spark, data_dir, str(tmp_path))
    assert to_multiset(counts_df.select("outcome", "rentals")) == {
        ("loaded", 800): 3,
        ("unknown_movie", 200): 3,
    }
    assert get_max_rental_rows_per_file(tmp_path) < 2 * ROWS_PER_TASK


def test_small_retry_is_deduplicated_against_large_table_in_small_tasks(
    spark, namespace
):
    namespace.commit(CommitSpec(replace={"stored": spark.range(0, 6000, 2)}))
    new_df = filter_new_rows(namespace, ["stored"], spark.range(0, 6000, 31), "id")
    assert to_multiset(new_df) == to_multiset([(n,) for n in range(31, 6000, 62)])
    assert fullest_task(new_df) < new_df.count() / 4


def test_monthly_counts_repartition_rentals_into_small_tasks(spark, data_dir):
    counts_df = insights.monthly_rentals_by_genre(spark, data_dir)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((\w+)#.*, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(counts_df),
    )
    assert to_multiset(counts_df) == to_multiset(
        [(date(2025, month, 1), "Drama", 800, 600, 200, 800) for month in (1, 2, 3)]
    )
    assert [key for key, _ in shuffles] == [
        "month_start",
        "movie_id",
        "rental_id",
        "movie_id",
    ]
    assert all(
        int(num_partitions) * ROWS_PER_TASK >= len(RENTALS)
        for _, num_partitions in shuffles
    )
