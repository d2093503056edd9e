"""Test functional dependency discovery, schema proposals and estimates against brute-force results."""

from itertools import combinations
from random import Random

import pytest

from tablewright.operators import dependencies, profile, skew
from tablewright.operators.decompose import decompose, recompose, count_mismatched_rows
from tablewright.operators.dependencies import DependencySearch, check_split
from tablewright.operators.design import (
    Thresholds,
    _estimate_distinct_counts,
    propose_design,
)
from tablewright.plans import discovery
from tests.helpers import to_multiset, get_physical_plan, run_sql


def get_minimal_column_sets(column_sets):
    return sorted(
        list(columns)
        for columns in column_sets
        if not any(set(other) < set(columns) for other in column_sets)
    )


@pytest.mark.parametrize(
    ("row_count", "partitions"), [(0, 1), (1, 1), (9, 9), (25, 1), (25, 8)]
)
def test_search_finds_exactly_the_minimal_dependencies_and_keys(
    frame, row_count, partitions
):
    rng = Random(row_count)
    base_rows = [
        (rng.randrange(9), rng.choice([None, "", "x"]), rng.randrange(4))
        for _ in range(row_count)
    ]
    rows = [
        dict(zip("abcdef", (a, b, c, a // 3, None, (a + c) % 4), strict=True))
        for a, b, c in base_rows + base_rows[:3]
    ]
    subsets = [subset for size in range(7) for subset in combinations("abcdef", size)]

    def get_distinct_values(columns):
        return {tuple(row[column] for column in columns) for row in rows}

    def determines(determinant, dependents):
        return len(get_distinct_values(determinant)) == len(
            get_distinct_values([*determinant, *dependents])
        )

    df = frame(
        "a int, b string, c int, d int, e date, f int",
        *(tuple(row.values()) for row in rows),
    )
    search = DependencySearch(df.repartition(partitions))
    assert sorted(search.keys()) == get_minimal_column_sets(
        [subset for subset in subsets if subset and determines(subset, "abcdef")]
    )
    assert sorted(search.dependencies()) == sorted(
        (determinant, column)
        for column in "abcdef"
        for determinant in get_minimal_column_sets(
            [
                subset
                for subset in subsets
                if column not in subset and determines(subset, column)
            ]
        )
    )


def test_lossy_decomposition_is_counted_without_materializing_join(spark):
    df = spark.range(1_000_000).selectExpr(
        "string(NULL) AS shared", "id AS a", "-id AS b"
    )
    assert check_split(df, ["shared", "a"], ["shared", "b"]).collect() == [
        (10**6, 10**12, False)
    ]
    assert check_split(df, ["shared", "a", "b"], ["a"]).first().lossless


def test_proposed_design_decomposes_transitive_dependencies_losslessly(
    frame, namespace
):
    rng, rows = Random(4), []
    for row_id in range(300):
        town = rng.choice([None, *range(24)])
        region = None if town is None else town // 4
        tags = ", ".join(rng.sample(["red", "green", "blue", "grey"], rng.randrange(4)))
        rows.append(
            (
                row_id,
                town,
                region,
                region and region // 3,
                tags,
                f"note {row_id}, and so on {row_id}",
            )
        )
    source_df = frame(
        "id int, town int, region int, land int, tags string, note string", *rows
    )

    proposal = propose_design(source_df, "shop")
    tables_by_name = {table.table_name: table for table in proposal}
    assert {
        name: (table.role, table.columns, table.foreign_keys)
        for name, table in tables_by_name.items()
    } == {
        "shop": ("entity", ["id", "town", "note"], ["town -> shop_town"]),
        "shop_town": ("lookup", ["town", "region"], ["region -> shop_region"]),
        "shop_region": ("lookup", ["region", "land"], []),
        "tags": ("dimension", ["tags_id", "tags_name"], []),
        "shop_tags": ("bridge", ["id", "tags_id"], ["id -> shop", "tags_id -> tags"]),
    }
    assert tables_by_name["tags"].estimated_rows == 4
    assert_lossless_join(source_df, proposal)

    namespace.commit(decompose(namespace, source_df, proposal))
    expected = [
        (*row[:4], sorted(filter(None, row[4].split(", "))), row[5]) for row in rows
    ]
    assert to_multiset(
        recompose(namespace, proposal).select(*source_df.columns)
    ) == to_multiset(expected)
    assert count_mismatched_rows(source_df, namespace, proposal) == 0
    assert count_mismatched_rows(source_df.where("id > 2"), namespace, proposal) == 3


def assert_lossless_join(source_df, proposal):
    """Assert that joining the lookup tables to the entity table reproduces the source rows exactly."""
    source_pdf = source_df.toPandas()
    entity, *lookups = [
        table for table in proposal if table.role in ("entity", "lookup")
    ]
    joined_pdf = source_pdf[
        [column for column in entity.columns if column in source_pdf]
    ]
    for lookup in lookups:
        joined_pdf = joined_pdf.merge(
            source_pdf[lookup.columns].drop_duplicates(), "left", lookup.primary_key
        )
    multivalued_columns = {
        table.table_name for table in proposal if table.role == "dimension"
    }
    assert set(joined_pdf.columns) | multivalued_columns == set(source_pdf.columns)
    assert joined_pdf.equals(source_pdf[list(joined_pdf.columns)])


def test_proposes_expected_design_for_sample_tables(spark, sample_dir):
    proposal = discovery.propose_third_normal_form(spark, sample_dir("0.01")).collect()
    dimensions = [row.table_name for row in proposal if row.role == "dimension"]
    assert dimensions == ["genre", "director", "language", "country"]
    assert [row.columns for row in proposal if row.role == "lookup"] == [
        ["state", "country"]
    ]
    for name in ("staging_movie", "customers"):
        source_df = spark.read.parquet(f"{sample_dir('0.01')}/{name}.parquet")
        assert_lossless_join(
            source_df, [row for row in proposal if row.source_table == name]
        )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_dir, odd_dir):
    return sample_dir("0.1") if request.param == "sample" else odd_dir


def test_applied_designs_are_lossless(spark, data_dir):
    written_tables = discovery.apply_third_normal_form(spark, data_dir).collect()
    assert all(row.lossless for row in written_tables)
    entity_row_counts = {
        row.source_table: row.row_count
        for row in written_tables
        if row.role == "entity"
    }
    row_counts_sql = "SELECT 'customers', count(*) FROM customers UNION SELECT 'staging_movie', count(*) FROM staging_movie"
    assert entity_row_counts == dict(run_sql(data_dir, row_counts_sql).fetchall())


def test_cardinality_estimates_are_within_five_percent(spark, data_dir):
    rows = discovery.approx_column_cardinality(spark, data_dir).collect()
    assert len(rows) == 38
    for table, column, row_count, null_count, estimate in rows:
        total_count, non_null_count, distinct_count = run_sql(
            data_dir,
            f'SELECT count(*), count("{column}"), count(DISTINCT "{column}") FROM {table}',
        ).fetchone()
        assert (row_count, null_count) == (total_count, total_count - non_null_count)
        assert estimate <= non_null_count and abs(estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_length_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    rows = discovery.approx_text_length_quantiles(spark, data_dir).collect()
    assert len(rows) == 27
    for table, column, value_count, median, p99, max_length in rows:
        texts = run_sql(data_dir, f'SELECT "{column}" FROM {table}').fetchall()
        lengths = [len(text) for (text,) in texts if text is not None]
        assert (value_count, max_length) == (len(lengths), max(lengths))
        for quantile, length in ((0.5, median), (0.99, p99)):
            assert length in lengths
            assert sum(n < length for n in lengths) <= (quantile + 0.002) * len(lengths)
            assert sum(n <= length for n in lengths) >= (quantile - 0.002) * len(
                lengths
            )


def test_containment_estimates_are_within_five_percentage_points(spark, data_dir):
    rows = discovery.approx_foreign_key_candidates(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 36
    distinct_values = {
        name: set(
            run_sql(data_dir, f"SELECT {name} FROM {name.partition('.')[0]}").fetchall()
        )
        - {(None,)}
        for name in {name for row in rows for name in row[:2]}
    }
    for child, parent, estimate in rows:
        assert estimate == pytest.approx(
            len(distinct_values[child] & distinct_values[parent])
            / len(distinct_values[child]),
            abs=0.05,
        )


def test_profiles_all_null_columns(spark, frame):
    null_df = frame("a string", (None,))
    assert profile.compute_length_quantiles(null_df).collect() == [
        ("a", 0, None, None, None)
    ]
    assert profile.estimate_cardinalities(null_df).collect() == [("a", 1, 1, 0)]
    assert profile.multivalued_cells(null_df).collect() == [("a", 0, 0, 0)]
    assert profile.estimate_containment(
        {"c": frame("a bigint", (None,))}, {"p": spark.range(3)}
    ).collect() == [("c", "p", None)]


@pytest.mark.parametrize("row_count", [300, 600])
def test_exact_dependency_is_extracted_or_reported_regardless_of_support(
    frame, row_count
):
    df = frame(
        "id int, zip int, city int",
        *((n, n % 200, n % 200 // 10) for n in range(row_count)),
    )
    entity, *lookups = propose_design(df, "place")
    if row_count == 600:
        assert ([table.columns for table in lookups], entity.kept_dependencies) == (
            [["zip", "city"]],
            [],
        )
    else:
        assert (lookups, entity.kept_dependencies) == (
            [],
            ["zip -> city (about 200 values in 300 rows)"],
        )
        assert len(propose_design(df, "place", Thresholds(rows_per_value=1.5))) == 2


def test_search_handles_wide_tables(spark):
    constants = [f"0 AS constant{n}" for n in range(68)]
    search = DependencySearch(
        spark.range(0, 8, 1, 8).selectExpr(*constants, "id", "id % 4 AS quarter")
    )
    assert search.keys() == [["id"]]
    assert search.dependencies() == [
        *(([], f"constant{n}") for n in range(68)),
        (["id"], "quarter"),
    ]


@pytest.mark.parametrize("rows_per_task", [100, 500])
def test_rows_resolved_by_shared_column_subset_are_pruned_from_later_passes(
    frame, monkeypatch, rows_per_task
):
    monkeypatch.setattr(dependencies, "_SETS_PER_PASS", 4)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    unique_rows = [(n, n, 0, 0, 0, 0, 0) for n in range(100)]
    # Adjacent rows rule out "a, b" as a key. The counterexample for "a, b, c" is far apart: the first and last rows.
    adjacent_rows = [(0, 0, 2, 2, 2, 2, 2), (0, 1, 0, 0, 0, 0, 0)]
    rows = [
        (None, None, 1, 1, 1, 1, 1),
        *adjacent_rows,
        *unique_rows,
        *unique_rows[50:],
        (None, None, 1, 3, 3, 3, 3),
    ]
    search = DependencySearch(
        frame("a int, b int, c int, d int, e int, f int, g int", *rows)
    )
    pass_results = []
    original_per_set = search._per_set

    def spy_per_set(*args, **kwargs):
        pass_results.append(original_per_set(*args, **kwargs))
        return pass_results[-1]

    monkeypatch.setattr(search, "_per_set", spy_per_set)
    assert sorted(search.keys()) == [["a", "b", column] for column in "defg"]
    assert {row.c0 for row in pass_results[-1].collect()} == {None, 0}


def test_search_with_row_pruning_is_exact_on_near_duplicates(frame, monkeypatch):
    monkeypatch.setattr(dependencies, "_SETS_PER_PASS", 4)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(dependencies, "_MIN_SETS_PER_CORE", 1)
    monkeypatch.setattr(dependencies, "_COMBINATIONS_PER_ROW", 0.5)
    rng = Random(5)
    base_rows = [
        tuple(rng.choice([None, *range(size)]) for size in (12, 9, 4, 3, 2))
        for _ in range(40)
    ]
    rows = [
        dict(zip("abcdef", (*row, copy_index), strict=True))
        for copy_index in range(2)
        for row in base_rows
    ]
    subsets = [subset for size in range(7) for subset in combinations("abcdef", size)]

    def count_distinct(columns):
        return len({tuple(row[column] for column in columns) for row in rows})

    search = DependencySearch(
        frame(
            "a int, b int, c int, d int, e int, f int",
            *(tuple(row.values()) for row in rows),
        )
    )
    assert sorted(search.dependencies()) == sorted(
        (determinant, name)
        for name in "abcdef"
        for determinant in get_minimal_column_sets(
            [
                s
                for s in subsets
                if name not in s and count_distinct(s) == count_distinct([*s, name])
            ]
        )
    )
    assert search._cores


def test_estimates_determinant_cardinalities_without_exploding_input_rows(spark):
    moduli = dict(zip("abcdefgh", range(2, 10), strict=True))
    df = spark.range(0, 6000, 1, 3).selectExpr(
        *(f"id % 60 % {n} AS {name}" for name, n in moduli.items())
    )
    column_sets = [
        columns for size in (2, 3, 4) for columns in combinations(moduli, size)
    ]
    counts_df = _estimate_distinct_counts(df, column_sets, 6000)
    assert (
        "partial_hll_sketch_agg"
        in get_physical_plan(counts_df).rpartition("Generate")[2]
    )
    exact_counts = [
        len({tuple(n % moduli[name] for name in columns) for n in range(60)})
        for columns in column_sets
    ]
    assert sorted(counts_df.collect()) == list(enumerate(exact_counts))
