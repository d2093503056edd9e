"""Profiling jobs for schema design: multivalued columns, functional dependencies, keys, cardinalities and lengths."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnull, lit

from tablewright.operators import normalize, profile
from tablewright.operators.decompose import decompose, count_mismatched_rows
from tablewright.operators.dependencies import (
    DependencySearch,
    check_split,
    find_dependency_violations,
)
from tablewright.operators.design import PROPOSAL_SCHEMA, propose_design
from tablewright.plans.tables import (
    RENTAL_SCHEMA,
    STAGING_MOVIE,
    open_output,
    open_tables,
    resolve_output_folder,
)
from tablewright.session import (
    run_concurrently,
    labelled_union,
    create_local_df,
    union_all,
)
from tablewright.sources.namespace import CommitSpec

# Functional dependencies assumed by the normalized schema, as (table, determinant, dependents).
EXPECTED_DEPENDENCIES = (
    ("staging_movie", "movie_id", STAGING_MOVIE.columns[1:]),
    ("staging_movie", "released", ["year"]),
    ("customers", "city", ["state"]),
    ("customers", "state", ["country"]),
)
# Maps each denormalized table to the entity its rows represent.
FLAT_TABLES = {"staging_movie": "movie", "customers": "customer"}
CANDIDATE_PARENT_TABLES = (
    "customers",
    "rental_customer",
    "staging_movie",
    "movie",
    "genre",
    "director",
)


def detect_multivalued_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the multivalued cells in each string column of the flat catalog."""
    return profile.multivalued_cells(open_tables(spark, data_dir)["staging_movie"])


def first_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the flat catalog to one row per movie, genre and director."""
    return normalize.to_first_normal_form(
        open_tables(spark, data_dir)["staging_movie"], ["genre", "director"]
    )


def check_functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the determinant values that violate the expected functional dependencies."""
    tables = open_tables(spark, data_dir)
    return union_all(
        find_dependency_violations(tables[name], [determinant], dependents).select(
            lit(name).alias("table_name"),
            lit(determinant).alias("determinant"),
            "dependent",
            col(determinant).cast("string").alias("determinant_value"),
            "dependent_values",
            "row_count",
        )
        for name, determinant, dependents in EXPECTED_DEPENDENCIES
    )


def check_lossless_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the genre/director bridge, city and state decompositions rejoin without spurious rows."""
    customers_df = open_tables(spark, data_dir)["customers"]
    splits = {
        "catalog": check_split(
            first_normal_form(spark, data_dir),
            ["movie_id", "genre"],
            ["movie_id", "director"],
        ),
        "city": check_split(
            customers_df,
            ["city", "state", "country"],
            customers_df.drop("state", "country").columns,
        ),
        "state": check_split(
            customers_df, ["state", "country"], customers_df.drop("country").columns
        ),
    }
    return labelled_union("split_name", splits)


def discover_functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all minimal functional dependencies in ``customers`` and ``movie``."""
    tables = open_tables(spark, data_dir)

    def find_dependencies(name: str) -> list[tuple]:
        dependencies = DependencySearch(tables[name]).dependencies()
        return [
            (name, ",".join(sorted(determinant)), dependent)
            for determinant, dependent in dependencies
        ]

    rows = [
        row
        for result in run_concurrently(spark, find_dependencies, ["customers", "movie"])
        for row in result
    ]
    return create_local_df(
        spark, rows, "table_name string, determinant string, dependent string"
    )


def discover_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all candidate keys of five tables, flagging those that contain nulls and so cannot be primary keys."""
    tables = open_tables(spark, data_dir)

    def find_keys(name: str) -> list[tuple]:
        df = tables[name]
        has_nulls = df.agg(
            *(bool_or(isnull(column)).alias(column) for column in df.columns)
        ).first()
        keys = DependencySearch(df).keys()
        return [
            (name, ",".join(sorted(key)), any(has_nulls[column] for column in key))
            for key in keys
        ]

    names = ["movie_rental", "customers", "rental_customer", "movie", "movie_genre"]
    rows = [
        row for result in run_concurrently(spark, find_keys, names) for row in result
    ]
    return create_local_df(
        spark, rows, "table_name string, key_columns string, has_nulls boolean"
    )


def propose_third_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose lossless third normal form (3NF) decompositions of the flat catalog and the imported customers."""
    tables = open_tables(spark, data_dir)

    def build_proposal(name: str) -> tuple[str, DataFrame]:
        return name, create_local_df(
            spark,
            map(astuple, propose_design(tables[name], FLAT_TABLES[name])),
            PROPOSAL_SCHEMA,
        )

    return labelled_union(
        "source_table", dict(run_concurrently(spark, build_proposal, FLAT_TABLES))
    )


def apply_third_normal_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each flat table's proposed 3NF tables to a new namespace, committing only if they rejoin losslessly.

    Returns each table's ``row_count`` and whether its decomposition was ``lossless`` and therefore committed.
    """
    source_tables = open_tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)

    def normalize_table(name: str) -> list[tuple]:
        design = propose_design(source_tables[name], FLAT_TABLES[name])
        tables = open_output(spark, f"{output_path}/{name}")
        commit_spec = decompose(tables, source_tables[name], design)
        staged_tables = tables.write_all(commit_spec.replace | commit_spec.append)
        staged_dfs = {
            table_name: stored_table.read(spark)
            for table_name, stored_table in staged_tables.items()
        }
        if (
            lossless := count_mismatched_rows(source_tables[name], staged_dfs, design)
            == 0
        ):
            tables.commit(
                CommitSpec(replace=staged_tables, declare=commit_spec.declare)
            )
        return [
            (
                name,
                table.table_name,
                table.role,
                staged_dfs[table.table_name].count(),
                lossless,
            )
            for table in design
        ]

    rows = [
        row
        for result in run_concurrently(spark, normalize_table, FLAT_TABLES)
        for row in result
    ]
    schema = "source_table string, table_name string, role string, row_count bigint, lossless boolean"
    return create_local_df(spark, rows, schema)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column in the four largest tables to identify keys and dimensions."""
    tables = open_tables(spark, data_dir)
    names = ("staging_movie", "customers", "rental_customer", "movie_rental")
    return labelled_union(
        "table_name",
        {name: profile.estimate_cardinalities(tables[name]) for name in names},
    )


def approx_foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each foreign key's containment in each candidate table's id column to identify its likely parent."""
    tables = open_tables(spark, data_dir)
    foreign_keys = [
        (spec.name, column) for spec in RENTAL_SCHEMA for column in spec.foreign_keys
    ]
    parent_keys = [(name, tables[name].columns[0]) for name in CANDIDATE_PARENT_TABLES]

    def select_key_columns(columns: list[tuple[str, str]]) -> dict[str, DataFrame]:
        return {
            f"{table}.{column}": tables[table].select(column)
            for table, column in columns
        }

    return profile.estimate_containment(
        select_key_columns(foreign_keys), select_key_columns(parent_keys)
    )


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate string length quantiles per column to help choose length limits."""
    tables = open_tables(spark, data_dir)
    names = ("staging_movie", "customers", "rental_customer")
    return labelled_union(
        "table_name",
        {name: profile.compute_length_quantiles(tables[name]) for name in names},
    )
