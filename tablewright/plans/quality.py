"""Read-only data quality jobs that report constraint violations in the incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from tablewright.functions.logic import all_of
from tablewright.functions.text import list_items
from tablewright.operators import constraints
from tablewright.plans.tables import (
    MOVIE,
    MOVIE_LISTS,
    MOVIE_RENTAL,
    RENTAL_CUSTOMER,
    RENTAL_SCHEMA,
    RENTAL_STATUSES,
    open_tables,
)
from tablewright.session import labelled_union, union_all

# Maps each unvalidated source table to the target spec whose constraints it must satisfy.
TARGET_SPEC_BY_SOURCE = {
    "rental_customer": RENTAL_CUSTOMER,
    "staging_movie": MOVIE,
    "movie_rental": MOVIE_RENTAL,
}
EXPECTED_UNIQUE_COLUMNS = {
    "rental_customer": "email",
    "staging_movie": "movie_id",
    "director": "director_name",
}
DATE_RULES = {
    "not_due_before_rented": "due_date >= rental_date",
    "not_returned_before_rented": "return_date >= rental_date",
    "returned_has_return_date": "status != 'returned' OR return_date IS NOT NULL",
    "still_out_has_no_return_date": "status NOT IN ('rented', 'lost') OR return_date IS NULL",
}


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every required value that is missing from the incoming customers, movies and rentals."""
    tables = open_tables(spark, data_dir)
    violations = {
        name: constraints.find_missing_values(
            tables[name], spec.columns[0], spec.required
        )
        for name, spec in TARGET_SPEC_BY_SOURCE.items()
    }
    return labelled_union("table_name", violations)


def check_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate values in columns that should be unique."""
    tables = open_tables(spark, data_dir)
    duplicates = {
        name: constraints.find_duplicate_keys(tables[name], [column]).select(
            lit(column).alias("column_name"),
            col(column).cast("string").alias("repeated_value"),
            "occurrences",
        )
        for name, column in EXPECTED_UNIQUE_COLUMNS.items()
    }
    return labelled_union("table_name", duplicates)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the primary keys that would be duplicated or contain nulls if the incoming rows were loaded as is."""
    tables = open_tables(spark, data_dir)
    staged = tables["staging_movie"]
    simple_keys = {
        "movie_rental": tables["movie_rental"].select("rental_id"),
        "movie": staged.select("movie_id"),
    }
    composite_keys = {
        list_col.bridge.name: staged.select(
            "movie_id", explode(list_items(list_col.column))
        )
        for list_col in MOVIE_LISTS
    }

    def find_violations(
        keys_by_table: dict[str, DataFrame], *columns: str
    ) -> DataFrame:
        violations = {
            name: constraints.find_primary_key_violations(df.toDF(*columns), columns)
            for name, df in keys_by_table.items()
        }
        return labelled_union("target_table", violations)

    bridge_violations = find_violations(composite_keys, "key_id", "key_item")
    return bridge_violations.unionByName(
        find_violations(simple_keys, "key_id"), allowMissingColumns=True
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign key values in the rental and bridge tables that have no matching parent row."""
    tables = open_tables(spark, data_dir)
    return union_all(
        constraints.find_foreign_key_violations(
            tables[spec.name], column, tables[parent.table], parent.column
        ).select(
            lit(spec.name).alias("child_table"), lit(column).alias("column_name"), "*"
        )
        for spec in RENTAL_SCHEMA
        for column, parent in spec.foreign_keys.items()
    )


def check_rental_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rentals whose status is outside the allowed set."""
    rentals = open_tables(spark, data_dir)["movie_rental"]
    return constraints.find_check_violations(
        rentals, col("status").isin(*RENTAL_STATUSES)
    )


def check_rental_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rental and violated date ``rule``. These rentals still load, but distort overdue reports."""
    violated_rules = array_compact(
        array(*(when(~expr(rule), name) for name, rule in DATE_RULES.items()))
    )
    rentals = open_tables(spark, data_dir)["movie_rental"]
    invalid_rentals = constraints.find_check_violations(
        rentals, all_of(map(expr, DATE_RULES.values()))
    ).distinct()
    detail_columns = ["rental_date", "due_date", "return_date", "status"]
    return invalid_rentals.select(
        "rental_id", explode(violated_rules).alias("rule"), *detail_columns
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List strings and list items over their maximum length, and whether a load would truncate or reject them."""
    tables = open_tables(spark, data_dir)
    item_limits = {
        "staging_movie": {
            list_col.column: list_col.max_length for list_col in MOVIE_LISTS
        }
    }
    violations = {
        name: constraints.find_length_violations(
            tables[name], spec.columns[0], spec.length_limits, item_limits.get(name)
        )
        for name, spec in TARGET_SPEC_BY_SOURCE.items()
    }
    return labelled_union("table_name", violations)
