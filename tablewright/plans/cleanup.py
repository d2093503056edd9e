"""Jobs that delete and merge rows while preserving referential integrity."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit, lower, trim, when

from tablewright.errors import DeleteBlocked
from tablewright.operators.duplicates import (
    cluster_by_shared_values,
    find_duplicate_names,
    merge_items,
    name_variants,
    remap_foreign_key,
)
from tablewright.operators.mutations import Mutation, delete_keys, delete_where
from tablewright.operators.normalize import ListColumn, union_links
from tablewright.operators.referential import cascade_deletes
from tablewright.plans.tables import (
    CATALOG_SCHEMA,
    DIRECTORS,
    MOVIE_LISTS,
    RENTAL_SCHEMA,
    open_tables,
)
from tablewright.schema import TableSpec
from tablewright.session import run_concurrently, labelled_union, create_local_df
from tablewright.sources.namespace import Namespace, CommitSpec
from tablewright.sources.scratch import store

logger = logging.getLogger(__name__)

PLANNED_DELETES = {"rental_customer": "age = 53", "movie": "year < 1930"}
# Sentinel value for customers who did not provide a phone number.
PLACEHOLDER_PHONE = "+999 000 000 0000"


def commit_deletes(
    tables: Namespace,
    deletes: Mapping[str, Mutation],
    schema: Sequence[TableSpec] = RENTAL_SCHEMA,
) -> dict[str, DataFrame]:
    """Apply deletes and their cascades in a single commit, and return the deleted rows by table."""
    mutations = cascade_deletes(tables, schema, deletes)
    tables.commit(
        CommitSpec(
            replace={name: mutation.table for name, mutation in mutations.items()}
        )
    )
    return {name: mutation.deleted for name, mutation in mutations.items()}


def delete_unrented_movies_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete movies with no rentals, cascading to their links, and return the deleted rows."""
    tables = open_tables(spark, data_dir, output_dir)
    rented_ids = tables["movie_rental"].select("movie_id").distinct()
    unrented_ids = store(
        tables["movie"].select("movie_id").join(rented_ids, "movie_id", "left_anti")
    )
    # No rental can block this delete, so skip rescanning the rentals table.
    deleted = commit_deletes(
        tables, {"movie": delete_keys(tables["movie"], unrented_ids)}, CATALOG_SCHEMA
    )
    deleted["movie"] = deleted["movie"].select("movie_id", lit(None).cast("bigint"))
    return labelled_union(
        "table_name",
        {name: rows.toDF("movie_id", "linked_id") for name, rows in deleted.items()},
    )


def delete_blank_names_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete blank genres and directors (caused by stray commas) and their links, and return the deleted rows."""
    tables = open_tables(spark, data_dir, output_dir)
    deletes = {
        spec.dimension.name: delete_where(
            tables[spec.dimension.name], trim(spec.name) == ""
        )
        for spec in MOVIE_LISTS
    }
    deleted = commit_deletes(tables, deletes)
    for spec in MOVIE_LISTS:
        deleted[spec.dimension.name] = deleted[spec.dimension.name].select(
            spec.id, lit(None).cast("bigint")
        )
        deleted[spec.bridge.name] = deleted[spec.bridge.name].select(
            spec.id, "movie_id"
        )
    return labelled_union(
        "table_name",
        {name: rows.toDF("item_id", "movie_id") for name, rows in deleted.items()},
    )


def find_delete_blockers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    conditions: Mapping[str, str] = PLANNED_DELETES,
) -> DataFrame:
    """Attempt deletes, given as one SQL condition per table, and return the rentals that block them.

    A delete with any blocking row is rejected entirely; unblocked deletes are committed.
    """
    tables = open_tables(spark, data_dir, output_dir)
    blockers = {}
    for table, condition in conditions.items():
        try:
            commit_deletes(
                tables, {table: delete_where(tables[table], expr(condition))}
            )
        except DeleteBlocked as exc:
            logger.warning("delete refused: %s", exc)
            blockers[table] = (
                exc.blockers["movie_rental"].select("rental_id", "parent_id").distinct()
            )
    if not blockers:
        return create_local_df(
            spark, [], "parent_table string, rental_id bigint, parent_id bigint"
        )
    return labelled_union("parent_table", blockers)


def merge_duplicate_directors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate directors by exact name, remap links to the surviving IDs, and return the updated bridge table."""
    tables = open_tables(spark, data_dir, output_dir)
    id_mapping = store(find_duplicate_names(tables["director"], DIRECTORS))
    tables.commit(
        CommitSpec(
            replace=merge_items(
                tables["director"], tables["movie_director"], DIRECTORS, id_mapping
            )
        )
    )
    return tables["movie_director"]


def find_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genre and director names that differ only in case or whitespace, along with their canonical IDs."""
    return labelled_union(
        "dimension", _find_variants_by_dimension(open_tables(spark, data_dir))
    )


def merge_name_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge genre and director name variants into the most referenced spelling, and return all resulting links."""
    tables = open_tables(spark, data_dir, output_dir)
    merged = {}
    variants = _find_variants_by_dimension(tables)
    for spec in MOVIE_LISTS:
        id_mapping = (
            variants[spec.column]
            .filter("item_id != keep_id")
            .selectExpr("item_id old_id", "keep_id new_id")
        )
        merged |= merge_items(
            tables[spec.dimension.name],
            tables[spec.bridge.name],
            spec,
            store(id_mapping),
        )
    tables.commit(CommitSpec(replace=merged))
    return union_links(tables, MOVIE_LISTS)


def cluster_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer records linked directly or transitively by a shared email or phone number."""
    return _cluster_by_contact_details(open_tables(spark, data_dir)["rental_customer"])


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate customers in one commit, keeping each cluster's first record and reassigning rentals to it.

    Blank emails are set to null so that no two remaining customers share an email. Returns ``customer_id,
    merged_into, moved_rentals`` for the removed duplicates, which are archived in ``merged_customers``.
    """
    tables = open_tables(spark, data_dir, output_dir)
    customers = tables["rental_customer"]
    rentals = tables["movie_rental"]
    duplicates = _cluster_by_contact_details(customers).filter(
        "customer_id != cluster_id"
    )
    id_mapping = store(
        duplicates.selectExpr("customer_id", "cluster_id AS merged_into")
    )
    email = when(trim("email") != "", col("email"))
    merged = {
        "rental_customer": customers.join(
            id_mapping, "customer_id", "left_anti"
        ).withColumn("email", email),
        "movie_rental": remap_foreign_key(
            rentals, "customer_id", id_mapping.toDF("old_id", "new_id")
        ),
    }
    tables.commit(
        CommitSpec(
            replace=merged,
            append={"merged_customers": customers.join(id_mapping, "customer_id")},
        )
    )
    rental_counts = rentals.groupBy("customer_id").agg(
        count_distinct("rental_id").alias("moved_rentals")
    )
    return id_mapping.join(rental_counts, "customer_id", "left").fillna(
        0, ["moved_rentals"]
    )


def _find_variants_by_dimension(tables: Namespace) -> dict[str, DataFrame]:
    def find_variants(spec: ListColumn) -> tuple[str, DataFrame]:
        return spec.column, name_variants(
            tables[spec.dimension.name], tables[spec.bridge.name], spec
        )

    return dict(run_concurrently(tables.spark, find_variants, MOVIE_LISTS))


def _cluster_by_contact_details(customers: DataFrame) -> DataFrame:
    def null_if_in(value: Column, *placeholders: str) -> Column:
        return when(~value.isin(*placeholders), value)

    email = null_if_in(lower(trim("email")), "")
    phone = null_if_in(trim("phone"), "", PLACEHOLDER_PHONE)
    return cluster_by_shared_values(customers, "customer_id", [email, phone])
