"""Jobs that load batches of the denormalized movie catalog into the normalized tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, isnotnull, isnull, lit, when

from tablewright.functions.casts import is_parse_failure, parse_date, parse_integer
from tablewright.functions.logic import first_matching_label
from tablewright.functions.text import too_long
from tablewright.operators.constraints import (
    REASON,
    trim_excess_padding,
    find_duplicate_keys,
)
from tablewright.operators.loading import quarantine_rows, raise_if_rejected
from tablewright.operators.mutations import INSERT, insert_ignore, upsert, exclude_keys
from tablewright.operators.normalize import (
    ListColumn,
    union_links,
    collect_lists,
    load_list_columns,
    explode_list_items,
    build_new_dimension_rows,
    sync_list,
)
from tablewright.operators.skew import Lookup, broadcast_or_salt
from tablewright.plans.tables import (
    MOVIE,
    MOVIE_LISTS,
    STAGING_MOVIE,
    open_output,
    open_tables,
)
from tablewright.session import run_concurrently, labelled_union, union_all
from tablewright.sources.csv_staging import StagedCsvFiles
from tablewright.sources.namespace import Namespace, StoredTable, CommitSpec
from tablewright.sources.scratch import short_lived_scratch, store


def validate_movies(
    staged: DataFrame,
    list_specs: Sequence[ListColumn] = (),
    ids_may_repeat: bool = False,
) -> DataFrame:
    """Add a rejection ``reason`` to staged rows, null if valid. ``list_specs`` are the list columns to be loaded."""
    rules = {"missing_id": isnull("movie_id")}
    flagged = staged
    if not ids_may_repeat:
        flagged = _join_duplicate_ids(staged, "left")
        rules["repeated_id"] = isnotnull("occurrences")
    rules |= {
        "missing_title": isnull("title"),
        "title_too_long": too_long("title", MOVIE.field("title").max_length),
        "bad_year": is_parse_failure(col("year"), _parse_year()),
        "bad_date": is_parse_failure(col("released"), _parse_release_date()),
    }
    rules |= {
        f"{spec.column}_too_long": spec.has_overlong_item() for spec in list_specs
    }
    return flagged.select(*staged.columns, first_matching_label(rules).alias(REASON))


def filter_unique_ids(staged: DataFrame) -> DataFrame:
    """Return the staged rows whose ID is non-null and occurs exactly once."""
    return _join_duplicate_ids(staged.filter("movie_id is not null"), "left_anti")


def typed_movies(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert rows that passed ``validate_movies`` to the ``movie`` schema, keeping the staged ``extra_columns``."""
    typed = validated.filter(isnull(REASON)).withColumns(
        {"year": _parse_year(), "release_date": _parse_release_date()}
    )
    return trim_excess_padding(typed, MOVIE).select(*MOVIE.columns, *extra_columns)


def load_catalog(
    tables: Namespace, staged: DataFrame, strict: bool = False
) -> CommitSpec:
    """Build an append-only commit that adds new movies, dimension values and links to the five catalog tables.

    Rejected rows are quarantined. In ``strict`` mode, any rejected row fails the load instead.
    """
    list_columns = [spec.column for spec in MOVIE_LISTS]
    # Validate once for both valid and rejected rows. Only quarantined rows need the plot and other wide columns.
    unused_columns = [
        column
        for column in staged.columns
        if column not in (*MOVIE.columns, "released", *list_columns)
    ]
    quarantine_columns = {
        column: when(isnotnull(REASON), col(column)) for column in unused_columns
    }
    validated = store(
        validate_movies(staged, MOVIE_LISTS).withColumns(quarantine_columns)
    )
    if strict:
        raise_if_rejected(validated, STAGING_MOVIE.name)
    valid_movies = typed_movies(validated, *list_columns)
    new_movies = valid_movies.join(
        tables.read_or_empty(MOVIE), "movie_id", "left_anti"
    ).select(*MOVIE.columns)
    movie_commit = CommitSpec(append={"movie": new_movies}, declare=(MOVIE,))
    return (
        movie_commit
        | load_list_columns(tables, valid_movies, MOVIE_LISTS)
        | _quarantine_rejected(tables, validated)
    )


def load_catalog_csv(tables: Namespace, path: str, strict: bool = False) -> CommitSpec:
    """Run ``load_catalog`` on a CSV file or directory of part files. Malformed records are quarantined as text."""
    rows, malformed = StagedCsvFiles.at(tables.spark, path).sort_out(STAGING_MOVIE)
    if strict:
        raise_if_rejected(malformed, STAGING_MOVIE.name)
    return load_catalog(tables, rows, strict) | quarantine_rows(
        tables, "catalog_records", malformed
    )


def normalize_catalog_csv(
    spark: SparkSession, path: str, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the five catalog tables from flat CSV, and return each movie with its sorted genres and directors."""
    tables = open_output(spark, output_dir)
    with short_lived_scratch(spark):
        tables.commit(load_catalog_csv(tables, path, strict))
    list_columns = [
        coalesce(spec.column, array()).alias(f"{spec.column}s") for spec in MOVIE_LISTS
    ]
    return (
        tables["movie"]
        .join(collect_lists(tables, MOVIE_LISTS), "movie_id", "left")
        .select(*MOVIE.columns, *list_columns)
    )


def load_catalog_increment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load ``staging_movie`` into the existing catalog tables, and return the new links."""
    tables = open_tables(spark, data_dir, output_dir)
    with short_lived_scratch(spark):
        written = tables.commit(load_catalog(tables, tables["staging_movie"]))
    new_links = {
        spec.bridge.name: written[spec.bridge.name].read(spark) for spec in MOVIE_LISTS
    }
    dimensions = {
        spec.dimension.name: tables[spec.dimension.name] for spec in MOVIE_LISTS
    }
    return union_links(new_links | dimensions, MOVIE_LISTS).drop("item_id")


def insert_new_movies_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append and return the valid staged movies that do not exist yet, deduplicated by ID."""
    tables = open_tables(spark, data_dir, output_dir)
    validated = validate_movies(tables["staging_movie"], ids_may_repeat=True)
    inserted = insert_ignore(
        tables["movie"], typed_movies(validated), ["movie_id"]
    ).inserted
    return tables.commit(
        CommitSpec(append={"movie": inserted}) | _quarantine_rejected(tables, validated)
    )["movie"].read(spark)


def upsert_movie_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the valid staged movies, and return every movie with its ``action``: inserted, updated or kept."""
    tables = open_tables(spark, data_dir, output_dir)
    validated = validate_movies(tables["staging_movie"])
    corrections = store(typed_movies(validated))
    changes = upsert(tables["movie"], corrections, "movie_id", validate=False).changes
    action = when(col("operation") == INSERT, "inserted").otherwise("updated")
    unchanged = exclude_keys(tables["movie"], corrections, ["movie_id"]).withColumn(
        "action", lit("kept")
    )
    # Write the action column to the data files to avoid joining it back later. It is not part of the table schema.
    merged = tables.write(
        "movie", unchanged.unionByName(changes.select("new.*", action.alias("action")))
    )
    tables.commit(
        CommitSpec(replace={"movie": StoredTable(MOVIE.ddl, merged.paths)})
        | _quarantine_rejected(tables, validated)
    )
    return merged.read(spark)


def extend_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new genre and director names from staging, and return them with their assigned IDs."""
    tables = open_tables(spark, data_dir, output_dir)

    def build_new_rows(spec: ListColumn) -> tuple[str, DataFrame]:
        return spec.dimension.name, build_new_dimension_rows(
            explode_list_items(tables["staging_movie"], spec),
            tables[spec.dimension.name],
            spec,
        )

    written = tables.commit(
        CommitSpec(append=dict(run_concurrently(spark, build_new_rows, MOVIE_LISTS)))
    )
    added = {
        name: stored_table.read(spark).toDF("item_id", "item_name")
        for name, stored_table in written.items()
    }
    return labelled_union("dimension", added).select(
        "dimension", "item_name", "item_id"
    )


def sync_catalog_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the links of corrected movies with their staged lists, and return the names added and removed."""
    tables = open_tables(spark, data_dir, output_dir)
    staged_lists = tables["staging_movie"].select(
        "movie_id", *(spec.column for spec in MOVIE_LISTS)
    )
    corrections = store(
        filter_unique_ids(staged_lists).join(tables["movie"], "movie_id", "left_semi")
    )
    sync_results = run_concurrently(
        spark, lambda spec: sync_list(tables, corrections, spec), MOVIE_LISTS
    )
    tables.commit(CommitSpec.combining(commit_spec for commit_spec, _ in sync_results))
    return union_all(differences for _, differences in sync_results)


def normalize_language_country(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = "movie_id",
    columns: Sequence[str] = ("language", "country"),
) -> DataFrame:
    """Build dimension and bridge tables for additional list columns of ``staging_movie``, and return the links."""
    tables = open_tables(spark, data_dir, output_dir)
    staged = tables["staging_movie"]
    list_specs = [
        ListColumn.of(column, "movie", key, dict(staged.dtypes)[key])
        for column in columns
    ]
    tables.commit(load_list_columns(tables, staged, list_specs))
    return union_links(tables, list_specs)


def cast_movie_years_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse the staged years and release dates, flagging values that fail to parse."""
    return open_tables(spark, data_dir)["staging_movie"].select(
        "movie_id",
        _parse_year().alias("year"),
        _parse_release_date().alias("release_date"),
        (~is_parse_failure(col("year"), _parse_year())).alias("year_ok"),
        (~is_parse_failure(col("released"), _parse_release_date())).alias(
            "released_ok"
        ),
    )


def _parse_year() -> Column:
    return parse_integer(col("year"), "int")


def _parse_release_date() -> Column:
    return parse_date(col("released"))


def _join_duplicate_ids(staged: DataFrame, how: str) -> DataFrame:
    return broadcast_or_salt(
        staged, Lookup(find_duplicate_keys(staged, ["movie_id"]), "movie_id", how)
    )


def _quarantine_rejected(tables: Namespace, validated: DataFrame) -> CommitSpec:
    return quarantine_rows(
        tables, STAGING_MOVIE.name, validated.filter(isnotnull(REASON))
    )
