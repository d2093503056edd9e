"""The rental report: each rental with its customer, its movie, and that movie's directors and genres.

Genre and director names are pre-aggregated into one row of details per movie, which avoids join fan-out and limits
the large rental table to two joins. A movie with no genre or no director has no details row, so its rentals are
excluded from the report.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, substring_index, when

from tablewright.functions.logic import any_null, is_true
from tablewright.operators.normalize import (
    ListColumn,
    load_list_columns,
    resolve_link_names,
    collect_lists_as_text,
)
from tablewright.operators.skew import (
    HotKeys,
    Lookup,
    find_hot_keys,
    is_broadcastable,
    lookup_join,
    salt_count,
)
from tablewright.operators.versioned import DELETED, VersionedTable
from tablewright.operators.writes import delete_rows
from tablewright.plans.tables import (
    CATALOG_SCHEMA,
    MOVIE_LISTS,
    RENTAL_SCHEMA,
    open_output,
    open_tables,
    resolve_output_folder,
)
from tablewright.session import run_concurrently, labelled_union, union_all
from tablewright.sources.csv_export import CsvExport, export_csv
from tablewright.sources.namespace import Namespace, CommitSpec
from tablewright.sources.saved_views import query
from tablewright.sources.scratch import store

REPORT_COLUMNS = [
    "customer_name",
    "age",
    "title",
    "release_date",
    "director_name",
    "genre_name",
    "rental_date",
]
STORED_REPORT = VersionedTable(
    "stored_rental_detail", key="rental_id", order_by=("revision",)
)
RENTALS_PER_TITLE = """
SELECT title, release_date, director_name, genre_name, count(*) AS rentals, max(rental_date) AS last_rental
FROM rental_detail GROUP BY ALL
"""

_SALTED_LINKS_TEMPLATE = """
    (SELECT *, pmod(hash(movie_id), {ways}) AS salt FROM {bridge})
    JOIN (SELECT *, explode(sequence(0, {ways} - 1)) AS salt FROM {dimension}) USING ({id}, salt)"""
_KEYED_VIEW_TEMPLATE = """
WITH named_links AS (
    SELECT movie_id, genre_name, NULL AS director_name FROM {genre_links}
    UNION ALL
    SELECT movie_id, NULL, director_name FROM {director_links}
), name_lists AS (
    SELECT movie_id, collect_list(genre_name) AS genres, collect_list(director_name) AS directors
    FROM named_links GROUP BY movie_id
), cards AS (
    SELECT movie_id, title, release_date, explode(sequence(0, {movie_ways} - 1)) AS movie_salt,
           array_join(sort_array(directors), ', ') AS director_name, array_join(sort_array(genres), ', ') AS genre_name
    FROM {prefix}movie JOIN name_lists USING (movie_id)
    WHERE size(genres) > 0 AND size(directors) > 0
), renters AS (
    SELECT customer_id, customer_name, age, explode(sequence(0, {customer_ways} - 1)) AS customer_salt
    FROM {prefix}rental_customer
), rentals AS (
    SELECT *, pmod({spread}, {movie_ways}) AS movie_salt, pmod({spread}, {customer_ways}) AS customer_salt
    FROM {prefix}movie_rental
)
SELECT rental_id, {columns}
FROM rentals JOIN renters USING (customer_id, customer_salt) JOIN cards USING (movie_id, movie_salt)
"""


def build_view_definitions(
    rentals: DataFrame,
    catalog: Mapping[str, DataFrame],
    prefix: str = "",
    view: str = "rental_detail",
) -> dict[str, str]:
    """Return the SQL definitions of ``<view>`` and ``<view>_keyed``, which adds a leading ``rental_id`` column.

    The views read ``<prefix>movie``, ``<prefix>genre`` and so on. Hot movie and customer keys in ``rentals`` are
    salted, as are hot dimension keys in ``catalog`` unless Spark broadcasts the dimension. If other keys become
    skewed later, the result stays correct and Spark's own skew handling takes over.
    """
    rental_hot_keys = find_hot_keys(rentals, "movie_id", "customer_id", "rental_id")
    # Only the input partition id distinguishes duplicates of a rental, but salting on it prevents predicate pushdown.
    salt_expr = (
        "spark_partition_id()" if rental_hot_keys["rental_id"] else "hash(rental_id)"
    )

    def salt_count_sql(column: str, hot_keys: HotKeys = rental_hot_keys) -> str:
        ids = ", ".join(str(int(key)) for key in hot_keys[column] if key is not None)
        return (
            f"IF({column} IN ({ids}), {salt_count(rentals.sparkSession)}, 1)"
            if ids
            else "1"
        )

    def bridge_join_sql(list_col: ListColumn) -> str:
        bridge = prefix + list_col.bridge.name
        dimension = prefix + list_col.dimension.name
        if is_broadcastable(catalog[list_col.dimension.name]):
            return f"{bridge} JOIN {dimension} USING ({list_col.id})"
        bridge_hot_keys = find_hot_keys(catalog[list_col.bridge.name], list_col.id)
        return _SALTED_LINKS_TEMPLATE.format(
            bridge=bridge,
            dimension=dimension,
            id=list_col.id,
            ways=salt_count_sql(list_col.id, bridge_hot_keys),
        )

    columns = ", ".join(REPORT_COLUMNS)
    join_params = {
        f"{list_col.column}_links": bridge_join_sql(list_col)
        for list_col in MOVIE_LISTS
    }
    join_params |= {
        "movie_ways": salt_count_sql("movie_id"),
        "customer_ways": salt_count_sql("customer_id"),
    }
    keyed_sql = _KEYED_VIEW_TEMPLATE.format(
        prefix=prefix, columns=columns, spread=salt_expr, **join_params
    )
    return {f"{view}_keyed": keyed_sql, view: f"SELECT {columns} FROM {view}_keyed"}


def create_report_views(tables: Namespace, view: str = "rental_detail") -> DataFrame:
    """Create the report's temporary views over a namespace's seven tables, and return a snapshot of ``view``.

    Subsequent queries against the views reflect changes to the tables; see ``Namespace.expose``.
    """
    spark = tables.spark
    base_views = {spec.name: f"{view}_{spec.name}" for spec in RENTAL_SCHEMA}
    # List the files once for all statements below, then rebind the base views so that each query lists them again.
    snapshots = {name: tables[name] for name in base_views}
    for name, base_view in base_views.items():
        snapshots[name].createOrReplaceTempView(base_view)
    for name, sql in build_view_definitions(
        snapshots["movie_rental"], snapshots, f"{view}_", view
    ).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    report = spark.table(view)
    run_concurrently(
        spark, lambda name: tables.expose(name, base_views[name]), base_views
    )
    return report


def build_movie_details(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """Return the report's movie columns for each movie that has both a genre and a director."""
    name_lists = collect_lists_as_text(catalog, MOVIE_LISTS).dropna()
    return (
        catalog["movie"]
        .select("movie_id", "title", "release_date")
        .join(name_lists, "movie_id")
    )


def enrich_rentals(
    rentals: DataFrame,
    customers: DataFrame,
    movie_details: DataFrame,
    also: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build the keyed report for a subset of rentals or movies, including any extra columns named in ``also``."""
    customer_details = customers.select("customer_id", "customer_name", "age")
    enriched = lookup_join(
        rentals,
        Lookup(customer_details, "customer_id"),
        Lookup(movie_details, "movie_id"),
        hot=hot,
    )
    return enriched.select("rental_id", *REPORT_COLUMNS, *also)


def rental_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the ``rental_detail`` view over a data folder and return its rows.

    The view also reflects files later added to the data folder and other jobs' commits to ``output_dir``.
    """
    return create_report_views(open_tables(spark, data_dir, output_dir))


def export_query(
    spark: SparkSession,
    namespace_dir: str,
    sql: str,
    path: str,
    single_file: bool = False,
) -> CsvExport:
    """Query a namespace's current tables and saved views, and export the result as CSV, overwriting ``path``."""
    return export_csv(
        spark, query(Namespace(spark, namespace_dir), sql), path, single_file
    )


def query_saved_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_cutoff: date = date(2025, 8, 1),
) -> DataFrame:
    """Export and refresh the rentals per title through a saved view, and return the final export.

    The first step writes the tables with the rentals before ``first_cutoff``, saves the view and exports. The second
    appends the remaining rentals and deletes blank genres and directors. The third re-exports to the same path from
    a new session, given only the namespace folder and the query.
    """
    source = open_tables(spark, data_dir)
    root = resolve_output_folder(spark, output_dir)
    path = f"{root}/rentals_per_title_csv"
    is_before_cutoff = is_true(col("rental_date") < first_cutoff)
    rentals = source["movie_rental"]

    if not (tables := open_output(spark, root)).views:
        initial_tables = {spec.name: source[spec.name] for spec in RENTAL_SCHEMA} | {
            "movie_rental": rentals.filter(is_before_cutoff)
        }
        tables.commit(
            CommitSpec(
                replace=initial_tables,
                declare=RENTAL_SCHEMA,
                views=build_view_definitions(rentals, source),
            )
        )
        export_query(spark, root, RENTALS_PER_TITLE, path)

    if "caught up" not in (tables := open_output(spark, root)).marks:
        blank_name_deletes = delete_rows(
            tables,
            {
                list_col.dimension.name: col(list_col.name) == ""
                for list_col in MOVIE_LISTS
            },
        )
        tables.commit(
            blank_name_deletes
            | CommitSpec(
                append={"movie_rental": rentals.filter(~is_before_cutoff)},
                marks={"caught up": True},
            )
        )

    export_query(spark.newSession(), root, RENTALS_PER_TITLE, path)
    return CsvExport(spark, path).read()


def export_rental_detail_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the report as CSV, and return the raw text of each record in the written files."""
    return export_csv(
        spark,
        _build_report(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        single_file,
    ).records()


def export_rental_detail_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Export the report as CSV partitioned by month and read it back. If given, only ``months`` are overwritten."""
    month = coalesce(
        substring_index(col("rental_date").cast("string"), "-", 2), lit("unknown")
    )
    export = CsvExport(spark, resolve_output_folder(spark, output_dir))
    export.replace_by(
        "rental_month",
        _build_report(spark, data_dir).withColumn("rental_month", month),
        months,
    )
    return export.read()


def refresh_rental_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link staged genres and directors to existing movies and refresh the materialized report, in one commit.

    The first run materializes the full report. Refreshes are incremental: only rentals of movies with new links are
    recomputed and written. Returns those rentals with an ``action`` of ``added`` or ``changed``.
    """
    tables = open_tables(spark, data_dir, output_dir)
    revision_key = "report revision"
    rentals = tables["movie_rental"].select(
        "rental_id", "customer_id", "movie_id", "rental_date"
    )
    customers = tables["rental_customer"]
    hot_keys = find_hot_keys(rentals, "customer_id", "movie_id")
    previous_details = store(build_movie_details(tables))

    def build_merge_commit(df: DataFrame) -> CommitSpec:
        revision = tables.marks.get(revision_key, -1) + 1
        versions = df.withColumns({"revision": lit(revision), DELETED: lit(False)})
        return STORED_REPORT.merge(tables, versions) | CommitSpec(
            marks={revision_key: revision}
        )

    if STORED_REPORT.name not in tables:
        tables.commit(
            build_merge_commit(
                enrich_rentals(
                    rentals.distinct(), customers, previous_details, hot=hot_keys
                )
            )
        )

    matched_staging = tables["staging_movie"].join(
        tables["movie"], "movie_id", "left_semi"
    )
    appends = tables.write_all(
        load_list_columns(
            tables, matched_staging, MOVIE_LISTS, skip_overlong=False
        ).append
    )
    updated_details = store(
        _get_relinked_movie_details(
            tables,
            {name: table.read(spark) for name, table in appends.items()},
            previous_details,
        )
    )
    affected_rentals = lookup_join(
        rentals,
        Lookup(updated_details.select("movie_id"), "movie_id", "left_semi"),
        hot=hot_keys,
    )
    changes = store(
        enrich_rentals(
            affected_rentals.distinct(),
            customers,
            updated_details,
            also=["action"],
            hot=hot_keys,
        )
    )
    tables.commit(
        CommitSpec(append=appends) | build_merge_commit(changes.drop("action"))
    )
    return changes.select("rental_id", "director_name", "genre_name", "action")


def explain_dropped_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rentals excluded from the report, with flags for a missing customer, movie, genre or director."""
    tables = open_tables(spark, data_dir)
    movie_entities = {"movie": tables["movie"]}
    movie_entities |= {
        list_col.column: resolve_link_names(
            tables[list_col.bridge.name], tables[list_col.dimension.name], list_col
        )
        for list_col in MOVIE_LISTS
    }
    labelled_movie_ids = labelled_union(
        "has", {entity: df.select("movie_id") for entity, df in movie_entities.items()}
    )
    presence_flags = [
        F.max(when(col("has") == entity, True)).alias(entity)
        for entity in movie_entities
    ]
    movie_flags = labelled_movie_ids.groupBy("movie_id").agg(*presence_flags)
    customers = tables["rental_customer"].select(
        "customer_id", lit(True).alias("customer")
    )
    joined = lookup_join(
        tables["movie_rental"],
        Lookup(customers, "customer_id", "left"),
        Lookup(movie_flags, "movie_id", "left"),
    )
    required_entities = ["customer", *movie_entities]
    missing_flags = [
        isnull(entity).alias(f"no_{entity}") for entity in required_entities
    ]
    return (
        joined.filter(any_null(required_entities))
        .select("rental_id", *missing_flags)
        .distinct()
    )


def denormalize_movie_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Denormalize the five catalog tables into one row per movie, export the result as CSV, and read it back."""
    tables = open_tables(spark, data_dir)
    denormalized = tables["movie"].join(
        collect_lists_as_text(tables, MOVIE_LISTS), "movie_id", "left"
    )
    return export_csv(
        spark, denormalized, resolve_output_folder(spark, output_dir)
    ).read()


def _build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows without registering the ``rental_detail`` view."""
    tables = open_tables(spark, data_dir)
    return query(
        tables,
        build_view_definitions(tables["movie_rental"], tables)["rental_detail_keyed"],
    ).drop("rental_id")


def _get_relinked_movie_details(
    tables: Namespace, appends: Mapping[str, DataFrame], previous_details: DataFrame
) -> DataFrame:
    """Return the details and ``action`` of each movie that gains a link when ``appends`` is applied to the catalog."""
    relinked_ids = union_all(
        appends[list_col.bridge.name].select("movie_id") for list_col in MOVIE_LISTS
    )
    catalog = {}
    for spec in CATALOG_SCHEMA:
        df = (
            tables[spec.name].unionByName(appends[spec.name])
            if spec.name in appends
            else tables[spec.name]
        )
        catalog[spec.name] = (
            df.join(relinked_ids, "movie_id", "left_semi")
            if "movie_id" in spec.columns
            else df
        )
    previously_reported = previous_details.select(
        "movie_id", lit("changed").alias("action")
    )
    return (
        build_movie_details(catalog)
        .join(previously_reported, "movie_id", "left")
        .fillna("added", ["action"])
    )
