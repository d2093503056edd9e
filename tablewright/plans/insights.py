"""Analytics queries over the normalized tables. Duplicate rental rows are always counted once."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnull,
    lit,
    row_number,
    trunc,
)

from tablewright.functions.text import concat_sorted
from tablewright.operators.normalize import ListColumn, resolve_link_names
from tablewright.operators.skew import (
    Lookup,
    distinct_rows,
    find_hot_keys,
    lookup_join,
    repartition_by_keys,
    estimate_task_count,
)
from tablewright.plans.tables import DIRECTORS, GENRES, open_tables


def overdue_rentals(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """List unreturned rentals that are past due on ``as_of``, with the customer's contact details."""
    tables = open_tables(spark, data_dir)
    is_outstanding = col("status").isin("rented", "late") & isnull("return_date")
    overdue_df = tables["movie_rental"].filter(
        is_outstanding & (col("due_date") < as_of)
    )
    contacts_df = tables["rental_customer"].select(
        "customer_id", "customer_name", "phone", "email"
    )
    enriched_df = lookup_join(
        overdue_df.select(
            "rental_id", "customer_id", "movie_id", "due_date"
        ).distinct(),
        Lookup(contacts_df, "customer_id", "left"),
        Lookup(tables["movie"].select("movie_id", "title"), "movie_id", "left"),
        hot=find_hot_keys(overdue_df, "customer_id", "movie_id"),
    )
    days_overdue = datediff(lit(as_of), "due_date").alias("days_overdue")
    return enriched_df.select(
        "rental_id", *contacts_df.columns, "title", "due_date", days_overdue
    )


def monthly_rentals_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late and lost rentals and distinct customers per month and genre."""
    tables = open_tables(spark, data_dir)
    dated_df = tables["movie_rental"].filter("rental_date is not null")
    rentals_df = dated_df.select(
        "rental_id",
        "customer_id",
        "movie_id",
        trunc("rental_date", "month").alias("month_start"),
        _has_status("late"),
        _has_status("lost"),
    )
    genre_lookup = Lookup(_names(tables, GENRES), "movie_id")
    num_tasks = estimate_task_count(spark, dated_df.count())
    enriched_df = lookup_join(
        distinct_rows(rentals_df, num_tasks),
        genre_lookup,
        hot=find_hot_keys(dated_df, "movie_id"),
        tasks=num_tasks,
    )
    # Repartition on these three columns because the distinct customer count groups by them first.
    return (
        repartition_by_keys(
            enriched_df, ["month_start", "genre_name", "customer_id"], num_tasks
        )
        .groupBy("month_start", "genre_name")
        .agg(
            count("*").alias("rentals"),
            count_if("late").alias("late_rentals"),
            count_if("lost").alias("lost_rentals"),
            count_distinct("customer_id").alias("customers"),
        )
    )


def top_directors_per_genre(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` directors in each genre, ranked by rental count.

    Rentals are pre-aggregated per movie before joining either bridge table, and Spark applies the per-genre top-N
    limit within each task before the window shuffle.
    """
    tables = open_tables(spark, data_dir)
    rental_counts_df = (
        tables["movie_rental"]
        .groupBy("movie_id")
        .agg(count_distinct("rental_id").alias("rentals"))
    )
    rank_window = Window.partitionBy("genre_name").orderBy(
        desc("rentals"), "director_name"
    )
    return (
        rental_counts_df.join(_names(tables, GENRES), "movie_id")
        .join(_names(tables, DIRECTORS), "movie_id")
        .groupBy("genre_name", "director_name")
        .agg(F.sum("rentals").alias("rentals"), count("*").alias("movies"))
        .select(
            "genre_name",
            row_number().over(rank_window).alias("place"),
            "director_name",
            "rentals",
            "movies",
        )
        .filter(col("place") <= places)
    )


def customer_rental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's rentals and list the genres that they have rented."""
    tables = open_tables(spark, data_dir)
    rentals_df = tables["movie_rental"].filter("customer_id is not null")
    totals_df = (
        rentals_df.select(
            "rental_id", "customer_id", "movie_id", "rental_date", _has_status("late")
        )
        .distinct()
        .groupBy("customer_id")
        .agg(
            count("*").alias("rentals"),
            count_if("late").alias("late_rentals"),
            count_distinct("movie_id").alias("movies"),
            F.min("rental_date").alias("first_rental"),
            F.max("rental_date").alias("last_rental"),
        )
    )
    genres_df = (
        lookup_join(
            rentals_df.select("customer_id", "movie_id"),
            Lookup(_names(tables, GENRES), "movie_id"),
        )
        .select("customer_id", "genre_name")
        .distinct()
        .groupBy("customer_id")
        .agg(concat_sorted("genre_name").alias("genres"))
    )
    customers_df = tables["rental_customer"].select("customer_id")
    summary_df = customers_df.join(totals_df, "customer_id", "left").join(
        genres_df, "customer_id", "left"
    )
    return summary_df.fillna(0, ["rentals", "late_rentals", "movies"])


def _names(tables: Mapping[str, DataFrame], list_column: ListColumn) -> DataFrame:
    """Return the distinct dimension names per movie, deduplicating names linked under multiple ids."""
    links_df = resolve_link_names(
        tables[list_column.bridge.name], tables[list_column.dimension.name], list_column
    )
    # Repartition by movie_id first so that deduplication and a downstream join share one shuffle.
    return links_df.drop(list_column.id).repartition("movie_id").distinct()


def _has_status(status: str) -> Column:
    return (col("status") == status).alias(status)
