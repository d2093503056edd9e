"""Streaming jobs for rentals. Each rental is counted once, regardless of late arrivals or duplicates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.constraints import (
    REASON,
    find_hot_foreign_keys,
    flag_invalid_rows,
)
from tablewright.operators.file_register import LOADED
from tablewright.operators.loading import quarantine_table_name, filter_new_rows
from tablewright.operators.skew import estimate_task_count
from tablewright.plans.report import enrich_rentals, build_movie_details
from tablewright.plans.tables import MOVIE_RENTAL, open_output, open_tables, source_path
from tablewright.schema import Field, TableSpec
from tablewright.session import union_all
from tablewright.sources.csv_export import CsvExport
from tablewright.sources.namespace import Namespace, CommitSpec
from tablewright.sources.scratch import store
from tablewright.streaming.arrivals import (
    CATCH_UP,
    TriggerConfig,
    read_parquet_stream,
    start_job,
)

DAILY_OUTCOMES = TableSpec(
    "daily_outcomes",
    (Field("rental_date", "date"), Field("outcome"), Field("rentals", "bigint")),
)
SEEN_RENTALS = "seen_rentals"


def start_rental_validation(
    tables: Namespace,
    inbox: str,
    parent_tables: Mapping[str, DataFrame],
    pace: TriggerConfig = CATCH_UP,
) -> StreamingQuery:
    """Append valid incoming rentals to ``movie_rental``, quarantine invalid ones, and maintain daily counts of both."""
    spark = tables.spark
    target_table = MOVIE_RENTAL.name
    quarantine_table = quarantine_table_name(MOVIE_RENTAL.name)
    tables.create_missing(DAILY_OUTCOMES)

    def build_commit(batch_df: DataFrame, _: int) -> CommitSpec:
        new_df = filter_new_rows(
            tables, [target_table, quarantine_table], batch_df, "rental_id"
        )
        hot_keys = find_hot_foreign_keys(batch_df, MOVIE_RENTAL, parent_tables)
        num_tasks = estimate_task_count(spark, batch_df.count())
        flagged_df = flag_invalid_rows(
            new_df, MOVIE_RENTAL, parent_tables, hot_keys, num_tasks
        )
        valid, rejected = tables.write_split(target_table, flagged_df, REASON)
        outcome_dfs = (
            valid.read(spark).withColumn(REASON, lit(LOADED)),
            rejected.read(spark),
        )
        increments_df = union_all(outcome_dfs).select(
            "rental_date", col(REASON).alias("outcome"), lit(1).alias("rentals")
        )
        daily_groups = (
            tables[DAILY_OUTCOMES.name]
            .unionByName(increments_df)
            .groupBy("rental_date", "outcome")
        )
        counts_df = daily_groups.agg(F.sum("rentals").alias("rentals"))
        return CommitSpec(
            replace={DAILY_OUTCOMES.name: counts_df},
            append={target_table: valid, quarantine_table: rejected},
        )

    return start_job(
        "rental_validation",
        read_parquet_stream(spark, inbox, MOVIE_RENTAL, pace),
        tables,
        build_commit,
        pace,
    )


def stream_rental_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream and validate all available rentals in ``data_dir`` and return counts per day and outcome."""
    source = open_tables(spark, data_dir)
    tables = open_output(spark, output_dir)
    start_rental_validation(
        tables, source_path(data_dir, MOVIE_RENTAL), source
    ).awaitTermination()
    return tables[DAILY_OUTCOMES.name]


def get_report_export(tables: Namespace) -> CsvExport:
    """Return the CSV export written by ``start_rental_detail``."""
    return CsvExport(tables.spark, f"{tables.root}/rental_detail_csv")


def start_rental_detail(
    tables: Namespace,
    inbox: str,
    lookup_tables: Mapping[str, DataFrame],
    pace: TriggerConfig = CATCH_UP,
) -> StreamingQuery:
    """Enrich incoming rentals with customer and catalog data from ``lookup_tables`` and add them to the report export.

    Each micro-batch is written to the ``batch=<id>`` partition. Replays are idempotent: a replayed batch selects
    the same new rentals and overwrites only its own partition.
    """
    movie_details_df = store(build_movie_details(lookup_tables))
    customers_df = lookup_tables["rental_customer"]
    export = get_report_export(tables)
    input_spec = MOVIE_RENTAL.only(
        "rental_id", "customer_id", "movie_id", "rental_date"
    )

    def export_batch(rentals_df: DataFrame, batch_id: int) -> None:
        enriched_df = enrich_rentals(
            rentals_df, customers_df, movie_details_df
        ).withColumn("batch", lit(str(batch_id)))
        export.replace_by("batch", enriched_df, only=[str(batch_id)])

    def build_commit(batch_df: DataFrame, batch_id: int) -> CommitSpec:
        new_rentals = tables.write(
            SEEN_RENTALS, filter_new_rows(tables, [SEEN_RENTALS], batch_df, "rental_id")
        )
        export_batch(new_rentals.read(tables.spark), batch_id)
        return CommitSpec(append={SEEN_RENTALS: new_rentals})

    if not export.exists:
        export_batch(
            tables.read_or_empty(input_spec).select(*input_spec.columns).limit(0), 0
        )
    return start_job(
        "rental_detail",
        read_parquet_stream(tables.spark, inbox, input_spec, pace),
        tables,
        build_commit,
        pace,
    )


def stream_rental_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available rentals in ``data_dir`` into the report export and return its contents."""
    source = open_tables(spark, data_dir)
    tables = open_output(spark, output_dir)
    start_rental_detail(
        tables, source_path(data_dir, MOVIE_RENTAL), source
    ).awaitTermination()
    return get_report_export(tables).read().drop("batch")
