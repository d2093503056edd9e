"""Streaming normalization of flat catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.normalize import (
    ListColumn,
    union_links,
    next_dimension_id,
    load_small_list_batch,
)
from tablewright.plans.tables import (
    MOVIE_LISTS,
    STAGING_MOVIE,
    open_output,
    source_path,
)
from tablewright.session import run_concurrently
from tablewright.sources.namespace import Namespace, CommitSpec
from tablewright.streaming.arrivals import (
    CATCH_UP,
    TriggerConfig,
    read_parquet_stream,
    start_job,
)


def start_catalog_links(
    tables: Namespace, inbox: str, pace: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Incrementally load the genre and director dimension and bridge tables. Surrogate keys never change."""
    tables.create_missing(
        *(
            spec
            for list_col in MOVIE_LISTS
            for spec in (list_col.dimension, list_col.bridge)
        )
    )
    # This job is the only writer while it runs, so look up the next IDs once and increment them in memory.
    next_ids = {
        list_col: next_dimension_id(
            tables[list_col.dimension.name], tables[list_col.bridge.name], list_col
        )
        for list_col in MOVIE_LISTS
    }

    def load_list_column(batch_df: DataFrame, list_col: ListColumn) -> CommitSpec:
        update = load_small_list_batch(tables, batch_df, list_col, next_ids[list_col])
        next_ids[list_col] += (
            update.append[list_col.dimension.name].read(tables.spark).count()
        )
        return update

    def build_commit(batch_df: DataFrame, _: int) -> CommitSpec:
        return CommitSpec.combining(
            run_concurrently(
                tables.spark,
                lambda list_col: load_list_column(batch_df, list_col),
                MOVIE_LISTS,
            )
        )

    stream_df = read_parquet_stream(
        tables.spark, inbox, STAGING_MOVIE.only("movie_id", "genre", "director"), pace
    )
    return start_job("catalog_links", stream_df, tables, build_commit, pace)


def stream_catalog_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available flat catalog rows in ``data_dir`` into empty tables and return the links."""
    tables = open_output(spark, output_dir)
    start_catalog_links(tables, source_path(data_dir, STAGING_MOVIE)).awaitTermination()
    return union_links(tables, MOVIE_LISTS)
