"""Streaming jobs that apply a change feed of upserts and deletes to ``customers``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.audit import (
    apply_audited_batches,
    get_batch_table_name,
    find_late_changes,
)
from tablewright.operators.change_feed import (
    FEED_ORDER,
    find_invalid_op_rows,
    has_valid_op,
)
from tablewright.operators.constraints import REASON
from tablewright.operators.csv_load import ValidatedFiles, all_columns
from tablewright.operators.file_register import register_file_outcomes
from tablewright.operators.loading import quarantine_table_name
from tablewright.operators.versioned import DELETED, VersionedTable
from tablewright.plans.tables import CUSTOMER_FEED, CUSTOMERS, open_tables, source_path
from tablewright.sources.csv_staging import FILE_NO
from tablewright.sources.files import File, FileSystem
from tablewright.sources.namespace import Namespace, CommitSpec
from tablewright.sources.scratch import store
from tablewright.streaming.arrivals import (
    CATCH_UP,
    TriggerConfig,
    read_parquet_stream,
    start_file_job,
    start_job,
)

BATCH_CLOSED = "batch_closed"
LIVE_CUSTOMERS = VersionedTable(
    "live_customers", key="customer_id", order_by=FEED_ORDER
)


def start_customer_audit(
    tables: Namespace, inbox: str, pace: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Start a stream that applies CSV change files from ``inbox`` to ``customers`` and appends to its audit log.

    Files use the change feed schema. A batch can span files, so ``pace.max_files`` is ignored: all pending files are
    processed together and applied in batch number order. Deliver all files for a batch atomically, e.g. by renaming
    their directory. Rows that arrive after their batch has been processed go to ``customers_batches_quarantine``,
    and their file is marked ``batch_closed`` in the file register.
    """
    inbox = FileSystem(tables.spark, inbox).qualified(inbox)

    def build_commit(new_files: list[File]) -> CommitSpec:
        files = ValidatedFiles(tables.spark, new_files, CUSTOMER_FEED, all_columns)
        feed_df = store(files.rows().select(*CUSTOMER_FEED.columns, FILE_NO))
        update = apply_audited_batches(tables, "customers", feed_df, "customer_id")
        late_df = find_late_changes(tables, "customers", feed_df).withColumn(
            REASON, lit(BATCH_CLOSED)
        )
        if not late_df.isEmpty():
            files.reject(
                late_df.select(col(FILE_NO).alias("statement"), REASON).distinct()
            )
            update |= CommitSpec(
                append={
                    quarantine_table_name(
                        get_batch_table_name("customers")
                    ): late_df.drop(FILE_NO)
                }
            )
        return update | register_file_outcomes(tables.spark, files.outcomes(), inbox)

    return start_file_job(
        "customer_audit", inbox, tables, build_commit, replace(pace, max_files=None)
    )


def start_customer_upserts(
    tables: Namespace, inbox: str, pace: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Merge the change feed into ``LIVE_CUSTOMERS``, seeded from ``customers``. Changes may arrive out of order."""
    if LIVE_CUSTOMERS.name not in tables:
        tables.commit(
            LIVE_CUSTOMERS.start_from(
                tables, "customers", CUSTOMER_FEED.only(*FEED_ORDER).ddl
            )
        )

    def build_commit(batch_df: DataFrame, _: int) -> CommitSpec:
        changes_df = batch_df.filter(has_valid_op())
        versions_df = changes_df.select(
            *CUSTOMERS.columns, *FEED_ORDER, (col("op") == "delete").alias(DELETED)
        )
        quarantine_update = CommitSpec(
            append={
                quarantine_table_name(CUSTOMER_FEED.name): find_invalid_op_rows(
                    batch_df
                )
            }
        )
        return LIVE_CUSTOMERS.merge(tables, versions_df) | quarantine_update

    stream_df = read_parquet_stream(tables.spark, inbox, CUSTOMER_FEED, pace)
    return start_job("customer_upserts", stream_df, tables, build_commit, pace)


def stream_customer_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available changes in ``data_dir`` and return each current customer with its latest change ID."""
    tables = open_tables(spark, data_dir, output_dir)
    start_customer_upserts(
        tables, source_path(data_dir, CUSTOMER_FEED)
    ).awaitTermination()
    return LIVE_CUSTOMERS.current(tables).drop("batch_no")
