"""Streaming jobs that consume the audit log. Entries may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.history import AuditTrail
from tablewright.operators.loading import filter_to_incoming_range
from tablewright.operators.versioned import DELETED, VersionedTable, get_latest_per_key
from tablewright.plans.tables import (
    CUSTOMER_AUDIT_LOG,
    CUSTOMER_DETAILS,
    CUSTOMERS,
    open_output,
    source_path,
)
from tablewright.schema import Field, TableSpec
from tablewright.sources.namespace import Namespace, CommitSpec
from tablewright.sources.scratch import checkpoint
from tablewright.streaming.arrivals import (
    CATCH_UP,
    TriggerConfig,
    read_parquet_stream,
    start_job,
)

REPLICA = VersionedTable(
    "customer_replica", key="customer_id", order_by=("last_log_id",)
)
_REPLICA_VERSIONS = TableSpec(
    REPLICA.name,
    (*CUSTOMERS.fields, Field("last_log_id", "bigint"), Field(DELETED, "boolean")),
)

DAILY_ACTIVITY = TableSpec(
    "daily_activity",
    (
        Field("log_date", "date"),
        Field("operation"),
        Field("entries", "bigint"),
        Field("transactions", "bigint"),
        Field("last_log_id", "bigint"),
    ),
)
_SEEN_TRANSACTIONS = TableSpec(
    "seen_transactions", (Field("date_time", "timestamp_ntz"), Field("operation"))
)


def start_audit_replica(
    tables: Namespace, inbox: str, pace: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Start a stream that merges each customer's latest audit entry, by ``log_id``, into ``REPLICA``."""
    tables.create_missing(_REPLICA_VERSIONS)

    def build_commit(batch_df: DataFrame, _: int) -> CommitSpec:
        changes_df = (
            AuditTrail(batch_df, CUSTOMERS, REPLICA.key)
            .touches()
            .select(REPLICA.key, "log_id", "after")
        )
        versions_df = get_latest_per_key(changes_df, REPLICA.key, ["log_id"]).select(
            REPLICA.key,
            *(f"after.{field.name}" for field in CUSTOMER_DETAILS),
            col("log_id").alias("last_log_id"),
            isnull("after").alias(DELETED),
        )
        return REPLICA.merge(tables, versions_df)

    stream_df = read_parquet_stream(tables.spark, inbox, CUSTOMER_AUDIT_LOG, pace)
    return start_job("audit_replica", stream_df, tables, build_commit, pace)


def stream_audit_replica(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available audit entries in ``data_dir`` into an empty replica and return the replica."""
    tables = open_output(spark, output_dir)
    start_audit_replica(
        tables, source_path(data_dir, CUSTOMER_AUDIT_LOG)
    ).awaitTermination()
    return REPLICA.current(tables)


def start_audit_activity(
    tables: Namespace, inbox: str, pace: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Maintain entry counts, transaction counts and the latest log ID per day and operation in ``daily_activity``.

    A transaction can span micro-batches, so seen transactions are also persisted to avoid double counting.
    """
    tables.create_missing(DAILY_ACTIVITY)
    transaction_keys = _SEEN_TRANSACTIONS.columns
    seen_table = _SEEN_TRANSACTIONS.name

    def build_commit(batch_df: DataFrame, _: int) -> CommitSpec:
        transactions_df = checkpoint(
            batch_df.groupBy(*transaction_keys).agg(
                count("*").alias("entries"), F.max("log_id").alias("last_log_id")
            )
        )
        new_keys_df = transactions_df.select(*transaction_keys)
        if seen_table in tables:
            new_keys_df = new_keys_df.join(
                filter_to_incoming_range(
                    tables[seen_table], transactions_df, "date_time"
                ),
                transaction_keys,
                "left_anti",
            )
        increments_df = transactions_df.unionByName(
            new_keys_df.withColumn("transactions", lit(1)), allowMissingColumns=True
        )
        daily_df = (
            increments_df.withColumn("log_date", col("date_time").cast("date"))
            .select(*DAILY_ACTIVITY.columns)
            .unionByName(tables[DAILY_ACTIVITY.name])
            .groupBy("log_date", "operation")
            .agg(F.sum("entries"), F.sum("transactions"), F.max("last_log_id"))
        )
        return CommitSpec(
            replace={DAILY_ACTIVITY.name: daily_df.toDF(*DAILY_ACTIVITY.columns)},
            append={seen_table: new_keys_df},
        )

    stream_df = read_parquet_stream(
        tables.spark, inbox, CUSTOMER_AUDIT_LOG.only("log_id", *transaction_keys), pace
    )
    return start_job("audit_activity", stream_df, tables, build_commit, pace)


def stream_audit_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available audit entries in ``data_dir`` and return counts per day and operation."""
    tables = open_output(spark, output_dir)
    start_audit_activity(
        tables, source_path(data_dir, CUSTOMER_AUDIT_LOG)
    ).awaitTermination()
    return tables[DAILY_ACTIVITY.name]
