"""Jobs that replay, analyze and maintain ``customer_audit_log``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from tablewright.operators.history import AuditTrail
from tablewright.plans.tables import CUSTOMERS, open_tables
from tablewright.sources.namespace import Namespace, CommitSpec


def replay_audit_log_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Rebuild a snapshot of the logged customers just before ``moment``, using only the audit log."""
    return _get_audit_trail(open_tables(spark, data_dir)).as_of(moment)


def roll_back_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    moment: datetime = datetime(2025, 10, 1),
) -> DataFrame:
    """Write and return ``restored_customers``, rolling back all changes logged at or after ``moment``."""
    tables = open_tables(spark, data_dir, output_dir)
    tables.commit(
        CommitSpec(
            replace={
                "restored_customers": _get_audit_trail(tables).roll_back(
                    tables["customers"], moment
                )
            }
        )
    )
    return tables["restored_customers"]


def customer_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``customer_history``: one row per customer version with its validity period (SCD Type 2)."""
    tables = open_tables(spark, data_dir, output_dir)
    tables.commit(
        CommitSpec(replace={"customer_history": _get_audit_trail(tables).versions()})
    )
    return tables["customer_history"]


def compact_audit_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``customer_net_changes``: one net change per customer and month, partitioned by month."""
    tables = open_tables(spark, data_dir, output_dir)
    table_name = "customer_net_changes"
    net_changes = _get_audit_trail(tables).net_changes(
        trunc(col("date_time").cast("date"), "month"), "month_start"
    )
    tables.commit(
        CommitSpec(
            replace={
                table_name: tables.write(
                    table_name, net_changes, subfolders={"month": col("month_start")}
                )
            }
        )
    )
    return tables[table_name]


def redact_deleted_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    moment: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Write and return ``redacted_audit_log``, redacting the details of customers deleted before ``moment``."""
    tables = open_tables(spark, data_dir, output_dir)
    tables.commit(
        CommitSpec(
            replace={"redacted_audit_log": _get_audit_trail(tables).redacted(moment)}
        )
    )
    return tables["redacted_audit_log"]


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per changed field in each logged update."""
    return _get_audit_trail(open_tables(spark, data_dir)).field_changes()


def find_audit_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unaudited changes by finding entries whose before image differs from the previous after image."""
    return _get_audit_trail(open_tables(spark, data_dir)).chain_breaks()


def reconcile_log_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose state in the table does not match the audit log."""
    tables = open_tables(spark, data_dir)
    return _get_audit_trail(tables).reconcile(tables["customers"])


def summarize_audit_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the operations in each logged transaction, including no-op updates."""
    return (
        _get_audit_trail(open_tables(spark, data_dir))
        .transactions()
        .withColumnRenamed("keys_touched", "customers_touched")
    )


def trace_customer_renumbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged customer ID change to the final ID."""
    return _get_audit_trail(open_tables(spark, data_dir)).renumberings()


def _get_audit_trail(tables: Namespace) -> AuditTrail:
    return AuditTrail(tables["customer_audit_log"], CUSTOMERS, "customer_id")
