"""Jobs that update and audit the imported ``customers`` table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tablewright.functions.casts import is_parse_failure, parse_integer
from tablewright.operators import change_feed
from tablewright.operators.audit import (
    LOG_COLUMNS,
    read_audit_log,
    apply_audited_batches,
    apply_mutation,
    chain_mutations,
    build_log_spec,
    enable_audit,
)
from tablewright.operators.constraints import REASON, apply_defaults, flag_invalid_rows
from tablewright.operators.csv_import import reimport_csv
from tablewright.operators.csv_load import leading_columns, stage_csv_like, upsert_csv
from tablewright.operators.file_register import register_file_outcomes
from tablewright.operators.loading import quarantine_rows, quarantine_table_name
from tablewright.operators.mutations import (
    Mutation,
    delete_where,
    insert_rows,
    infer_operation,
)
from tablewright.operators.serial import assign_serial, next_serial
from tablewright.operators.skew import repeat_rows
from tablewright.operators.writes import update_rows
from tablewright.plans.tables import (
    CUSTOMER_AUDIT_LOG,
    CUSTOMERS,
    RENTAL_CUSTOMER,
    open_output,
    open_tables,
)
from tablewright.session import labelled_union, union_all
from tablewright.sources.namespace import Namespace, CommitSpec
from tablewright.sources.scratch import short_lived_scratch

KEY, *DETAILS = CUSTOMERS.columns
BUSINESS_SEGMENT = {"segment": "'Business'"}

_MERGED_WITHOUT_ID = "merged_changes_without_id"
_BACKFILLED = "backfilled_customers"


def upsert_customer_files(
    spark: SparkSession,
    data_dir: str,
    path: str,
    output_dir: str | None = None,
    by_name: bool = False,
) -> DataFrame:
    """Upsert a CSV file or a folder of CSV files into ``customers`` and return the table."""
    tables = open_tables(spark, data_dir, output_dir)
    upsert_csv(tables, "customers", path, KEY, by_name)
    return tables["customers"]


def import_then_upsert(
    spark: SparkSession,
    initial_path: str,
    incremental_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run an unaudited initial load of ``customers``, then upsert the incremental files with auditing.

    Returns the audit log. Reruns skip the initial load and any files already applied.
    """
    tables = open_output(spark, output_dir)
    if "customers" not in tables:
        with short_lived_scratch(spark):
            staged_df, outcomes = stage_csv_like(
                spark, initial_path, CUSTOMERS, leading_columns
            )
            initial_commit = CommitSpec(
                replace={"customers": staged_df.drop("file_name")}, declare=(CUSTOMERS,)
            )
            tables.commit(initial_commit | register_file_outcomes(spark, outcomes))
    upsert_csv(tables, "customers", incremental_path, KEY, audit=True)
    return read_audit_log(tables, "customers").select(
        "file_name", "operation", "old_data", "new_data"
    )


def reimport_customers(
    spark: SparkSession,
    data_dir: str,
    paths: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``customers`` with each file in order, appending the changes to ``customer_audit_log``.

    Returns the new audit entries, with the source folder name in a leading ``folder`` column. Rejected files
    produce no entries.
    """
    tables = open_tables(spark, data_dir, output_dir)

    def reimport_file(path: str) -> DataFrame:
        audit_df, outcome = reimport_csv(
            tables, "customers", path, KEY, CUSTOMER_AUDIT_LOG
        )
        return audit_df.select(
            lit(outcome.file.folder.rpartition("/")[2]).alias("folder"), *LOG_COLUMNS
        )

    return union_all(map(reimport_file, paths))


def audit_insert_and_delete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delete_if: str = "age = '53'",
) -> DataFrame:
    """Insert feed upserts with a null id, delete customers matching a SQL predicate, and return the audit log."""
    tables = open_tables(spark, data_dir, output_dir)
    inserted = insert_rows(
        tables["customers"],
        _filter_upserts_without_id(tables["customer_feed"]).select(*DETAILS),
        CUSTOMERS,
    )
    deleted = delete_where(inserted.table, expr(delete_if))
    tables.commit(
        apply_mutation(
            tables, "customers", chain_mutations(inserted, deleted), audit=True
        )
    )
    return read_audit_log(tables, "customers").select(*LOG_COLUMNS)


def audit_customer_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each feed batch atomically, in order, and return the audit log of all affected rows."""
    tables = open_tables(spark, data_dir, output_dir)
    tables.commit(
        apply_audited_batches(tables, "customers", tables["customer_feed"], KEY)
    )
    return read_audit_log(tables, "customers").select(
        "change_id", "batch_no", *LOG_COLUMNS
    )


def preview_upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each feed batch against the current ``customers`` table."""
    tables = open_tables(spark, data_dir)
    return change_feed.preview_batches(
        tables["customers"], tables["customer_feed"], KEY
    )


def merge_latest_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest change per customer from the feed backlog into ``customers`` and return the table.

    Merging a keyed change is idempotent. Upserts without an id are tracked, so rerunning on the same or an
    extended feed does not insert duplicates.
    """
    tables = open_tables(spark, data_dir, output_dir)
    tables.commit(_build_backlog_merge(tables))
    return tables["customers"]


def audit_every_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    update_if: str = "age = '53'",
    assignments: Mapping[str, str] = BUSINESS_SEGMENT,
) -> DataFrame:
    """Enable auditing on ``customers``, then merge the backlog, update by a SQL predicate, and backfill missing ids.

    All three writes are audited without requesting it explicitly. Returns their entries, labelled by ``statement``.
    """
    tables = open_tables(spark, data_dir, output_dir)
    enable_audit(tables, "customers")
    update_exprs = {column: expr(value) for column, value in assignments.items()}
    statements = {
        "merge": lambda: _build_backlog_merge(tables),
        "update": lambda: update_rows(
            tables, "customers", expr(update_if), update_exprs
        ),
        "backfill": lambda: _build_id_backfill(tables),
    }
    logs = {
        name: tables.commit(build())[build_log_spec("customers").name]
        for name, build in statements.items()
    }
    return labelled_union(
        "statement",
        {name: log.read(spark).select(*LOG_COLUMNS) for name, log in logs.items()},
    )


def cast_customers_to_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the string-typed customers to the declared schema as ``typed_customers``, quarantining invalid rows."""
    tables = open_tables(spark, data_dir, output_dir)
    age = parse_integer(col("age"), "int")
    flagged_df = flag_invalid_rows(
        apply_defaults(tables["customers"], RENTAL_CUSTOMER), RENTAL_CUSTOMER, tables
    ).withColumn(
        REASON, coalesce(REASON, when(is_parse_failure(col("age"), age), "bad_age"))
    )
    typed_df = (
        flagged_df.filter(isnull(REASON))
        .withColumn("age", age)
        .select(*RENTAL_CUSTOMER.columns)
    )
    invalid_df = flagged_df.filter(isnotnull(REASON)).select(*CUSTOMERS.columns, REASON)
    tables.commit(
        CommitSpec(
            replace={
                "typed_customers": typed_df,
                quarantine_table_name("typed_customers"): invalid_df,
            }
        )
    )
    return tables["typed_customers"]


def backfill_customer_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign serial ids to existing and feed customers with a null id, so later changes can match them by key.

    Existing rows are numbered first, sorted by column values, followed by feed rows in feed order. The rows are
    appended to ``backfilled_customers``, which is returned. Feed rows already inserted by this job or a merge
    are skipped.
    """
    tables = open_tables(spark, data_dir, output_dir)
    tables.commit(_build_id_backfill(tables))
    return tables[_BACKFILLED]


def _build_backlog_merge(tables: Namespace) -> CommitSpec:
    feed_df = _exclude_backfilled_rows(tables)
    merge_commit = apply_mutation(
        tables, "customers", change_feed.merge_latest(tables["customers"], feed_df, KEY)
    )
    state_commit = CommitSpec(
        append={
            _MERGED_WITHOUT_ID: _filter_upserts_without_id(feed_df).select("change_id")
        }
    )
    return (
        merge_commit
        | state_commit
        | quarantine_rows(
            tables, "customer_feed", change_feed.find_invalid_op_rows(feed_df)
        )
    )


def _build_id_backfill(tables: Namespace) -> CommitSpec:
    customers_df = tables["customers"]
    # Number duplicate rows so that sorting a large group of identical rows can be spread across tasks.
    null_id_df = repeat_rows(
        customers_df.filter(isnull(KEY)).groupBy(*DETAILS).count(),
        "count",
        copy_no="copy_no",
    )
    backfilled_df = assign_serial(
        null_id_df.unionByName(
            _filter_upserts_without_id(_exclude_backfilled_rows(tables)).drop(
                KEY, "op"
            ),
            allowMissingColumns=True,
        ),
        KEY,
        [*change_feed.FEED_ORDER, *DETAILS, "copy_no"],
        next_serial(
            customers_df.select(KEY).union(tables["customer_feed"].select(KEY)), KEY
        ),
    ).select(KEY, "change_id", *DETAILS)
    updated_df = customers_df.filter(isnotnull(KEY)).unionByName(
        backfilled_df.drop("change_id")
    )
    new_row = struct(*CUSTOMERS.columns)
    old_row = when(
        isnull("change_id"), new_row.withField(KEY, lit(None).cast("bigint"))
    )
    changes_df = backfilled_df.select(
        infer_operation(old_row, new_row).alias("operation"),
        old_row.alias("old"),
        new_row.alias("new"),
        "change_id",
    )
    return apply_mutation(
        tables, "customers", Mutation(updated_df, changes_df)
    ) | CommitSpec(append={_BACKFILLED: backfilled_df})


def _exclude_backfilled_rows(tables: Namespace) -> DataFrame:
    """Return the feed, excluding null-id rows already inserted into ``customers`` by a merge or backfill."""
    feed_df = tables["customer_feed"]
    for state_table in filter(tables.__contains__, (_MERGED_WITHOUT_ID, _BACKFILLED)):
        feed_df = feed_df.join(tables[state_table], "change_id", "left_anti")
    return feed_df


def _filter_upserts_without_id(feed_df: DataFrame) -> DataFrame:
    return feed_df.filter(isnull(KEY) & (col("op") == "upsert"))
