"""Write the audit log: one entry with JSON before and after images for every row that a statement affects."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_add

from tablewright.functions.images import to_row_image
from tablewright.operators.change_feed import apply_batches, validate_batches
from tablewright.operators.constraints import apply_defaults
from tablewright.operators.mutations import Mutation, insert_select, replace_all
from tablewright.operators.serial import assign_serial_by_group, next_serial
from tablewright.operators.skew import Lookup, broadcast_or_salt
from tablewright.operators.versioned import split_files_by_keys
from tablewright.schema import Field, TableSpec
from tablewright.session import union_all
from tablewright.sources.namespace import Namespace, StoredTable, CommitSpec

ENTRY_FIELDS = (
    Field("log_id", "bigint", serial=True),
    Field("operation"),
    Field("old_data"),
    Field("new_data"),
    Field("date_time", "timestamp_ntz"),
)
# Lineage columns, null where not applicable. Every log includes all of them so that any job can append to it.
ORIGIN_FIELDS = (
    Field("batch_no", "int"),
    Field("change_id", "bigint"),
    Field("file_name"),
)
LOG_COLUMNS = [field.name for field in ENTRY_FIELDS]


def build_log_spec(table: str) -> TableSpec:
    return TableSpec(
        f"{table}_audit_log", ENTRY_FIELDS + ORIGIN_FIELDS, primary_key=("log_id",)
    )


def read_audit_log(namespace: Namespace, table: str) -> DataFrame:
    """Read a table's audit log, or return an empty DataFrame if it has none."""
    return namespace.read_or_empty(build_log_spec(table))


def get_batch_table_name(table: str) -> str:
    """Return the name of the table that records whether each processed change batch was accepted."""
    return f"{table}_batches"


def chain_mutations(*mutations: Mutation) -> Mutation:
    """Combine mutations, each applied to the result of the previous one, numbering them in ``statement``."""
    changes = (
        mutation.changes.withColumn("statement", lit(index))
        for index, mutation in enumerate(mutations)
    )
    return Mutation(mutations[-1].table, union_all(changes))


def build_log_entries(changes: DataFrame, first_id: int = 1) -> DataFrame:
    """Build log entries from changes with a ``statement`` number, keeping extra columns after the log columns.

    ``log_id`` increases in statement order. Entries from one statement share a ``date_time``: the current time plus
    one microsecond per statement number, which keeps statement timestamps distinct and ordered.
    """
    images = changes.withColumns(
        {"old_data": to_row_image("old"), "new_data": to_row_image("new")}
    ).drop("old", "new")
    now = changes.sparkSession.sql("SELECT string(localtimestamp())").first()[0]
    date_time = timestamp_add(
        "microsecond", "statement", lit(now).cast("timestamp_ntz")
    )
    entries = assign_serial_by_group(
        images, "log_id", "statement", first_id
    ).withColumn("date_time", date_time)
    return entries.select(
        *LOG_COLUMNS, *entries.drop(*LOG_COLUMNS, "statement").columns
    )


def enable_audit(namespace: Namespace, table: str) -> None:
    """Create an empty audit log for a table if none exists. Once enabled, auditing stays on."""
    namespace.create_missing(build_log_spec(table))


def append_entries(
    namespace: Namespace, log_spec: TableSpec, changes: DataFrame
) -> CommitSpec:
    """Build a commit that appends changes to a log. Without a ``statement`` column, they count as one statement."""
    if "statement" not in changes.columns:
        changes = changes.withColumn("statement", lit(0))
    entries = apply_defaults(
        build_log_entries(changes, _next_log_id(namespace, log_spec)), log_spec
    )
    return CommitSpec(append={log_spec.name: entries.select(*log_spec.columns)})


def apply_mutation(
    namespace: Namespace, table: str, mutation: Mutation, audit: bool = False
) -> CommitSpec:
    """Build a commit that applies a mutation, logging it atomically if ``audit`` is set or the table has a log."""
    return CommitSpec(replace={table: mutation.table}) | _log_if_audited(
        namespace, table, mutation, audit
    )


def apply_append_mutation(
    namespace: Namespace, table: str, mutation: Mutation
) -> CommitSpec:
    """Like ``apply_mutation``, but for insert-only mutations, which do not need to rewrite the table."""
    return CommitSpec(append={table: mutation.inserted}) | _log_if_audited(
        namespace, table, mutation, audit=False
    )


class AuditedNamespace(Namespace):
    """A namespace that logs every commit to a table with auditing enabled.

    If a job does not supply its own log entries, they are derived: appended rows are logged as inserts, and a
    replacement is diffed against the existing rows.
    """

    def commit(self, update: CommitSpec) -> dict[str, StoredTable]:
        logs = {
            table: build_log_spec(table)
            for table in update.replace | update.append
            if table in self
        }
        unlogged = {
            table: log
            for table, log in logs.items()
            if log.name in self and log.name not in update.append
        }
        if unlogged:
            update = replace(
                update,
                replace=self.write_all(update.replace),
                append=self.write_all(update.append),
            )
        log_updates = [
            append_entries(self, log, self._mutation(table, update).changes)
            for table, log in unlogged.items()
        ]
        return super().commit(CommitSpec.combining([update, *log_updates]))

    def _mutation(self, table: str, update: CommitSpec) -> Mutation:
        if table in update.append:
            return insert_select(self[table], update.append[table].read(self.spark))
        old_spec = self.spec(table)
        new_df = update.replace[table].read(self.spark)
        new_spec = next(
            (spec for spec in update.declare if spec.name == table), old_spec
        )
        shared_keys = (
            key
            for key in old_spec.unique_keys
            if key in new_spec.unique_keys and set(key) <= set(new_df.columns)
        )
        return replace_all(self[table], new_df, next(shared_keys, ()))


def apply_audited_batches(
    namespace: Namespace, table: str, feed: DataFrame, key: str
) -> CommitSpec:
    """Validate the feed's new batches and build a commit that applies the accepted ones and logs their changes.

    The commit includes the validation results, which record rejected batches and make reruns idempotent. A rejected
    batch is never retried: resubmit the corrected batch under a new number. For a large table, only the files that
    contain a key from the feed are rewritten.
    """
    batch_table = get_batch_table_name(table)
    spark = namespace.spark
    batch_results = validate_batches(feed, key)
    if batch_table in namespace:
        batch_results = batch_results.join(
            namespace[batch_table], "batch_no", "left_anti"
        )
    stored_results = namespace.write(batch_table, batch_results)
    affected, unaffected_paths = split_files_by_keys(namespace, table, feed.select(key))
    mutation = apply_batches(
        affected.read(spark), feed, stored_results.read(spark), key
    )
    written = namespace.write_all(
        {table: mutation.table}
        | append_entries(namespace, build_log_spec(table), mutation.changes).append
    )
    updated_table = StoredTable(
        affected.ddl, unaffected_paths + written.pop(table).paths
    )
    return CommitSpec(
        replace={table: updated_table}, append={batch_table: stored_results, **written}
    )


def find_late_changes(namespace: Namespace, table: str, feed: DataFrame) -> DataFrame:
    """Return feed rows from batches that were already processed, which ``apply_audited_batches`` skips."""
    if get_batch_table_name(table) not in namespace:
        return feed.limit(0)
    processed_batches = Lookup(
        namespace[get_batch_table_name(table)].select("batch_no"),
        "batch_no",
        "left_semi",
    )
    return broadcast_or_salt(feed, processed_batches).select(*feed.columns)


def _log_if_audited(
    namespace: Namespace, table: str, mutation: Mutation, audit: bool
) -> CommitSpec:
    log_spec = build_log_spec(table)
    return (
        append_entries(namespace, log_spec, mutation.changes)
        if audit or log_spec.name in namespace
        else CommitSpec()
    )


def _next_log_id(namespace: Namespace, log_spec: TableSpec) -> int:
    """Return the next ``log_id``. IDs increase monotonically, so only the latest non-empty write is needed."""
    for path in reversed(
        namespace.stored(log_spec.name).paths if log_spec.name in namespace else []
    ):
        next_id = next_serial(
            StoredTable(log_spec.ddl, [path]).read(namespace.spark), "log_id"
        )
        if next_id > 1:
            return next_id
    return 1
