"""Replay, roll back, reconcile and summarize the changes recorded in an audit log.

Row images are compared after parsing, so field order and whitespace are ignored, a missing field is null, null equals
null, and a malformed image is treated as missing. An entry *touches* each non-null key in either image. For that key,
the before row is the old image if it has the key, and the after row is the new image if it has the key; otherwise the
row is absent. An update that changes the key therefore deletes one key and inserts another.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    sha2,
    struct,
    when,
)

from tablewright.functions.images import (
    differing_columns,
    extract_image_row,
    parse_row_image,
    to_row_image,
)
from tablewright.functions.logic import prevent_filter_pushdown, first_matching_label
from tablewright.operators.graph import resolve_chains
from tablewright.operators.mutations import DELETE, INSERT, UPDATE, infer_operation
from tablewright.operators.running import (
    PrecedingSum,
    NearestNonNull,
    with_running_measures,
)
from tablewright.operators.skew import (
    Lookup,
    find_hot_keys,
    find_hot_keys_in_sample,
    lookup_join,
    repeat_rows,
    sample_rows,
)
from tablewright.schema import TableSpec
from tablewright.sources.scratch import checkpoint, store


class AuditTrail:
    """Queries over the audit ``log`` of a table with the schema ``spec`` and the key column ``key``."""

    def __init__(self, log: DataFrame, spec: TableSpec, key: str):
        self.log, self.spec, self.key = log, spec, key

    def entries(self) -> DataFrame:
        """Return ``log_id, operation, date_time`` with the row images parsed into the structs ``old`` and ``new``."""
        parsed = struct(
            *(
                parse_row_image(f"{side}_data", self.spec.ddl).alias(side)
                for side in ("old", "new")
            )
        )
        row_structs = (
            extract_image_row(col("parsed")[side]).alias(side)
            for side in ("old", "new")
        )
        return self.log.withColumn("parsed", prevent_filter_pushdown(parsed)).select(
            "log_id", "operation", "date_time", *row_structs
        )

    def touches(self) -> DataFrame:
        """Return one row per entry and affected key, with the key and ``log_id, date_time, before, after``."""
        return self._sides().filter(isnotnull(self.key))

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Rebuild the table from the entries before ``timestamp``. Null-key rows are tracked by net count."""
        changes_df = self._only(
            col("date_time") < _to_timestamp_ntz(timestamp)
        )._sides()
        return self._table(self._net_effect(changes_df))

    def roll_back(self, table_df: DataFrame, timestamp: datetime) -> DataFrame:
        """Undo all entries at or after ``timestamp`` by replaying them in reverse on top of ``table_df``."""
        changes_df = self._only(
            col("date_time") >= _to_timestamp_ntz(timestamp)
        )._sides()
        reversed_df = changes_df.selectExpr(
            self.key, "-1 - log_id AS log_id", "after AS before", "before AS after"
        )
        current_df = table_df.select(
            self.key, struct(*self.spec.columns).alias("after")
        )
        return self._table(
            self._net_effect(
                reversed_df.unionByName(current_df, allowMissingColumns=True)
            )
        )

    def versions(self) -> DataFrame:
        """Return each key's SCD Type 2 history: ``version_no``, ``valid_from`` and ``valid_to`` (null if current)."""
        hot_keys = self._hot_keys()
        events_df = self.touches().drop("before")
        lagged_df = with_running_measures(
            events_df,
            self.key,
            "log_id",
            hot_keys,
            previous=NearestNonNull(struct("after")),
        )
        changes_df = with_running_measures(
            lagged_df.filter("not (after <=> previous.after)").drop("previous"),
            self.key,
            "log_id",
            hot_keys,
            earlier_versions=PrecedingSum(isnotnull("after").cast("int")),
            valid_to=NearestNonNull(col("date_time"), later=True),
        )
        return changes_df.filter("after is not null").select(
            self.key,
            expr("int(earlier_versions + 1) AS version_no"),
            *(f"after.{column}" for column in self.spec.columns if column != self.key),
            col("date_time").alias("valid_from"),
            "valid_to",
        )

    def chain_breaks(self) -> DataFrame:
        """Detect unlogged changes: return entries whose before row differs from the key's previous after row."""
        previous = NearestNonNull(struct("log_id", "after"))
        lagged_df = with_running_measures(
            self.touches().drop("date_time"),
            self.key,
            "log_id",
            self._hot_keys(),
            previous=previous,
        )
        kind = first_matching_label(
            {
                "unlogged_insert": isnull("previous.after"),
                "unlogged_delete": isnull("before"),
                "unlogged_update": lit(True),
            }
        )
        return lagged_df.filter(
            "previous is not null and not (before <=> previous.after)"
        ).select(
            self.key,
            "log_id",
            col("previous.log_id").alias("previous_log_id"),
            kind.alias("kind"),
        )

    def field_changes(self) -> DataFrame:
        """Return one row per changed column of each entry with both images, with old and new values as strings."""
        diff_exprs = [
            f"IF(old.`{name}` <=> new.`{name}`, NULL, named_struct("
            f"'column_name', '{name}', 'old_value', string(old.`{name}`), 'new_value', string(new.`{name}`)))"
            for name in self.spec.columns
        ]
        changed_fields = inline(array_compact(array(*map(expr, diff_exprs))))
        return (
            self._with_both_images()
            .select("log_id", f"new.{self.key}", "date_time", changed_fields)
            .select(
                "log_id", "column_name", self.key, "old_value", "new_value", "date_time"
            )
        )

    def reconcile(self, table_df: DataFrame) -> DataFrame:
        """Return the keys where ``table_df`` differs from the latest logged state, classified by ``finding``."""
        logged_df = (
            self.touches()
            .groupBy(self.key)
            .agg(
                max_by("after", "log_id").alias("logged"),
                F.max("log_id").alias("last_log_id"),
            )
        )
        stored_df = table_df.filter(isnotnull(self.key)).select(
            self.key, struct(*self.spec.columns).alias("stored")
        )
        finding = first_matching_label(
            {
                "never_logged": isnull("last_log_id"),
                "deleted_in_log": isnull("logged"),
                "missing_in_table": isnull("stored"),
                "different": lit(True),
            }
        )
        diff_columns = differing_columns(
            col("stored"), col("logged"), self.spec.columns
        )
        return (
            stored_df.join(logged_df, self.key, "full")
            .filter("not (stored <=> logged)")
            .select(
                self.key,
                finding.alias("finding"),
                "last_log_id",
                diff_columns.alias("differing_columns"),
            )
        )

    def net_changes(self, period: Column, period_name: str) -> DataFrame:
        """Return the net change per key and period, from the first before row to the last after row, if they differ."""
        net_df = (
            self.touches()
            .groupBy(period.alias(period_name), self.key)
            .agg(
                min_by("before", "log_id").alias("old"),
                max_by("after", "log_id").alias("new"),
                F.min("log_id").alias("first_log_id"),
                F.max("log_id").alias("last_log_id"),
            )
        )
        return net_df.filter("not (old <=> new)").select(
            period_name,
            self.key,
            infer_operation("old", "new").alias("operation"),
            to_row_image("old").alias("old_data"),
            to_row_image("new").alias("new_data"),
            "first_log_id",
            "last_log_id",
        )

    def transactions(self) -> DataFrame:
        """Return operation counts and ``keys_touched`` per transaction, identified by its ``date_time``."""
        conditions = {
            "entries": "true",
            "inserts": f"operation = '{INSERT}'",
            "updates": f"operation = '{UPDATE}'",
            "deletes": f"operation = '{DELETE}'",
            "unchanged_updates": f"operation = '{UPDATE}' and old = new",
        }
        keys = posexplode(
            array_distinct(array(f"old.{self.key}", f"new.{self.key}"))
        ).alias("nth", "key")
        # An entry that changes a key appears under both keys, so count it only under the first.
        counts = [
            count_if(expr(f"nth = 0 and {condition}")).alias(name)
            for name, condition in conditions.items()
        ]
        return (
            self.entries()
            .select("*", keys)
            .groupBy("date_time")
            .agg(
                *counts,
                count_distinct("key").alias("keys_touched"),
                F.min("log_id").alias("first_log_id"),
                F.max("log_id").alias("last_log_id"),
            )
        )

    def renumberings(self) -> DataFrame:
        """Return each key change from ``old_id`` to ``new_id``, resolved through later changes to ``final_id``.

        A change's successor is the next key change from its ``new_id``; ``hops`` is the length of the whole path.
        """
        ids_df = self._with_both_images().selectExpr(
            "log_id", f"old.{self.key} AS old_id", f"new.{self.key} AS new_id"
        )
        key_changes_df = checkpoint(ids_df.filter("old_id != new_id"))
        events_df = key_changes_df.selectExpr(
            "log_id", "stack(2, old_id, log_id, new_id, NULL) AS (id, departure)"
        )
        next_key_change = NearestNonNull(col("departure"), later=True)
        successors_df = (
            with_running_measures(
                events_df,
                "id",
                "log_id",
                find_hot_keys(events_df, "id")["id"],
                successor=next_key_change,
            )
            .filter("departure is null and successor is not null")
            .select("log_id", "successor")
        )
        paths_df = resolve_chains(successors_df).toDF("log_id", "last_log_id", "steps")
        resolved_df = key_changes_df.join(paths_df, "log_id", "left").withColumn(
            "last_log_id", coalesce("last_log_id", "log_id")
        )
        final_id_lookup = Lookup(
            key_changes_df.selectExpr("log_id AS last_log_id", "new_id AS final_id"),
            "last_log_id",
        )
        return lookup_join(
            resolved_df, final_id_lookup, hot=find_hot_keys(paths_df, "last_log_id")
        ).selectExpr(
            "log_id",
            "old_id",
            "new_id",
            "final_id",
            "int(coalesce(steps, 0) + 1) AS hops",
        )

    def redacted(self, deleted_before: datetime) -> DataFrame:
        """Return the full log with a ``redacted`` flag, keeping only the key in the images of flagged entries.

        An entry's successor is the next entry whose old row matches its new row, by key or, for null keys, by value.
        An entry is redacted if it is a delete before ``deleted_before`` or its chain of successors ends in one.
        This tracks a row across key changes without redacting rows that later reuse those keys.
        """

        def build_row_id(side: str) -> Column:
            return coalesce(
                col(side)[self.key].cast("string"), sha2(to_row_image(side), 256)
            ).alias(f"{side}_id")

        def redact_image(side: str) -> Column:
            return when(
                isnotnull(side), to_row_image(struct(f"{side}.{self.key}"))
            ).alias(f"{side}_stub")

        is_expired_delete = (
            isnotnull("old")
            & isnull("new")
            & (col("date_time") < _to_timestamp_ntz(deleted_before))
        )
        derived_columns = [
            builder(side)
            for builder in (build_row_id, redact_image)
            for side in ("old", "new")
        ]
        entries_df = store(
            self.entries().select(
                "log_id", is_expired_delete.alias("is_due"), *derived_columns
            )
        )

        # Chains skip entries that leave the row ID unchanged, so their length depends only on the key changes.
        row_ids = array_distinct(array_compact(array("old_id", "new_id")))
        events_df = entries_df.withColumn("id", explode(row_ids)).selectExpr(
            "id",
            "log_id",
            "id <=> new_id AS arrives",
            "IF(id <=> new_id, NULL, log_id) AS departure",
        )
        next_id_removal = NearestNonNull(col("departure"), later=True)
        successors_df = with_running_measures(
            events_df,
            "id",
            "log_id",
            find_hot_keys(events_df, "id")["id"],
            successor=next_id_removal,
        )
        paths_df = resolve_chains(
            successors_df.filter("arrives and successor is not null").select(
                "log_id", "successor"
            )
        )
        expired_deletes_df = entries_df.filter("is_due").select("log_id")
        predecessors_df = lookup_join(
            paths_df, Lookup(expired_deletes_df.toDF("last"), "last", "left_semi")
        ).select("node")
        redactions_df = entries_df.join(
            expired_deletes_df.union(predecessors_df), "log_id"
        ).select("log_id", struct("old_stub", "new_stub").alias("stubs"))

        is_redacted = isnotnull("stubs")
        images = [
            when(is_redacted, col(f"stubs.{side}_stub"))
            .otherwise(col(f"{side}_data"))
            .alias(f"{side}_data")
            for side in ("old", "new")
        ]
        return self.log.join(redactions_df, "log_id", "left").select(
            "log_id", "operation", *images, "date_time", is_redacted.alias("redacted")
        )

    def _only(self, condition: Column) -> AuditTrail:
        return AuditTrail(self.log.filter(condition), self.spec, self.key)

    def _with_both_images(self) -> DataFrame:
        filtered_trail = self._only(isnotnull("old_data") & isnotnull("new_data"))
        return filtered_trail.entries().filter("old is not null and new is not null")

    def _sides(self) -> DataFrame:
        """Return before and after rows as in ``touches``, but include images with a null key."""
        changes_sql = f"""
            CASE WHEN old IS NULL OR new IS NULL OR old.{self.key} = new.{self.key}
                 THEN array(named_struct('before', old, 'after', new))
                 ELSE array(named_struct('before', old, 'after', NULL), named_struct('before', NULL, 'after', new))
            END"""
        return (
            self.entries()
            .select("log_id", "date_time", inline(expr(changes_sql)))
            .filter("before is not null or after is not null")
            .select(
                coalesce(f"before.{self.key}", f"after.{self.key}").alias(self.key), "*"
            )
        )

    def _net_effect(self, changes_df: DataFrame) -> DataFrame:
        """Return each final ``row`` and its ``copies``: the latest row per key, or the net count per null-key row."""
        has_null_key = isnull(self.key)
        return (
            changes_df.groupBy(
                self.key,
                when(has_null_key, coalesce("before", "after")).alias("keyless_row"),
            )
            .agg(
                max_by("after", struct("log_id")).alias("last_row"),
                expr("sum(IF(after IS NULL, -1, 1)) AS balance"),
            )
            .select(
                coalesce("keyless_row", "last_row").alias("row"),
                when(has_null_key, col("balance")).otherwise(1).alias("copies"),
            )
            .filter("row is not null and copies > 0")
        )

    @staticmethod
    def _table(net_effect_df: DataFrame) -> DataFrame:
        df = checkpoint(net_effect_df.select("row.*", col("copies").alias("_copies")))
        return (
            df.filter("_copies = 1")
            .drop("_copies")
            .unionByName(repeat_rows(df.filter("_copies > 1"), "_copies"))
        )

    def _hot_keys(self) -> Sequence:
        sampled_trail = AuditTrail(sample_rows(self.log), self.spec, self.key)
        return find_hot_keys_in_sample(sampled_trail.touches(), self.key)[self.key]


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys that differ between two snapshots, with their ``operation`` and sorted ``changed_columns``.

    Keys must be unique in each snapshot. Only columns present in both snapshots are compared.
    """
    common_columns = sorted(set(old_df.columns) & set(new_df.columns))
    row_struct = struct(*common_columns)
    joined_df = old_df.select(key, row_struct.alias("old")).join(
        new_df.select(key, row_struct.alias("new")), key, "full"
    )
    return joined_df.filter("not (old <=> new)").select(
        key,
        infer_operation("old", "new").alias("operation"),
        differing_columns(col("old"), col("new"), common_columns).alias(
            "changed_columns"
        ),
    )


def _to_timestamp_ntz(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
