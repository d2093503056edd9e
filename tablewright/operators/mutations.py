"""Insert, upsert and delete operations that return the updated table and its change records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from tablewright.errors import ConstraintViolation
from tablewright.functions.logic import all_of, any_null, is_true
from tablewright.operators.constraints import apply_defaults, find_duplicate_keys
from tablewright.operators.serial import assign_serial, next_serial
from tablewright.operators.skew import (
    repeat_rows,
    repartition_by_keys,
    estimate_task_count,
)
from tablewright.schema import TableSpec
from tablewright.sources.scratch import checkpoint

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


@dataclass(frozen=True)
class Mutation:
    """The result of a statement: the updated ``table`` and one ``changes`` record per affected row. Both are lazy.

    Each change record holds the ``operation`` and the before and after rows as the structs ``old`` and ``new``, null
    if the row does not exist. Changes are derived from the statement itself because a snapshot diff would miss
    no-op updates and could not match rows without a key.
    """

    table: DataFrame
    changes: DataFrame

    @property
    def inserted(self) -> DataFrame:
        return self.changes.filter(col("operation") == INSERT).select("new.*")

    @property
    def deleted(self) -> DataFrame:
        return self.changes.filter(col("operation") == DELETE).select("old.*")


def infer_operation(old_row: Column | str, new_row: Column | str) -> Column:
    """Infer the operation from the old and new row structs. At least one must be non-null."""
    return when(isnull(old_row), INSERT).when(isnull(new_row), DELETE).otherwise(UPDATE)


def exclude_keys(
    target_df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return target rows whose key is not in ``keys_df``. Rows with a null key column are kept and skip the shuffle."""
    has_null_key = any_null(key_columns)
    unmatched_df = target_df.filter(~has_null_key).join(
        keys_df.select(*key_columns), list(key_columns), "left_anti"
    )
    return target_df.filter(has_null_key).unionByName(unmatched_df)


def exclude_existing_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return rows not in ``existing_df``, using null-safe equality. Duplicates are preserved."""
    join_condition = all_of(
        col(f"new.{column}").eqNullSafe(col(f"stored.{column}"))
        for column in df.columns
    )
    return df.alias("new").join(
        existing_df.distinct().alias("stored"), join_condition, "left_anti"
    )


def insert_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str] = (),
) -> Mutation:
    """Append rows, filling missing columns with their default, null, or a serial ID.

    Serial IDs continue from the target's maximum, ordered by the ``order_by`` columns of ``source_df``.
    """
    for field in spec.fields:
        if field.serial and field.name not in source_df.columns:
            source_df = assign_serial(
                source_df,
                field.name,
                order_by or source_df.columns,
                next_serial(target_df, field.name),
            )
    return insert_select(
        target_df, apply_defaults(source_df, spec).select(*target_df.columns)
    )


def insert_select(target_df: DataFrame, source_df: DataFrame) -> Mutation:
    """Append source rows, matching columns by position and casting to the target's types."""
    aligned_df = source_df.toDF(*target_df.columns).select(
        *(col(field.name).cast(field.dataType) for field in target_df.schema)
    )
    return Mutation(
        target_df.unionByName(aligned_df), _build_change_records(INSERT, aligned_df)
    )


def insert_ignore(
    target_df: DataFrame, source_df: DataFrame, key_columns: Sequence[str]
) -> Mutation:
    """Insert only new keys. Reruns are idempotent, except that rows with a null key column are always inserted.

    Duplicate source keys are resolved by keeping the row that sorts first by all columns, nulls first.
    """
    source_df = source_df.select(*target_df.columns)
    has_null_key = any_null(key_columns)
    deduplicated_df = (
        source_df.filter(~has_null_key)
        .groupBy(*key_columns)
        .agg(F.min(struct(*source_df.columns)).alias("_row"))
    )
    new_df = deduplicated_df.join(
        target_df.select(*key_columns), list(key_columns), "left_anti"
    ).select("_row.*")
    return insert_select(target_df, new_df.unionByName(source_df.filter(has_null_key)))


def upsert(
    target_df: DataFrame, source_df: DataFrame, key: str, validate: bool = True
) -> Mutation:
    """Insert new keys and overwrite every column of existing ones, even with null. Null keys are always inserted.

    Duplicate source keys raise ``ConstraintViolation``; disable ``validate`` if the keys are known to be unique.
    """
    if validate and not find_duplicate_keys(source_df, [key]).isEmpty():
        raise ConstraintViolation(f"an upsert cannot name the same {key} twice")
    source_df = source_df.select(*target_df.columns)
    row_struct = struct(*target_df.columns)
    keyed_df = source_df.filter(isnotnull(key)).select(key, row_struct.alias("new"))
    changes_df = (
        keyed_df.join(target_df.select(key, row_struct.alias("old")), key, "left")
        .select(infer_operation("old", "new").alias("operation"), "old", "new")
        .unionByName(_build_change_records(INSERT, source_df.filter(isnull(key))))
    )
    return Mutation(
        exclude_keys(target_df, source_df, [key]).unionByName(source_df), changes_df
    )


def update_where(
    target_df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> Mutation:
    """Apply column assignments to rows matching the condition. Every match counts as an update, even if unchanged."""
    if unknown_columns := assignments.keys() - target_df.columns:
        raise ValueError(f"there are no columns {sorted(unknown_columns)}")
    old_row = struct(*target_df.columns)
    new_row = struct(
        *(
            assignments.get(f.name, col(f.name)).cast(f.dataType).alias(f.name)
            for f in target_df.schema
        )
    )
    changes_df = target_df.filter(condition).select(
        lit(UPDATE).alias("operation"), old_row.alias("old"), new_row.alias("new")
    )
    return Mutation(
        target_df.select(
            when(condition, new_row).otherwise(old_row).alias("row")
        ).select("row.*"),
        changes_df,
    )


def replace_all(
    target_df: DataFrame, replacement_df: DataFrame, key_columns: Sequence[str]
) -> Mutation:
    """Replace a table with another, possibly with different columns, and compute the minimal set of changes.

    Rows are compared by column name, treating missing columns as null, and matched on the unique ``key_columns``.
    Rows with a null key column, or all rows if there is no key, are matched one-to-one by value.
    """
    columns = list(dict.fromkeys([*target_df.columns, *replacement_df.columns]))

    def prepare_for_diff(df: DataFrame, side: str) -> DataFrame:
        string_values = [
            (col(f"`{column}`") if column in df.columns else lit(None)).cast("string")
            for column in columns
        ]
        join_key = (
            when(
                ~any_null(key_columns),
                array(
                    *(string_values[columns.index(column)] for column in key_columns)
                ),
            )
            if key_columns
            else lit(None)
        )
        return df.select(
            join_key.alias("key"),
            array(*string_values).alias("texts"),
            struct("*").alias(side),
        )

    old_df = prepare_for_diff(target_df, "old")
    new_df = prepare_for_diff(replacement_df, "new")
    keyed_new_df = new_df.filter("key is not null").withColumnRenamed(
        "texts", "new_texts"
    )
    joined_df = old_df.filter("key is not null").join(keyed_new_df, "key", "full")
    keyed_changes_df = joined_df.filter("not (texts <=> new_texts)").select(
        "old", "new"
    )
    null_key_groups = (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .filter("key is null")
        .groupBy("texts")
    )
    null_key_changes_df = null_key_groups.agg(
        expr("IF(count(old) > count(new), any_value(old, true), NULL) AS old"),
        expr("IF(count(new) > count(old), any_value(new, true), NULL) AS new"),
        expr("abs(count(new) - count(old)) AS times"),
    )
    changes_df = keyed_changes_df.union(
        repeat_rows(null_key_changes_df.drop("texts"), "times")
    )
    return Mutation(
        replacement_df,
        changes_df.select(
            infer_operation("old", "new").alias("operation"), "old", "new"
        ),
    )


def delete_where(target_df: DataFrame, condition: Column) -> Mutation:
    """Delete rows where the condition is true. Rows where it evaluates to null are kept."""
    return Mutation(
        target_df.filter(~is_true(condition)),
        _build_change_records(DELETE, target_df.filter(condition)),
    )


def delete_keys(target_df: DataFrame, keys_df: DataFrame) -> Mutation:
    """Delete the rows that match a row of ``keys_df`` on all its columns."""
    deleted_df = target_df.join(keys_df, keys_df.columns, "left_semi").select(
        *target_df.columns
    )
    return Mutation(
        exclude_keys(target_df, keys_df, keys_df.columns),
        _build_change_records(DELETE, deleted_df),
    )


def apply_statements(
    target_df: DataFrame, statements_df: DataFrame, key: str
) -> Mutation:
    """Apply an ordered batch of upsert and delete statements as a single merge.

    ``statements_df`` has one row per change, with each key appearing at most once per statement:

    * ``statement``: the sequence number; higher numbers are applied later.
    * ``row``: a struct of the target's columns.
    * ``is_delete``: whether to delete the row with that key rather than upsert it.
    * ``omitted`` (optional): the names of the columns that the upsert leaves unchanged.

    ``statement`` and any extra columns are passed through to the change records. To avoid rewriting the table per
    statement, each key's existing row and changes are ordered in one window, which holds at most one row per
    statement and is evaluated eagerly, once for both outputs. Null keys never match and bypass the window.
    """
    metadata_columns = [
        column
        for column in statements_df.columns
        if column not in ("row", "is_delete", "omitted")
    ]
    statements_df = statements_df.withColumn("_key", col("row")[key])
    keyed_df = statements_df.filter("_key is not null")
    null_key_df = statements_df.filter("_key is null and not is_delete")
    spark = target_df.sparkSession
    change_count = statements_df.count()
    # The joins with the target reuse the partitioning of keys_df.
    join_task_count = estimate_task_count(spark, change_count + target_df.count())
    keys_df = repartition_by_keys(
        keyed_df.select(col("_key").alias(key)), [key], join_task_count
    ).distinct()

    # The existing row has a null statement number, so it sorts before the key's changes.
    existing_df = target_df.join(keys_df, key, "left_semi").select(
        col(key).alias("_key"),
        struct(*target_df.columns).alias("row"),
        lit(False).alias("is_delete"),
    )
    key_window = Window.partitionBy("_key").orderBy("statement")
    row_struct = (
        _forward_fill_row(target_df.columns, key_window)
        if "omitted" in statements_df.columns
        else col("row")
    )
    history_df = repartition_by_keys(
        keyed_df.unionByName(existing_df, allowMissingColumns=True),
        ["_key"],
        estimate_task_count(spark, change_count),
    )
    history_df = history_df.withColumn("new", when(~col("is_delete"), row_struct))
    window_columns = [
        lag("new").over(key_window).alias("old"),
        lead("statement").over(key_window).alias("_next"),
    ]
    history_df = checkpoint(
        history_df.select(*metadata_columns, "new", *window_columns)
    )

    changes_df = (
        history_df.filter(
            "statement is not null and (old is not null or new is not null)"
        )
        .select(*metadata_columns, "old", "new")
        .unionByName(
            null_key_df.select(*metadata_columns, col("row").alias("new")),
            allowMissingColumns=True,
        )
        .select(
            *metadata_columns,
            infer_operation("old", "new").alias("operation"),
            "old",
            "new",
        )
    )
    latest_df = history_df.filter("_next is null and new is not null")
    merged_df = exclude_keys(target_df, keys_df, [key]).unionByName(
        latest_df.select("new.*")
    )
    return Mutation(merged_df.unionByName(null_key_df.select("row.*")), changes_df)


def _forward_fill_row(columns: Sequence[str], key_window: WindowSpec) -> Column:
    """Forward-fill omitted columns with their most recently set value. A delete resets all columns to null."""
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_delete = col("is_delete")

    def forward_fill(column: str) -> Column:
        is_set = is_delete | ~is_true(array_contains("omitted", column))
        wrapped_value = when(
            is_set, struct(when(~is_delete, col("row")[column]).alias("value"))
        )
        return (
            last(wrapped_value, ignorenulls=True)
            .over(running_window)["value"]
            .alias(column)
        )

    return struct(*map(forward_fill, columns))


def _build_change_records(operation: str, df: DataFrame) -> DataFrame:
    row_struct = struct(*df.columns)
    null_struct = when(lit(False), row_struct)
    old_row, new_row = (
        (null_struct, row_struct) if operation == INSERT else (row_struct, null_struct)
    )
    return df.select(
        lit(operation).alias("operation"), old_row.alias("old"), new_row.alias("new")
    )
