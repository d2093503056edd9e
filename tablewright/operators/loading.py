"""Load a declared table with row-level validation: append valid rows and quarantine invalid ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tablewright.errors import ConstraintViolation
from tablewright.operators.constraints import (
    REASON,
    find_hot_foreign_keys,
    flag_invalid_rows,
    flag_unique_violations,
)
from tablewright.operators.mutations import exclude_existing_rows
from tablewright.operators.skew import (
    distinct_rows,
    aggregate_by_keys,
    estimate_task_count,
)
from tablewright.schema import TableSpec
from tablewright.session import union_all
from tablewright.sources.namespace import Namespace, StoredTable, CommitSpec


def quarantine_table_name(table_name: str) -> str:
    return f"{table_name}_quarantine"


def quarantine_rows(
    namespace: Namespace, table_name: str, rejected: DataFrame | StoredTable
) -> CommitSpec:
    """Append rejected rows and their ``reason`` to the quarantine table, skipping rows already quarantined."""
    quarantine_name = quarantine_table_name(table_name)
    if quarantine_name in namespace:
        rejected_df = (
            rejected.read(namespace.spark)
            if isinstance(rejected, StoredTable)
            else rejected
        )
        rejected = exclude_existing_rows(rejected_df, namespace[quarantine_name])
    return CommitSpec(append={quarantine_name: rejected})


def raise_if_rejected(rejected_df: DataFrame, table_name: str) -> None:
    """Fail a strict load with ``ConstraintViolation`` if any row has a rejection ``reason``."""
    rejected_row = rejected_df.filter(isnotnull(REASON)).select(REASON).first()
    if rejected_row:
        raise ConstraintViolation(
            f"{table_name}: a row was rejected as {rejected_row[REASON]}, so nothing was loaded"
        )


def filter_to_incoming_range(
    existing_df: DataFrame, incoming_df: DataFrame, column: str
) -> DataFrame:
    """Filter existing rows to the incoming min/max range of ``column`` so the scan can skip files."""
    min_value, max_value = incoming_df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    data_type = existing_df.schema[column].dataType
    return existing_df.filter(
        col(column).between(
            lit(min_value).cast(data_type), lit(max_value).cast(data_type)
        )
    )


def filter_new_rows(
    namespace: Namespace, table_names: Sequence[str], df: DataFrame, key: str
) -> DataFrame:
    """Return deduplicated rows whose key is in none of the named tables. Rows sharing a key must be identical."""
    existing_key_dfs = [
        namespace[name].select(key) for name in table_names if name in namespace
    ]
    if not existing_key_dfs:
        return distinct_rows(df, estimate_task_count(namespace.spark, df.count()))
    existing_keys_df = filter_to_incoming_range(union_all(existing_key_dfs), df, key)
    task_count = estimate_task_count(
        namespace.spark, df.count() + existing_keys_df.count()
    )
    # Deduplicate on the join key so that deduplication and the join share one shuffle.
    deduplicated_df = aggregate_by_keys(
        df, [key], lambda part_df: part_df.dropDuplicates([key]), task_count
    )
    return deduplicated_df.join(existing_keys_df, key, "left_anti").select(*df.columns)


def validate_incoming_rows(
    namespace: Namespace,
    spec: TableSpec,
    incoming_df: DataFrame,
    parent_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Return deduplicated incoming rows not yet in the table, with a rejection ``reason`` on invalid rows.

    The table must have a single-column primary key, and incoming rows sharing a key must be identical.
    """
    (key,) = spec.primary_key
    existing_df = namespace.read_or_empty(spec)
    new_df = filter_new_rows(
        namespace, [spec.name], incoming_df.select(*spec.columns), key
    )
    task_count = (
        estimate_task_count(namespace.spark, incoming_df.count())
        if spec.foreign_keys
        else None
    )
    flagged_df = flag_invalid_rows(
        new_df,
        spec,
        parent_tables,
        find_hot_foreign_keys(incoming_df, spec, parent_tables),
        task_count,
    )
    for field in spec.fields:
        if field.unique:
            flagged_df = flag_unique_violations(
                flagged_df, key, field.name, existing_df
            )
    return flagged_df


def append_or_quarantine(
    namespace: Namespace, spec: TableSpec, flagged_df: DataFrame
) -> CommitSpec:
    """Append rows without a ``reason`` to the table and quarantine the rest, evaluating the input only once."""
    valid, rejected = namespace.write_split(spec.name, flagged_df, REASON)
    return CommitSpec(append={spec.name: valid}, declare=(spec,)) | quarantine_rows(
        namespace, spec.name, rejected
    )


def retry_quarantine(
    namespace: Namespace, spec: TableSpec, parent_tables: Mapping[str, DataFrame]
) -> CommitSpec:
    """Revalidate quarantined rows, moving valid ones into the table and leaving the rest in quarantine."""
    quarantine_name = quarantine_table_name(spec.name)
    valid, rejected = namespace.write_split(
        spec.name,
        validate_incoming_rows(
            namespace, spec, namespace[quarantine_name], parent_tables
        ),
        REASON,
    )
    return CommitSpec(append={spec.name: valid}, replace={quarantine_name: rejected})
