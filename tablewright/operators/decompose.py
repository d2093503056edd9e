"""Decompose a flat table according to a proposed design and verify that the decomposition is lossless."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lit,
    sort_array,
    struct,
)

from tablewright.functions.text import list_items
from tablewright.operators.design import ProposedTable
from tablewright.operators.normalize import ListColumn, collect_lists, load_list_columns
from tablewright.operators.serial import assign_serial_by_group
from tablewright.operators.skew import Lookup, broadcast_or_salt
from tablewright.sources.namespace import Namespace, CommitSpec
from tablewright.sources.scratch import store


def decompose(
    namespace: Namespace, flat_df: DataFrame, design: Sequence[ProposedTable]
) -> CommitSpec:
    """Build a commit that populates a design's tables from its source table. None of them may exist yet."""
    existing_names = [
        table.table_name for table in design if table.table_name in namespace
    ]
    if existing_names:
        raise ValueError(f"the namespace already has {existing_names}")
    entity, (key,) = design[0], design[0].primary_key
    if key not in flat_df.columns:
        flat_df = store(
            assign_serial_by_group(
                flat_df.withColumn("_all", lit(0)), key, "_all"
            ).drop("_all")
        )
    tables = {entity.table_name: flat_df.select(*entity.columns)}
    tables |= {
        table.table_name: flat_df.select(*table.columns).distinct()
        for table in _get_tables_by_role(design, "lookup")
    }
    return CommitSpec(replace=tables) | load_list_columns(
        namespace, flat_df, _get_list_columns(design, flat_df)
    )


def recompose(
    tables: Mapping[str, DataFrame], design: Sequence[ProposedTable]
) -> DataFrame:
    """Denormalize a design's tables into one row per entity. List columns are returned as sorted arrays."""
    df = tables[design[0].table_name]
    pending_tables = _get_tables_by_role(design, "lookup")
    while pending_tables:
        lookup_table = next(
            table
            for table in pending_tables
            if set(table.primary_key) <= set(df.columns)
        )
        pending_tables.remove(lookup_table)
        # Wrap the join key in a struct to make the join null-safe.
        join_key = struct(*lookup_table.primary_key)
        lookup = Lookup(
            tables[lookup_table.table_name]
            .withColumn("_key", join_key)
            .drop(*lookup_table.primary_key),
            "_key",
        )
        df = broadcast_or_salt(df.withColumn("_key", join_key), lookup).drop("_key")
    list_columns = _get_list_columns(design, df)
    if not list_columns:
        return df
    joined_df = df.join(
        collect_lists(tables, list_columns), design[0].primary_key, "left"
    )
    return joined_df.withColumns(
        {
            list_col.column: coalesce(list_col.column, array())
            for list_col in list_columns
        }
    )


def count_mismatched_rows(
    flat_df: DataFrame, tables: Mapping[str, DataFrame], design: Sequence[ProposedTable]
) -> int:
    """Count missing and spurious rows after rejoining, comparing lists as sets. Returns 0 for a lossless design."""
    set_exprs = {
        table.table_name: sort_array(
            array_distinct(coalesce(list_items(table.table_name), array()))
        )
        for table in _get_tables_by_role(design, "dimension")
    }
    original_df = flat_df.withColumns(set_exprs | {"_weight": lit(1)})
    rejoined_df = recompose(tables, design).select(
        *flat_df.columns, lit(-1).alias("_weight")
    )
    diff_df = (
        original_df.unionByName(rejoined_df)
        .groupBy(*flat_df.columns)
        .agg(F.abs(F.sum("_weight")).alias("_balance"))
    )
    return diff_df.agg(F.sum("_balance")).first()[0] or 0


def _get_tables_by_role(
    design: Sequence[ProposedTable], role: str
) -> list[ProposedTable]:
    return [table for table in design if table.role == role]


def _get_list_columns(
    design: Sequence[ProposedTable], keyed_df: DataFrame
) -> list[ListColumn]:
    entity, (key,) = design[0].table_name, design[0].primary_key
    key_type = dict(keyed_df.dtypes)[key]
    return [
        ListColumn.of(table.table_name, entity, key, key_type)
        for table in _get_tables_by_role(design, "dimension")
    ]
