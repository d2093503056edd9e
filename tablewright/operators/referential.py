"""Deletes that enforce foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablewright.errors import DeleteBlocked
from tablewright.operators.mutations import Mutation, delete_where
from tablewright.operators.skew import Lookup, broadcast_or_salt, lookup_join
from tablewright.schema import TableSpec
from tablewright.session import union_all


def find_blocking_rows(child: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    """Return the child rows that reference a key in the single-column ``deleted_keys``, adding it as ``parent_id``."""
    (column,) = deleted_keys.columns
    blocking_rows = lookup_join(child, Lookup(deleted_keys, column, "left_semi"))
    return blocking_rows.select(*child.columns, col(column).alias("parent_id"))


def cascade_deletes(
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    deletes: Mapping[str, Mutation],
) -> dict[str, Mutation]:
    """Propagate deletes through cascading foreign keys to any depth, returning one mutation per affected table.

    Raises ``DeleteBlocked``, rejecting the whole delete, if a non-cascading foreign key still references a deleted row.
    Child rows that were already orphaned are unchanged. The foreign keys must not form a cycle.
    """
    specs_by_name = {spec.name: spec for spec in specs}
    dependencies = {
        spec.name: [foreign_key.table for foreign_key in spec.foreign_keys.values()]
        for spec in specs
    }
    mutations, blocking_rows = dict(deletes), {}
    for name in filter(
        specs_by_name.__contains__, TopologicalSorter(dependencies).static_order()
    ):
        restricted_keys = []
        for column, foreign_key in specs_by_name[name].foreign_keys.items():
            if foreign_key.table not in mutations:
                continue
            deleted_keys = mutations[foreign_key.table].deleted.select(
                col(foreign_key.column).alias(column)
            )
            if foreign_key.cascade:
                mutations[name] = _delete_child_rows(
                    mutations.get(name), tables[name], deleted_keys
                )
            else:
                restricted_keys.append(deleted_keys)
        if restricted_keys:
            remaining = mutations[name].table if name in mutations else tables[name]
            blocking_rows[name] = union_all(
                find_blocking_rows(remaining, deleted_keys)
                for deleted_keys in restricted_keys
            )

    blocking_rows = {
        name: rows for name, rows in blocking_rows.items() if not rows.isEmpty()
    }
    if blocking_rows:
        raise DeleteBlocked(", ".join(deletes), blocking_rows)
    return mutations


def _delete_child_rows(
    prior_mutation: Mutation | None, table: DataFrame, deleted_keys: DataFrame
) -> Mutation:
    """Delete the child rows that reference ``deleted_keys``, allowing for skew on the foreign key."""
    (column,), rows = deleted_keys.columns, (
        table if prior_mutation is None else prior_mutation.table
    )
    lookup = Lookup(
        deleted_keys.distinct().withColumn("_gone", lit(True)), column, "left"
    )
    flagged = broadcast_or_salt(rows, lookup).select(*rows.columns, "_gone")
    changes = delete_where(flagged.filter("_gone").drop("_gone"), lit(True)).changes
    remaining = flagged.filter("_gone is null").drop("_gone")
    return Mutation(
        remaining,
        (
            changes
            if prior_mutation is None
            else prior_mutation.changes.unionByName(changes)
        ),
    )
