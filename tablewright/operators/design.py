"""Propose a third normal form (3NF) design for a flat table by profiling its data."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    size,
    spark_partition_id,
    xxhash64,
)

from tablewright.functions.text import list_items
from tablewright.operators.constraints import find_duplicate_keys
from tablewright.operators.dependencies import DependencySearch
from tablewright.operators.profile import estimate_cardinalities, multivalued_cells
from tablewright.operators.skew import estimate_task_count

# Minimum ratio of estimated distinct count to row count for a column to be tested as a key.
_NEAR_UNIQUE_RATIO = 0.95


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for extracting a list column or functional dependency into separate tables.

    A column is treated as a list if more than ``multivalued_share`` of its populated cells hold multiple items and at
    least ``standalone_share`` of those items also appear alone in a cell, which rules out free text. A dependency gets
    a lookup table if its determinant averages at least ``rows_per_value`` rows per distinct value, because
    dependencies on nearly unique columns hold by coincidence.
    """

    multivalued_share: float = 0.05
    standalone_share: float = 0.1
    rows_per_value: float = 2


@dataclass
class ProposedTable:
    """A table in a proposed design.

    ``role`` is ``entity``, ``lookup`` (an extracted transitive dependency), ``dimension`` or ``bridge``.
    ``kept_dependencies`` lists the exact dependencies remaining in the table, other than those on its primary key,
    each with its support for manual review.
    """

    table_name: str
    role: str
    columns: list[str]
    primary_key: list[str]
    estimated_rows: int
    evidence: str
    foreign_keys: list[str] = field(default_factory=list)
    kept_dependencies: list[str] = field(default_factory=list)


class _Dependency(NamedTuple):
    determinant: list[str]
    dependents: list[str]
    values: int


PROPOSAL_SCHEMA = (
    "table_name string, role string, columns array<string>, primary_key array<string>, estimated_rows bigint, "
    "evidence string, foreign_keys array<string>, kept_dependencies array<string>"
)


def propose_design(
    df: DataFrame, entity: str, thresholds: Thresholds = Thresholds()
) -> list[ProposedTable]:
    """Propose an entity table, a dimension and bridge table per list column, and a lookup table per dependency.

    The entity table is returned first. The design is lossless: every source row has a unique key, lists are preserved
    as sets, and a lookup is extracted only for a dependency that holds on all rows under null-safe equality.
    """
    stats = {row.column_name: row for row in estimate_cardinalities(df).collect()}
    row_count = stats[df.columns[0]].row_count
    list_columns = _detect_list_columns(df, thresholds)
    scalar_columns = [column for column in df.columns if column not in list_columns]

    key = next(
        (column for column in scalar_columns if _is_key(df, stats[column])), None
    )
    evidence = f"{key} is never null and never repeats"
    if key is None:
        key, evidence = (
            f"{entity}_key",
            "no column is both complete and unique, so rows get a serial key",
        )
    tables = [
        ProposedTable(
            entity,
            "entity",
            list(dict.fromkeys([key, *scalar_columns])),
            [key],
            row_count,
            evidence,
        )
    ]

    dependencies = _find_exact_dependencies(
        df, [column for column in scalar_columns if column != key], row_count
    )
    for determinant, dependents, cardinality in dependencies:
        if cardinality * thresholds.rows_per_value <= row_count:
            _extract_lookup_table(tables, determinant, dependents, cardinality)
    for table, (determinant, dependents, cardinality) in product(tables, dependencies):
        remaining = [column for column in dependents if column in table.columns]
        if (
            remaining
            and set(determinant) <= set(table.columns)
            and determinant != table.primary_key
        ):
            support = f"about {cardinality} values in {row_count} rows"
            table.kept_dependencies.append(
                f"{', '.join(determinant)} -> {', '.join(remaining)} ({support})"
            )
    for table, lookup in product(tables, tables[1:]):
        if table is not lookup and set(lookup.primary_key) <= set(table.columns):
            table.foreign_keys.append(
                f"{','.join(lookup.primary_key)} -> {lookup.table_name}"
            )

    return tables + [
        table
        for column, list_stats in list_columns.items()
        for table in _propose_list_tables(entity, key, column, list_stats)
    ]


def _propose_list_tables(
    entity: str, key: str, column: str, list_stats: Row
) -> list[ProposedTable]:
    item_id = f"{column}_id"
    evidence = f"{column} holds lists of recurring names"
    bridge_key = [key, item_id]
    foreign_keys = [f"{key} -> {entity}", f"{item_id} -> {column}"]
    return [
        ProposedTable(
            column,
            "dimension",
            [item_id, f"{column}_name"],
            [item_id],
            list_stats.names,
            evidence,
        ),
        ProposedTable(
            f"{entity}_{column}",
            "bridge",
            bridge_key,
            bridge_key,
            list_stats.links,
            evidence,
            foreign_keys,
        ),
    ]


def _is_key(df: DataFrame, stats: Row) -> bool:
    is_candidate = (
        stats.null_count == 0
        and stats.distinct_estimate >= _NEAR_UNIQUE_RATIO * stats.row_count
    )
    return is_candidate and find_duplicate_keys(df, [stats.column_name]).isEmpty()


def _detect_list_columns(df: DataFrame, thresholds: Thresholds) -> dict[str, Row]:
    """Return list columns in schema order, with counts of distinct items (``names``) and bridge rows (``links``)."""
    if "string" not in dict(df.dtypes).values():
        return {}
    multivalued_df = multivalued_cells(df).filter(
        f"multivalued_cells > {thresholds.multivalued_share} * filled_cells"
    )
    candidates = [row.column_name for row in multivalued_df.collect()]
    if not candidates:
        return {}
    list_stats = (
        df.unpivot([], candidates, "source", "cell")
        .select("source", array_distinct(list_items("cell")).alias("items"))
        .select(
            "source",
            (size("items") == 1).alias("alone"),
            explode("items").alias("item"),
        )
        .groupBy("source", xxhash64("item"))
        .agg(count_if("alone").alias("alone"), count_if(~col("alone")).alias("listed"))
        .groupBy("source")
        .agg(
            count("*").alias("names"),
            expr("sum(alone + listed) AS links"),
            expr(
                "try_divide(sum(IF(alone > 0, listed, 0)), sum(listed)) AS standalone_share"
            ),
        )
        .filter(col("standalone_share") >= thresholds.standalone_share)
        .collect()
    )
    return {
        row.source: row
        for row in sorted(list_stats, key=lambda row: df.columns.index(row.source))
    }


def _find_exact_dependencies(
    df: DataFrame, columns: list[str], row_count: int
) -> list[_Dependency]:
    """Return exact dependencies sorted by determinant size, then by descending cardinality.

    This order ensures that transitive dependencies are decomposed one step at a time.
    """
    if len(columns) < 2:
        return []
    dependents = defaultdict(list)
    for determinant, dependent in DependencySearch(df.select(*columns)).dependencies():
        if determinant:
            dependents[tuple(determinant)].append(dependent)
    if not dependents:
        return []
    cardinalities = dict(
        _estimate_distinct_counts(
            df.select(*columns), list(dependents), row_count
        ).collect()
    )
    dependencies = [
        _Dependency(list(lhs), dependents[lhs], min(cardinalities[i], row_count))
        for i, lhs in enumerate(dependents)
    ]
    return sorted(
        dependencies,
        key=lambda dependency: (len(dependency.determinant), -dependency.values),
    )


def _estimate_distinct_counts(
    df: DataFrame, column_sets: list[tuple[str, ...]], row_count: int
) -> DataFrame:
    """Return the index and approximate distinct count of each column set.

    Spark keeps only a few groups of HLL sketches in memory before falling back to sort-based aggregation. Rows are
    therefore exploded per column set only if the result fits in one task. Otherwise, each partition builds all
    sketches in a single pass and the sketches are then merged.
    """
    columns = df.columns
    hashed_df = df.select(
        *(xxhash64(column).alias(f"h{pos}") for pos, column in enumerate(columns))
    )
    hash_exprs = (
        f"xxhash64({', '.join(f'h{columns.index(column)}' for column in column_set)})"
        for column_set in column_sets
    )
    if estimate_task_count(df.sparkSession, row_count * len(column_sets)) is None:
        grouped_by_set = hashed_df.selectExpr(
            f"posexplode(array({', '.join(hash_exprs)}))"
        ).groupBy("pos")
        return grouped_by_set.agg(hll_sketch_estimate(hll_sketch_agg("col")))
    sketches_sql = ", ".join(f"hll_sketch_agg({hash_expr})" for hash_expr in hash_exprs)
    sketches_df = hashed_df.groupBy(spark_partition_id()).agg(
        expr(f"array({sketches_sql}) AS sketches")
    )
    return (
        sketches_df.select(posexplode("sketches"))
        .groupBy("pos")
        .agg(hll_sketch_estimate(hll_union_agg("col")))
    )


def _extract_lookup_table(
    tables: list[ProposedTable],
    determinant: list[str],
    dependents: list[str],
    cardinality: int,
) -> None:
    """Move the dependent columns into a new lookup table, from the first table where their determinant is not a key."""
    for table in tables:
        moved_columns = [
            column
            for column in table.columns
            if column in dependents and column not in table.primary_key
        ]
        is_key = set(table.primary_key) <= {*determinant, *dependents}
        if moved_columns and set(determinant) <= set(table.columns) and not is_key:
            table.columns = [
                column for column in table.columns if column not in moved_columns
            ]
            name = f"{tables[0].table_name}_{'_'.join(determinant)}"
            evidence = f"{', '.join(determinant)} determines {', '.join(moved_columns)} in all rows"
            tables.append(
                ProposedTable(
                    name,
                    "lookup",
                    determinant + moved_columns,
                    determinant,
                    cardinality,
                    evidence,
                )
            )
            return
