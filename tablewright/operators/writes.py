"""Write operations that enforce the constraints declared on each table.

Each statement is atomic, including its cascades. Only written rows are validated, so pre-existing violations do not
block a write. Each operation returns a ``CommitSpec``, which also appends to the audit logs of audited tables.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_if,
    element_at,
    expr,
    isnotnull,
    lit,
    struct,
    substring_index,
    when,
)

from tablewright.errors import ConstraintViolation
from tablewright.operators.audit import apply_mutation
from tablewright.operators.constraints import (
    REASON,
    trim_excess_padding,
    enforce_schema,
    find_duplicate_keys,
    flag_invalid_rows,
    trim_value_padding,
)
from tablewright.operators.mutations import (
    INSERT,
    Mutation,
    apply_statements,
    delete_keys,
    delete_where,
    update_where,
)
from tablewright.operators.referential import find_blocking_rows, cascade_deletes
from tablewright.operators.skew import (
    Lookup,
    broadcast_or_salt,
    lookup_join,
    aggregate_by_keys,
    estimate_task_count,
)
from tablewright.schema import ForeignKey, TableSpec
from tablewright.session import create_local_df, union_all
from tablewright.sources.namespace import Namespace, CommitSpec
from tablewright.sources.scratch import checkpoint, store

APPLIED = "applied"
FOREIGN_KEY = "foreign_key"
# Constraint types, keyed by the first word of the rejection reason. If several are violated, the first listed is reported.
RULE_BY_REASON_PREFIX = {
    "missing": "not_null",
    "repeated": "unique",
    "bad": "check",
    "too": "max_length",
    "unknown": FOREIGN_KEY,
}


def find_rejected_statements(
    namespace: Namespace, spec: TableSpec, statements: DataFrame, key: str | None = None
) -> DataFrame:
    """Return ``statement, rule, reason`` for each statement that would violate a constraint when applied in order.

    ``statements`` has a ``statement`` ordering column and a ``row`` struct, as for ``apply_statements``. They are
    upserts on ``key``, or inserts if no key is given. Validation is batched into a few Spark jobs, plus one extra job
    for each statement that conflicts with an existing row or another statement on a unique column.
    """
    rows = statements.select(col("statement").alias("#statement"), "row.*")
    if "omitted" in statements.columns:
        filled = apply_statements(
            namespace.read_or_empty(spec), statements, key
        ).changes
        rows = filled.select(col("statement").alias("#statement"), "new.*")
    statement = col("#statement").alias("statement")
    num_tasks = estimate_task_count(namespace.spark, statements.count())
    violations = [
        flag_invalid_rows(rows, spec, namespace, tasks=num_tasks)
        .filter(isnotnull(REASON))
        .select(statement, REASON)
    ]
    for columns in dict.fromkeys([*spec.unique_keys, *([(key,)] if key else [])]):
        values = rows.dropna(subset=list(columns)).select(
            statement, struct(*columns).alias("value")
        )
        duplicates = aggregate_by_keys(
            values,
            values.columns,
            lambda df: find_duplicate_keys(df, df.columns),
            num_tasks,
        )
        violations.append(duplicates.select("statement", _duplicate_reason(columns)))
    rejected = checkpoint(_first_violation_per_statement(union_all(violations)))

    unique_keys = [columns for columns in spec.unique_keys if columns != (key,)]
    if unique_keys:
        rejected = _add_unique_conflicts(
            namespace.read_or_empty(spec), statements, key, unique_keys, rejected
        )
    return rejected


def upsert_each(
    namespace: Namespace, table: str, rows: DataFrame, by: Sequence[str]
) -> tuple[CommitSpec, DataFrame]:
    """Upsert rows by primary key, using one statement per distinct value of the ``by`` columns, in ascending order.

    Also returns one row per statement with the ``by`` columns, ``outcome``, and ``inserted`` and ``updated`` counts.
    """
    spec = namespace.spec(table)
    (key,) = spec.primary_key
    statements = trim_excess_padding(rows, spec).select(
        struct(*by).alias("statement"),
        struct(*spec.columns).alias("row"),
        lit(False).alias("is_delete"),
    )
    rejected = find_rejected_statements(namespace, spec, statements, key)
    num_tasks = estimate_task_count(namespace.spark, rows.count())
    mutation = apply_statements(
        namespace[table], store(_exclude_rejected(statements, rejected, num_tasks)), key
    )

    is_insert = col("operation") == INSERT
    counts = [
        count_if(is_insert).alias("inserted"),
        count_if(~is_insert).alias("updated"),
    ]
    outcome = lit(APPLIED).alias("outcome")
    applied = aggregate_by_keys(
        mutation.changes,
        ["statement"],
        lambda df: df.groupBy("statement").agg(outcome, *counts),
        num_tasks,
    )
    outcomes = applied.union(rejected.selectExpr("statement", "rule", "0", "0"))
    commit_spec = apply_mutation(
        namespace, table, Mutation(mutation.table, mutation.changes.drop("statement"))
    )
    return commit_spec, outcomes.select("statement.*", "outcome", "inserted", "updated")


def update_rows(
    namespace: Namespace,
    table: str,
    condition: Column,
    assignments: Mapping[str, Column],
    audit: bool = False,
) -> CommitSpec:
    """Update rows matching ``condition`` in one statement. Raises ``ConstraintViolation`` if the update is invalid."""
    spec = namespace.spec(table)
    target = namespace[table]
    limits = spec.length_limits
    trimmed_assignments = {
        column: trim_value_padding(value, limits[column]) if column in limits else value
        for column, value in assignments.items()
    }
    mutation = update_where(target, condition, trimmed_assignments)
    updated_rows = enforce_schema(mutation.changes.select("new.*"), spec, namespace)
    for columns in spec.unique_keys:
        if assignments.keys() & columns and _introduces_duplicates(
            mutation.table, updated_rows, columns
        ):
            raise ConstraintViolation(
                f"{table}: the update would repeat a value of {', '.join(columns)}"
            )
    raise_if_orphaned(namespace, table, mutation, assignments.keys())
    return apply_mutation(namespace, table, mutation, audit)


def raise_if_orphaned(
    namespace: Namespace,
    table: str,
    mutation: Mutation,
    updated_columns: Collection[str],
) -> None:
    """Raise ``ConstraintViolation`` if changes to ``updated_columns`` remove a value referenced by a foreign key."""
    for child_table, column, foreign_key in _iter_referencing_foreign_keys(
        namespace, table
    ):
        if foreign_key.column in updated_columns:
            removed_keys = mutation.changes.select(
                f"old.{foreign_key.column}"
            ).subtract(mutation.table.select(foreign_key.column))
            if not find_blocking_rows(
                namespace[child_table], removed_keys.toDF(column)
            ).isEmpty():
                raise ConstraintViolation(
                    f"{table}: this would change a {foreign_key.column} that {child_table} uses"
                )


def delete_rows(
    namespace: Namespace, conditions: Mapping[str, Column], audit: bool = False
) -> CommitSpec:
    """Atomically delete each table's matching rows, with cascades. Raises ``DeleteBlocked`` if any row is blocked."""
    deletes = {
        table: delete_where(namespace[table], condition)
        for table, condition in conditions.items()
    }
    return _build_cascade_update(namespace, deletes, audit)


def delete_each(
    namespace: Namespace, table: str, condition: Column
) -> tuple[CommitSpec, DataFrame]:
    """Delete matching rows using one statement per primary key, so a blocked row does not prevent other deletes.

    Also returns one row per statement with the key, ``outcome`` and ``deleted`` count, including cascaded deletes.
    """
    key = namespace.spec(table).primary_key
    rows_to_delete = (
        namespace[table].filter(condition).withColumn("#statement", struct(*key))
    )
    effects = union_all(_iter_delete_effects(namespace, table, rows_to_delete)).groupBy(
        "#statement"
    )
    summary = checkpoint(
        effects.agg(bool_or("blocked").alias("blocked"), count("*").alias("rows"))
    )
    deletion = delete_keys(
        namespace[table], summary.filter("not blocked").select("#statement.*")
    )
    outcome = when(col("blocked"), FOREIGN_KEY).otherwise(APPLIED).alias("outcome")
    outcomes = summary.select(
        "#statement.*", outcome, expr("IF(blocked, 0, rows) AS deleted")
    )
    return _build_cascade_update(namespace, {table: deletion}), outcomes


def _iter_referencing_foreign_keys(
    namespace: Namespace, table: str
) -> Iterator[tuple[str, str, ForeignKey]]:
    for spec in namespace.declarations:
        yield from (
            (spec.name, column, foreign_key)
            for column, foreign_key in spec.foreign_keys.items()
            if foreign_key.table == table
        )


def _build_cascade_update(
    namespace: Namespace, deletes: Mapping[str, Mutation], audit: bool = False
) -> CommitSpec:
    mutations = cascade_deletes(namespace, namespace.declarations, deletes)
    return CommitSpec.combining(
        apply_mutation(namespace, name, mutation, audit and name in deletes)
        for name, mutation in mutations.items()
    )


def _iter_delete_effects(
    namespace: Namespace, table: str, rows_to_delete: DataFrame
) -> Iterator[DataFrame]:
    """Yield ``#statement, blocked``: false for each row to delete, and true for each blocked by a foreign key."""
    yield rows_to_delete.select("#statement", lit(False).alias("blocked"))
    for child_table, column, foreign_key in _iter_referencing_foreign_keys(
        namespace, table
    ):
        parent_keys = rows_to_delete.select(
            col(foreign_key.column).alias(column), "#statement"
        )
        if foreign_key.cascade:
            yield from _iter_delete_effects(
                namespace,
                child_table,
                lookup_join(namespace[child_table], Lookup(parent_keys, column)),
            )
        else:
            referenced_keys = parent_keys.join(
                namespace[child_table].select(column).distinct(), column, "left_semi"
            )
            yield referenced_keys.select("#statement", lit(True).alias("blocked"))


def _duplicate_reason(columns: Sequence[str]) -> Column:
    return lit(f"repeated_{'_'.join(columns)}").alias(REASON)


def _first_violation_per_statement(violations: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and ``reason`` per statement, given ``statement, reason`` rows."""
    rank = (
        array_position(
            lit(list(RULE_BY_REASON_PREFIX)), substring_index(REASON, "_", 1)
        )
        .cast("int")
        .alias("rank")
    )
    first_violations = violations.groupBy("statement").agg(
        F.min(struct(rank, REASON)).alias("first")
    )
    rule = element_at(lit(list(RULE_BY_REASON_PREFIX.values())), col("first.rank"))
    return first_violations.select("statement", rule.alias("rule"), "first.reason")


def _add_unique_conflicts(
    target: DataFrame,
    statements: DataFrame,
    key: str | None,
    unique_keys: Sequence[Sequence[str]],
    rejected: DataFrame,
) -> DataFrame:
    """Extend ``rejected`` with statements that duplicate the current unique key of an existing or earlier written row."""

    def find_conflict_candidates(columns: Sequence[str]) -> DataFrame:
        existing = target.select(struct("*").alias("row"))
        rows = statements.select("statement", "row").unionByName(
            existing, allowMissingColumns=True
        )
        key_values = rows.select(
            "statement",
            struct(*(col("row")[column] for column in columns)).alias("value"),
            (col("row")[key] if key else lit(None)).alias("owner"),
        ).filter(" and ".join(f"row.`{column}` is not null" for column in columns))
        is_shared = expr(
            "count(*) > 1 AND (count(owner) < count(*) OR min(owner) != max(owner)) AS shared"
        )
        shared_values = (
            key_values.groupBy("value").agg(is_shared).filter("shared").select("value")
        )
        conflicting_rows = broadcast_or_salt(
            key_values.dropna(subset="statement"),
            Lookup(shared_values, "value", "left_semi"),
        )
        return conflicting_rows.select("statement")

    def apply_to_target(batch: DataFrame) -> DataFrame:
        if key is None:
            return target.unionByName(batch.select("row.*"), allowMissingColumns=True)
        return apply_statements(target, batch, key).table

    candidates = union_all(map(find_conflict_candidates, unique_keys)).distinct()
    for row in candidates.orderBy("statement").toLocalIterator():
        candidate = create_local_df(target.sparkSession, [row], candidates.schema)
        statement_id = candidate.scalar()
        current_statement = statements.filter(col("statement") == statement_id)
        updated_table = apply_to_target(
            _exclude_rejected(
                statements.filter(col("statement") < statement_id), rejected
            ).unionByName(current_statement)
        )
        if violated_keys := [
            columns
            for columns in unique_keys
            if _introduces_duplicates(
                updated_table, current_statement.select("row.*"), columns
            )
        ]:
            rejected = checkpoint(
                _first_violation_per_statement(
                    rejected.drop("rule").union(
                        candidate.select("*", _duplicate_reason(violated_keys[0]))
                    )
                )
            )
    return rejected


def _exclude_rejected(
    statements: DataFrame, rejected: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    return broadcast_or_salt(
        statements,
        Lookup(rejected.select("statement"), "statement", "left_anti"),
        tasks=num_tasks,
    )


def _introduces_duplicates(
    table: DataFrame, written_rows: DataFrame, columns: Sequence[str]
) -> bool:
    duplicates = find_duplicate_keys(table, columns)
    return not duplicates.join(
        written_rows.select(*columns).distinct(), list(columns), "left_semi"
    ).isEmpty()
