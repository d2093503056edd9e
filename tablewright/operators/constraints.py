"""Set-based constraint checks. Each check returns its violations as a DataFrame.

Checks follow SQL semantics: nulls violate only NOT NULL constraints, ``''`` is not null, and strings compare exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    substring,
    when,
)

from tablewright.errors import ConstraintViolation
from tablewright.functions.logic import any_null, any_of, first_matching_label
from tablewright.functions.text import list_items, too_long
from tablewright.operators.skew import (
    HotKeys,
    Lookup,
    find_hot_keys,
    is_broadcastable,
    lookup_join,
)
from tablewright.schema import TableSpec
from tablewright.session import create_local_df, union_all

REASON = "reason"


def find_missing_values(
    df: DataFrame, row_id: str, columns: Sequence[str]
) -> DataFrame:
    """Return one ``row_id, column_name`` row for each null in a required column."""
    null_columns = array_compact(
        array(*(when(isnull(column), column) for column in columns))
    )
    return df.filter(any_null(columns)).select(
        col(row_id).alias("row_id"), explode(null_columns).alias("column_name")
    )


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ignoring keys that contain a null."""
    return _count_by_key(df.dropna(subset=list(columns)), columns).filter(
        "occurrences > 1"
    )


def find_primary_key_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return keys that contain a null (``problem`` is ``null_key``) or have multiple ``occurrences`` (``repeated``)."""
    violation_type = first_matching_label(
        {"null_key": any_null(columns), "repeated": col("occurrences") > 1}
    )
    return (
        _count_by_key(df, columns)
        .withColumn("problem", violation_type)
        .filter("problem is not null")
    )


def find_foreign_key_violations(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null foreign key absent from the parent as ``missing_id``, with its number of ``child_rows``.

    The child is aggregated by key before the join, so hot keys do not cause skew.
    """
    key_counts = _count_by_key(child.dropna(subset=column), [column]).toDF(
        "missing_id", "child_rows"
    )
    return key_counts.join(
        parent.select(col(parent_column).alias("missing_id")), "missing_id", "left_anti"
    )


def find_check_violations(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows where ``condition`` is false. Rows where it evaluates to null pass."""
    return df.filter(~condition)


def find_length_violations(
    df: DataFrame,
    row_id: str,
    limits: Mapping[str, int],
    item_limits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Report each value or list item over its length limit, and whether a load would ``cut`` or ``reject`` it."""
    length_checks = {column: (array(column), limit) for column, limit in limits.items()}
    length_checks |= {
        column: (list_items(column), limit)
        for column, limit in (item_limits or {}).items()
    }
    check_structs = [
        struct(
            lit(column).alias("column_name"),
            lit(limit).alias("max_length"),
            values.alias("texts"),
        )
        for column, (values, limit) in length_checks.items()
    ]
    return (
        df.filter(
            any_of(
                length(column) > limit for column, (_, limit) in length_checks.items()
            )
        )
        .select(col(row_id).alias("row_id"), inline(array(*check_structs)))
        .withColumn("text", explode("texts"))
        .filter("length(text) > max_length")
        .selectExpr(
            "row_id",
            "column_name",
            "length(text) AS value_length",
            "if(length(rtrim(text)) > max_length, 'reject', 'cut') AS action",
        )
    )


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add declared columns missing from ``df``, filled with their default or null. Explicit nulls are preserved."""
    existing = set(df.columns)
    return df.withColumns(
        {
            f.name: lit(f.default).cast(f.data_type)
            for f in spec.fields
            if f.name not in existing
        }
    )


def trim_excess_padding(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Truncate values to their declared length when the excess consists only of trailing spaces."""
    return df.withColumns(
        {
            column: trim_value_padding(col(column), limit)
            for column, limit in spec.length_limits.items()
        }
    )


def trim_value_padding(value: Column, limit: int) -> Column:
    return when(too_long(value, limit), value).otherwise(substring(value, 1, limit))


def count_violations(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows that violate each declared constraint, returning ``column_name, rule, violations``.

    A primary key is a ``not_null`` rule on each of its columns plus one ``unique`` rule. Row-level rules share a
    single scan, and each key rule shuffles only its own pre-aggregated column.
    """
    row_rules = {
        (column, "not_null"): isnull(column)
        for column in (*spec.primary_key, *spec.required)
    }
    row_rules |= {
        (column, "max_length"): too_long(column, limit)
        for column, limit in spec.length_limits.items()
    }
    row_rules |= {
        (column, "check"): is_invalid
        for column, is_invalid in _disallowed_value_conditions(spec).items()
    }

    def build_result_columns(column: str, rule: str, count: Column) -> list[Column]:
        violations = coalesce(count, lit(0)).alias("violations")
        return [lit(column).alias("column_name"), lit(rule).alias("rule"), violations]

    counts = [
        create_local_df(
            df.sparkSession, [], "column_name string, rule string, violations bigint"
        )
    ]
    if row_rules:
        rule_counts = [
            struct(*build_result_columns(*rule, count_if(is_invalid)))
            for rule, is_invalid in row_rules.items()
        ]
        counts.append(
            df.agg(array(*rule_counts).alias("rules")).select(inline("rules"))
        )
    for key in spec.unique_keys:
        counts.append(
            find_duplicate_keys(df, key).agg(
                *build_result_columns(",".join(key), "unique", F.sum("occurrences"))
            )
        )
    for column, parent in spec.foreign_keys.items():
        missing_keys = find_foreign_key_violations(
            df, column, parents[parent.table], parent.column
        )
        counts.append(
            missing_keys.agg(
                *build_result_columns(column, "foreign_key", F.sum("child_rows"))
            )
        )
    return union_all(counts)


def enforce_schema(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Conform ``df`` to the declared schema, applying defaults. Raise ``ConstraintViolation`` if any row is invalid."""
    typed = apply_defaults(df, spec).select(
        *(col(f.name).cast(f.data_type) for f in spec.fields)
    )
    conformed = trim_excess_padding(typed, spec)
    failed_rules = (
        count_violations(conformed, spec, parents).filter("violations > 0").collect()
    )
    if failed_rules:
        details = "; ".join(
            f"{rule.violations} rows break {rule.rule} on {rule.column_name}"
            for rule in failed_rules
        )
        raise ConstraintViolation(f"{spec.name}: {details}")
    return conformed


def find_hot_foreign_keys(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> HotKeys:
    """Find the hot keys that ``flag_invalid_rows`` must salt. Useful when ``df`` is cheaper to scan than its input."""
    return find_hot_keys(
        df,
        *(
            column
            for column, parent in spec.foreign_keys.items()
            if not is_broadcastable(parents[parent.table])
        ),
    )


def flag_invalid_rows(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    hot_keys: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Trim excess padding and add ``reason``: the first constraint the row violates (excluding uniqueness), or null.

    In order of precedence, the reasons are ``missing_value``, ``bad_<column>`` for a value outside the allowed set,
    ``too_long``, and ``unknown_<entity>`` for an ``<entity>_id`` missing from its parent table.
    ``hot_keys`` and ``tasks`` are passed to ``lookup_join`` for the parent table joins.
    """
    rules = {
        "missing_value": any_null(dict.fromkeys([*spec.primary_key, *spec.required]))
    }
    rules |= {
        f"bad_{column}": is_invalid
        for column, is_invalid in _disallowed_value_conditions(spec).items()
    }
    rules["too_long"] = any_of(
        too_long(column, limit) for column, limit in spec.length_limits.items()
    )
    lookups = []
    for column, parent in spec.foreign_keys.items():
        parent_keys = parents[parent.table].select(
            col(parent.column).alias(column), lit(True).alias(f"_has_{column}")
        )
        lookups.append(Lookup(parent_keys, column, "left"))
        rules[f"unknown_{column.removesuffix('_id')}"] = isnotnull(column) & isnull(
            f"_has_{column}"
        )
    joined = lookup_join(
        trim_excess_padding(df, spec), *lookups, hot=hot_keys, tasks=tasks
    )
    return joined.select(*df.columns, first_matching_label(rules).alias(REASON))


def flag_unique_violations(
    flagged_df: DataFrame, key: str, column: str, existing_df: DataFrame
) -> DataFrame:
    """Flag valid rows as ``repeated_<column>`` if their value is in ``existing_df`` or a valid row with a lower key.

    The first occurrence of each value is found by aggregation and joined back on the unique ``key``, so a heavily
    duplicated value does not create a skewed partition.
    """
    is_candidate = isnull(REASON) & isnotnull(column)
    first_occurrences = (
        flagged_df.filter(is_candidate)
        .groupBy(column)
        .agg(F.min(key).alias(key))
        .join(existing_df.select(column), column, "left_anti")
        .select(key, lit(True).alias("_first"))
    )
    reason = when(is_candidate & isnull("_first"), f"repeated_{column}").otherwise(
        col(REASON)
    )
    return (
        flagged_df.join(first_occurrences, key, "left")
        .withColumn(REASON, reason)
        .select(*flagged_df.columns)
    )


def _count_by_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("occurrences"))


def _disallowed_value_conditions(spec: TableSpec) -> dict[str, Column]:
    return {
        field.name: ~col(field.name).isin(*field.allowed)
        for field in spec.fields
        if field.allowed
    }
