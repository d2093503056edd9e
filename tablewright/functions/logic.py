"""Helpers for combining and reusing column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, explode_outer, isnull, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(isnull(column) for column in columns)


def is_true(condition: Column) -> Column:
    """Coalesce a condition to false, so that negating it keeps the rows where it was null."""
    return coalesce(condition, lit(False))


def first_matching_label(conditions: dict[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(None).cast("string"))


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression in a projection so that downstream filters do not re-evaluate it.

    Spark inlines an expression into every filter pushed below it, but cannot push those filters below a generator.
    """
    return explode_outer(array(expr))
