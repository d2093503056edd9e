"""Derive table names, column names and column types from file names and header fields."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, regexp_replace, when

from tablewright.schema import Field, TableSpec

# Characters stripped from both ends of a header field, and characters that become "_" in a name.
_STRIP_CHARS = ' \t\r\n"'
_INVALID_NAME_CHAR_PATTERN = "[^a-z0-9_]"


def column_name(header_field: str | None) -> str:
    """Normalize a header field without collapsing underscores: ``' Day-Rate ($)'`` becomes ``day_rate____``."""
    return re.sub(
        _INVALID_NAME_CHAR_PATTERN,
        "_",
        (header_field or "").strip(_STRIP_CHARS).lower(),
    )


def column_name_of(header_field: Column) -> Column:
    """Apply the ``column_name`` normalization as a column expression, for headers stored in a DataFrame."""
    stripped = btrim(coalesce(header_field, lit("")), lit(_STRIP_CHARS))
    return regexp_replace(lower(stripped), _INVALID_NAME_CHAR_PATTERN, "_")


def table_name(file_name: str) -> str:
    """Derive a table name by dropping the last file extension, lowercasing and replacing invalid characters."""
    return re.sub(_INVALID_NAME_CHAR_PATTERN, "_", file_name.rsplit(".", 1)[0].lower())


def are_valid_names(names: Sequence[str]) -> bool:
    """Check that all names are non-empty and unique."""
    return all(names) and len(set(names)) == len(names)


@dataclass(frozen=True)
class TypingRule:
    """Infers column types from names alone, so that the schema never depends on sampled values.

    Columns whose name matches ``bigint_pattern`` are bigints and the rest are strings. ``unique`` lists the names or
    zero-based positions of the columns with a unique constraint, and defaults to all bigint columns.
    The default pattern also matches names such as ``width``, and the default constraint rejects duplicate foreign
    keys, so fact files need a custom rule.
    """

    bigint_pattern: str = "id"
    unique: tuple[str | int, ...] | None = None

    def spec(self, table: str, names: Sequence[str]) -> TableSpec:
        return TableSpec(
            table,
            tuple(self._field(position, name) for position, name in enumerate(names)),
        )

    def data_type_of(self, name: Column) -> Column:
        return when(name.rlike(self.bigint_pattern), "bigint").otherwise("string")

    def _field(self, position: int, name: str) -> Field:
        is_bigint = re.search(self.bigint_pattern, name) is not None
        is_unique = (
            is_bigint
            if self.unique is None
            else name in self.unique or position in self.unique
        )
        return Field(name, "bigint" if is_bigint else "string", unique=is_unique)


UNIQUE_ID_TYPING_RULE = TypingRule()
