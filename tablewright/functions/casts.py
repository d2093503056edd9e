"""Strict string casts. Each parser returns null unless the string is a valid value of the target type.

Spark's built-in casts are too lenient for validation: they accept a bare year as a date and ignore tabs around numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = rf"^{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"
_YEAR_FIRST_PATTERN = rf"^ *+{_YEAR_PATTERN}-[0-9]{{1,2}}-[0-9]{{1,2}} *+\z"
_MONTH_FIRST_PATTERN = rf"^ *+([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN}) *+\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer that fits ``data_type``, ignoring leading and trailing spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-M-d`` or ``M/d/yyyy`` format, ignoring leading and trailing spaces."""
    year_first = when(text.rlike(_YEAR_FIRST_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_PATTERN),
        regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2"),
    )
    return year_first.try_cast("date")


def parse_as(text: Column, data_type: str) -> Column:
    """Cast a string to a declared column type. Dates must match ``yyyy-MM-dd`` exactly."""
    if data_type == "string":
        return text
    if data_type in INTEGER_TYPES:
        return parse_integer(text, data_type)
    if data_type == "date":
        return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    return text.try_cast(data_type)


def is_parse_failure(text: Column, parsed: Column) -> Column:
    """Return true where a non-null string failed to parse."""
    return text.isNotNull() & parsed.isNull()
