"""Row images: full rows serialized as JSON objects for the audit log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    from_json,
    lit,
    to_json,
    when,
)

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def to_row_image(row: Column | str) -> Column:
    """Serialize a struct to compact JSON, including null fields. Returns null for a null struct."""
    return to_json(row, _WRITE_OPTIONS)


def parse_row_image(image: Column | str, ddl: str) -> Column:
    """Parse a row image with the schema in ``ddl``. Select the result, then call ``extract_image_row`` on that column.

    Using two steps prevents Spark from reparsing the JSON for each reference. The image is wrapped in an object
    with a trailing sentinel key, because ``from_json`` otherwise ignores anything after the first value.
    """
    wrapped = concat(lit('{"row":'), image, lit(',"complete":true}'))
    return from_json(
        wrapped, f"row struct<{ddl}>, complete boolean, error string", _READ_OPTIONS
    )


def extract_image_row(parsed: Column) -> Column:
    """Return the row from a parsed image, or null if the image is missing or malformed. Missing keys become null."""
    return when(parsed["complete"] & parsed["error"].isNull(), parsed["row"])


def differing_columns(left: Column, right: Column, columns: Iterable[str]) -> Column:
    """List the fields that differ (null-safe) between two structs, in ``columns`` order. Empty if a struct is null."""
    both_not_null = left.isNotNull() & right.isNotNull()
    names = [
        when(both_not_null & ~left[column].eqNullSafe(right[column]), column)
        for column in columns
    ]
    return array_compact(array(*names))
