"""Column expressions for length limits, delimited lists and name matching."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    transform,
    trim,
    when,
)

_WHITESPACE_PATTERN = "[ \t\r\n\N{NO-BREAK SPACE}]+"


def too_long(text: Column | str, max_length: int) -> Column:
    """Return true where the text exceeds ``max_length`` characters, ignoring trailing spaces."""
    return length(rtrim(text)) > max_length


def list_items(text: Column | str, separator: str = ",") -> Column:
    """Split a delimited string into an array of trimmed items.

    Returns null for null or ``''``. Empty items, as in ``a,,b``, are preserved.
    """
    items = split(nullif(text, lit("")), re.escape(separator))
    return transform(items, lambda item: trim(item))


def concat_sorted(column: Column | str, separator: str = ", ") -> Column:
    """Concatenate a group's non-null values in binary sort order, keeping duplicates. Null if there are none."""
    return when(
        count(column) > 0, array_join(sort_array(collect_list(column)), separator)
    )


def folded_name(name: Column | str) -> Column:
    """Normalize a name for matching by lowercasing it, collapsing whitespace and trimming."""
    return trim(regexp_replace(lower(name), _WHITESPACE_PATTERN, " "))
