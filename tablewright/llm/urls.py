"""Parse URLs into their parts without decoding them. Any port or user name remains part of the host."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract

from tablewright.llm.words import ascii_lower

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def parse_url_parts(url: Column | str) -> dict[str, Column]:
    """Extract ``host`` (ASCII-lowercased), ``path`` and ``query`` after the first ``://``; all are empty without it."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return {"host": ascii_lower(host), "path": path, "query": query}
