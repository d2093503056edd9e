"""Query a namespace's tables and saved views by name from any session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.sources.namespace import Namespace


def query(namespace: Namespace, sql: str) -> DataFrame:
    """Run SQL against the current namespace snapshot. Tables and views are bound as CTEs scoped to this query."""
    queries = [
        text.replace("{", "{{").replace("}", "}}")
        for text in (*namespace.views.values(), sql.rstrip("; \n"))
    ]
    referenced_tables = [
        name
        for name in namespace
        if any(name.lower() in text.lower() for text in queries)
    ]
    ctes = [
        f"`{name}` AS (SELECT * FROM {{table{index}}})"
        for index, name in enumerate(referenced_tables)
    ]
    ctes += [
        f"`{name}` AS ({text}\n)"
        for name, text in zip([*namespace.views, "#result"], queries, strict=True)
    ]
    tables = {
        f"table{index}": namespace[name] for index, name in enumerate(referenced_tables)
    }
    statement = f"WITH {', '.join(ctes)} SELECT * FROM `#result`"
    return (
        namespace.spark.sql(statement, **tables)
        if tables
        else namespace.spark.sql(statement.format())
    )
