"""DuckDB reference queries for the schema design jobs. Key and dependency searches test every column subset."""

from tablewright.plans.tables import (
    CUSTOMERS,
    MOVIE,
    MOVIE_GENRE,
    MOVIE_RENTAL,
    RENTAL_CUSTOMER,
    STAGING_MOVIE,
)
from tablewright.plans.tables_sql import render_each, items
from tablewright.schema import TableSpec

DETECT_MULTIVALUED_COLUMNS = render_each(
    """SELECT '{0}' AS column_name, count(nullif("{0}", '')) AS filled_cells,
              count(*) FILTER ("{0}" LIKE '%,%') AS multivalued_cells,
              coalesce(max(len(string_split(nullif("{0}", ''), ','))), 0)::INT AS max_items
       FROM staging_movie""",
    STAGING_MOVIE.columns[1:],
)

FIRST_NORMAL_FORM = f"""
SELECT * REPLACE (unnest(list_distinct({items("director")})) AS director)
FROM (SELECT * REPLACE (unnest(list_distinct({items("genre")})) AS genre) FROM staging_movie)
"""

CHECK_FUNCTIONAL_DEPENDENCIES = render_each(
    """SELECT '{0}' AS table_name, '{1}' AS determinant, '{2}' AS dependent, {1}::VARCHAR AS determinant_value,
              count(DISTINCT ["{2}"]) AS dependent_values, count(*) AS row_count
       FROM {0} WHERE {1} IS NOT NULL GROUP BY {1} HAVING dependent_values > 1""",
    [
        *(
            ("staging_movie", "movie_id", column)
            for column in STAGING_MOVIE.columns[1:]
        ),
        ("staging_movie", "released", "year"),
        ("customers", "city", "state"),
        ("customers", "state", "country"),
    ],
)

_SPLITS = render_each(
    """SELECT '{0}' AS split_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM {1})) AS original_rows,
              count(*) AS rejoined_rows
       FROM (SELECT DISTINCT {3} FROM {1}) a
       JOIN (SELECT DISTINCT {4} FROM {1}) b ON a.{2} IS NOT DISTINCT FROM b.{2}""",
    [
        (
            "catalog",
            "combinations",
            "movie_id",
            "movie_id, genre",
            "movie_id, director",
        ),
        (
            "city",
            "customers",
            "city",
            "city, state, country",
            "* EXCLUDE (state, country)",
        ),
        ("state", "customers", "state", "state, country", "* EXCLUDE (country)"),
    ],
)

CHECK_LOSSLESS_SPLIT = f"""
WITH combinations AS (SELECT movie_id, genre, director FROM ({FIRST_NORMAL_FORM}))
SELECT *, original_rows = rejoined_rows AS lossless FROM ({_SPLITS})
"""


def _build_column_sets_cte(*specs: TableSpec) -> str:
    """Build a CTE with the sorted ``names``, ``value_count`` and ``has_nulls`` of every column subset of each table."""

    def build_table_query(spec: TableSpec) -> str:
        grouped_names_sql = render_each(
            "CASE WHEN grouping({0}) = 0 THEN '{0}' END", spec.columns, ", "
        )
        has_nulls_sql = render_each(
            "(grouping({0}) = 0 AND {0} IS NULL)", spec.columns, " OR "
        )
        return f"""
        SELECT '{spec.name}' AS table_name, names, count(found) AS value_count,
               coalesce(bool_or(found), false) AS has_nulls
        FROM (
            SELECT [name FOR name, place IN {sorted(spec.columns)} IF (mask >> (place - 1)) & 1 = 1] AS names
            FROM range({2 ** len(spec.columns)}) masks (mask)
        ) LEFT JOIN (
            SELECT list_sort(list_distinct([{grouped_names_sql}])) AS names, {has_nulls_sql} AS found
            FROM {spec.name} GROUP BY CUBE ({", ".join(spec.columns)}) HAVING count(*) > 0
        ) USING (names) GROUP BY names"""

    return "column_sets AS (" + " UNION ALL ".join(map(build_table_query, specs)) + ")"


DISCOVER_FUNCTIONAL_DEPENDENCIES = f"""
WITH {_build_column_sets_cte(CUSTOMERS, MOVIE)}, holding AS (
    SELECT table_name, a.names, [name FOR name IN b.names IF name NOT IN a.names][1] AS dependent
    FROM column_sets a JOIN column_sets b USING (table_name, value_count)
    WHERE len(b.names) = len(a.names) + 1 AND list_has_all(b.names, a.names)
)
SELECT table_name, array_to_string(names, ',') AS determinant, dependent FROM holding
WHERE NOT EXISTS (
    FROM holding smaller
    WHERE smaller.table_name = holding.table_name AND smaller.dependent = holding.dependent
      AND len(smaller.names) < len(holding.names) AND list_has_all(holding.names, smaller.names)
)
"""

DISCOVER_CANDIDATE_KEYS = f"""
WITH {_build_column_sets_cte(CUSTOMERS, RENTAL_CUSTOMER, MOVIE, MOVIE_RENTAL, MOVIE_GENRE)}, identifying AS (
    FROM column_sets WHERE len(names) > 0 QUALIFY value_count = max(value_count) OVER (PARTITION BY table_name)
)
SELECT table_name, array_to_string(names, ',') AS key_columns, has_nulls FROM identifying
WHERE NOT EXISTS (
    FROM identifying smaller
    WHERE smaller.table_name = identifying.table_name
      AND len(smaller.names) < len(identifying.names) AND list_has_all(identifying.names, smaller.names)
)
"""
