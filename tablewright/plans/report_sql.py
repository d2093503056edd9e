"""DuckDB reference queries for the report jobs."""

from tablewright.plans.tables_sql import STAGED_ITEMS, STORED_LINKS, render_each

_COLUMNS = [
    "customer_name",
    "age",
    "title",
    "release_date",
    "director_name",
    "genre_name",
    "rental_date",
]


def _name_lists_sql(links_table: str) -> str:
    agg_template = "array_to_string(list_sort(list(item_name) FILTER (dimension = '{0}')), ', ') AS {0}_name"
    return f"SELECT movie_id, {render_each(agg_template, ['genre', 'director'], ', ')} FROM {links_table} GROUP BY movie_id"


def _keyed_report_sql(links_table: str) -> str:
    return f"""
    SELECT rental_id, {", ".join(_COLUMNS)}
    FROM movie_rental
    JOIN rental_customer USING (customer_id) JOIN movie USING (movie_id) JOIN ({_name_lists_sql(links_table)}) USING (movie_id)
    WHERE genre_name IS NOT NULL AND director_name IS NOT NULL"""


KEYED_REPORT = f"WITH {STORED_LINKS} {_keyed_report_sql('stored_links')}"

RENTAL_DETAIL = f"SELECT * EXCLUDE (rental_id) FROM ({KEYED_REPORT})"

_CSV_FIELD = r"""CASE
    WHEN regexp_matches({0}::VARCHAR, '^$|[,"\r\n]') THEN '"' || replace({0}::VARCHAR, '"', '""') || '"'
    ELSE coalesce({0}::VARCHAR, '')
END"""

EXPORT_RENTAL_DETAIL_CSV = f"""
SELECT concat_ws(',', {render_each(_CSV_FIELD, _COLUMNS, ", ")}) AS csv_record FROM ({RENTAL_DETAIL})
"""

EXPORT_RENTAL_DETAIL_BY_MONTH = f"""
SELECT coalesce(strftime(rental_date, '%Y-%m'), 'unknown') AS rental_month, * FROM ({RENTAL_DETAIL})
"""

REFRESH_RENTAL_DETAIL = f"""
WITH {STORED_LINKS}, {STAGED_ITEMS},
later_links AS (
    FROM stored_links UNION ALL (SELECT dimension, movie_id, item_name FROM staged_items EXCEPT FROM stored_links)
), earlier AS ({_keyed_report_sql("stored_links")}
), later AS ({_keyed_report_sql("later_links")})
SELECT rental_id, director_name, genre_name,
       CASE WHEN rental_id IN (SELECT rental_id FROM earlier) THEN 'changed' ELSE 'added' END AS action
FROM (FROM later EXCEPT FROM earlier)
"""

EXPLAIN_DROPPED_RENTALS = f"""
WITH {STORED_LINKS}, flagged AS (
    SELECT DISTINCT rental_id,
           NOT EXISTS (FROM rental_customer c WHERE c.customer_id = r.customer_id) AS no_customer,
           NOT EXISTS (FROM movie m WHERE m.movie_id = r.movie_id) AS no_movie,
           NOT EXISTS (FROM stored_links l WHERE l.movie_id = r.movie_id AND dimension = 'genre') AS no_genre,
           NOT EXISTS (FROM stored_links l WHERE l.movie_id = r.movie_id AND dimension = 'director') AS no_director
    FROM movie_rental r
)
FROM flagged WHERE no_customer OR no_movie OR no_genre OR no_director
"""

DENORMALIZE_MOVIE_CATALOG = f"WITH {STORED_LINKS} FROM movie LEFT JOIN ({_name_lists_sql('stored_links')}) USING (movie_id)"

QUERY_SAVED_VIEW = f"""
WITH {STORED_LINKS}, named_links AS (FROM stored_links WHERE item_name <> '')
SELECT title, release_date, director_name, genre_name, count(*) AS rentals, max(rental_date) AS last_rental
FROM ({_keyed_report_sql("named_links")}) GROUP BY ALL
"""
