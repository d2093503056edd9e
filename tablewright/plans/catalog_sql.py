"""DuckDB reference queries for the expected results of the catalog jobs."""

from tablewright.plans.tables_sql import (
    STAGED_ITEMS,
    STORED_LINKS,
    TYPED_MOVIES,
    date,
    render_each,
    parse_integer_sql,
    items,
)

_MOVIE_COLUMNS = "movie_id, title, year, rating, runtime, release_date"

LOAD_CATALOG_INCREMENT = f"""
WITH {TYPED_MOVIES}, {STORED_LINKS}, {STAGED_ITEMS}
SELECT dimension, movie_id, item_name FROM staged_items
WHERE movie_id IN (SELECT movie_id FROM typed_movies WHERE single_id AND items_fit)
EXCEPT FROM stored_links
"""

INSERT_NEW_MOVIES_ONLY = f"""
WITH {TYPED_MOVIES}
SELECT {_MOVIE_COLUMNS} FROM typed_movies ANTI JOIN movie USING (movie_id)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY {render_each("{} NULLS FIRST", _MOVIE_COLUMNS.split(", "), ", ")}) = 1
"""

UPSERT_MOVIE_CORRECTIONS = f"""
WITH {TYPED_MOVIES}, loading AS (FROM typed_movies WHERE single_id)
SELECT {_MOVIE_COLUMNS}, CASE WHEN movie_id IN (SELECT movie_id FROM movie) THEN 'updated' ELSE 'inserted' END AS action
FROM loading
UNION ALL
SELECT *, 'kept' FROM movie ANTI JOIN loading USING (movie_id)
"""

EXTEND_DIMENSIONS = f"""
WITH {STAGED_ITEMS},
stored (dimension, item_id, item_name) AS (SELECT 'genre', * FROM genre UNION ALL SELECT 'director', * FROM director),
unseen AS (
    SELECT dimension, item_name, min([movie_id, place]) AS first_seen
    FROM staged_items ANTI JOIN stored USING (dimension, item_name)
    WHERE movie_id IS NOT NULL AND length(item_name) <= max_length
    GROUP BY ALL
)
SELECT dimension, item_name,
       (SELECT coalesce(max(item_id), 0) FROM stored WHERE stored.dimension = unseen.dimension)
       + row_number() OVER (PARTITION BY dimension ORDER BY first_seen, item_name) AS item_id
FROM unseen
"""

SYNC_CATALOG_LINKS = f"""
WITH {STAGED_ITEMS}, {STORED_LINKS},
corrected AS (SELECT movie_id FROM staging_movie SEMI JOIN movie USING (movie_id) GROUP BY ALL HAVING count(*) = 1),
listed AS (SELECT dimension, movie_id, item_name FROM staged_items WHERE length(item_name) <= max_length)
FROM (
    SELECT *, 'add' AS action FROM (FROM listed EXCEPT FROM stored_links)
    UNION ALL
    SELECT *, 'remove' FROM (FROM stored_links EXCEPT FROM listed)
) WHERE movie_id IN (FROM corrected)
"""

LANGUAGE_AND_COUNTRY_LINKS = f"""
SELECT DISTINCT * FROM (
    SELECT 'language' AS dimension, movie_id, unnest({items("language")}) AS item_name FROM staging_movie
    UNION ALL
    SELECT 'country', movie_id, unnest({items("country")}) FROM staging_movie
) WHERE movie_id IS NOT NULL
"""

CAST_MOVIE_YEARS_AND_DATES = f"""
SELECT movie_id, number AS year, release_date, s.year IS NULL OR number IS NOT NULL AS year_ok,
       released IS NULL OR release_date IS NOT NULL AS released_ok
FROM (SELECT *, {parse_integer_sql("year", "INT")} AS number, {date("released")} AS release_date FROM staging_movie) s
"""
