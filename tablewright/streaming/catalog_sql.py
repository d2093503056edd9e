"""DuckDB reference query for the output of the catalog stream, excluding generated surrogate keys."""

from tablewright.plans.tables_sql import STAGED_ITEMS

STREAMED_LINKS = f"""
WITH {STAGED_ITEMS}
SELECT DISTINCT dimension, movie_id, item_name FROM staged_items
WHERE movie_id IS NOT NULL AND length(item_name) <= max_length
"""
