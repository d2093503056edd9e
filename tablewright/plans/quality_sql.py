"""DuckDB reference queries for the data quality jobs."""

from tablewright.plans.tables_sql import STAGED_ITEMS, STATUSES, render_each

FOREIGN_KEYS = [
    ("movie_rental", "customer_id", "rental_customer"),
    ("movie_rental", "movie_id", "movie"),
    ("movie_genre", "movie_id", "movie"),
    ("movie_genre", "genre_id", "genre"),
    ("movie_director", "movie_id", "movie"),
    ("movie_director", "director_id", "director"),
]

CHECK_REQUIRED_VALUES = render_each(
    "SELECT '{0}' AS table_name, {1} AS row_id, '{2}' AS column_name FROM {0} WHERE {2} IS NULL",
    [
        ("rental_customer", "customer_id", "customer_name"),
        ("staging_movie", "movie_id", "title"),
        *(
            ("movie_rental", "rental_id", column)
            for column in ("customer_id", "movie_id", "rental_date", "due_date")
        ),
    ],
)

CHECK_UNIQUE_VALUES = render_each(
    """SELECT '{0}' AS table_name, '{1}' AS column_name, {1}::VARCHAR AS repeated_value, count(*) AS occurrences
       FROM {0} GROUP BY {1} HAVING count({1}) > 1""",
    [
        ("rental_customer", "email"),
        ("staging_movie", "movie_id"),
        ("director", "director_name"),
    ],
)

CHECK_PRIMARY_KEYS = f"""
WITH {STAGED_ITEMS}, all_keys (target_table, key_id, key_item) AS (
    SELECT 'movie_' || dimension, movie_id, item_name FROM staged_items
    UNION ALL SELECT 'movie', movie_id, NULL FROM staging_movie
    UNION ALL SELECT 'movie_rental', rental_id, NULL FROM movie_rental
)
SELECT *, count(*) AS occurrences, CASE WHEN key_id IS NULL THEN 'null_key' ELSE 'repeated' END AS problem
FROM all_keys GROUP BY target_table, key_id, key_item HAVING key_id IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEYS = render_each(
    """SELECT '{0}' AS child_table, '{1}' AS column_name, {1} AS missing_id, count(*) AS child_rows
       FROM {0} ANTI JOIN {2} USING ({1}) WHERE {1} IS NOT NULL GROUP BY {1}""",
    FOREIGN_KEYS,
)

CHECK_RENTAL_STATUS = f"SELECT * FROM movie_rental WHERE status NOT IN {STATUSES}"

CHECK_RENTAL_DATES = render_each(
    "SELECT DISTINCT rental_id, '{0}' AS rule, rental_date, due_date, return_date, status FROM movie_rental WHERE {1}",
    [
        ("not_due_before_rented", "due_date < rental_date"),
        ("not_returned_before_rented", "return_date < rental_date"),
        ("returned_has_return_date", "status = 'returned' AND return_date IS NULL"),
        (
            "still_out_has_no_return_date",
            "status IN ('rented', 'lost') AND return_date IS NOT NULL",
        ),
    ],
)

CHECK_TEXT_LENGTHS = f"""
WITH {STAGED_ITEMS}, texts (table_name, row_id, column_name, text, max_length) AS (
    SELECT 'staging_movie', movie_id, dimension, item_name, max_length FROM staged_items
    UNION ALL SELECT 'staging_movie', movie_id, 'title', title, 255 FROM staging_movie
    UNION ALL SELECT 'movie_rental', rental_id, 'status', status, 20 FROM movie_rental
    UNION ALL SELECT 'rental_customer', customer_id, 'customer_name', customer_name, 100 FROM rental_customer
    UNION ALL SELECT 'rental_customer', customer_id, 'gender', gender, 10 FROM rental_customer
    UNION ALL SELECT 'rental_customer', customer_id, 'phone', phone, 20 FROM rental_customer
    UNION ALL SELECT 'rental_customer', customer_id, 'email', email, 100 FROM rental_customer
)
SELECT table_name, row_id, column_name, length(text)::INT AS value_length,
       CASE WHEN trim(text[max_length + 1:], ' ') = '' THEN 'cut' ELSE 'reject' END AS action
FROM texts WHERE length(text) > max_length
"""
