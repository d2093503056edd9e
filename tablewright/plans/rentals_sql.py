"""DuckDB reference queries for the customer and rental load jobs."""

from tablewright.plans.quality_sql import FOREIGN_KEYS
from tablewright.plans.tables_sql import (
    CUSTOMER_OUTCOMES,
    STATUSES,
    TYPED_MOVIES,
    render_each,
    fits_length_sql,
    rental_outcomes,
)

_LOADED_CUSTOMERS = "SELECT customer_id FROM customer_outcomes WHERE outcome = 'loaded'"

LOAD_CUSTOMERS_AND_RENTALS = f"""
WITH {CUSTOMER_OUTCOMES},
{rental_outcomes(_LOADED_CUSTOMERS, "SELECT movie_id FROM movie")}
SELECT 'rental_customer' AS table_name, customer_id AS row_id, outcome FROM customer_outcomes
UNION ALL
SELECT 'movie_rental', rental_id, outcome FROM rental_outcomes
"""

RETRY_QUARANTINED_RENTALS = f"""
WITH {CUSTOMER_OUTCOMES}, {TYPED_MOVIES},
{rental_outcomes(_LOADED_CUSTOMERS, "SELECT movie_id FROM movie UNION SELECT movie_id FROM typed_movies")}
SELECT rental_id, earlier.outcome AS earlier_outcome, later.outcome
FROM ({LOAD_CUSTOMERS_AND_RENTALS}) earlier JOIN rental_outcomes later ON row_id = rental_id
WHERE table_name = 'movie_rental' AND earlier.outcome <> 'loaded'
"""

_LENGTH_LIMITS = [
    ("rental_customer", "customer_name", 100),
    ("rental_customer", "gender", 10),
    ("rental_customer", "phone", 20),
    ("rental_customer", "email", 100),
    ("movie", "title", 255),
    ("genre", "genre_name", 50),
    ("director", "director_name", 100),
    ("movie_rental", "status", 20),
]
_RULES = [
    ("rental_customer", "customer_name", "not_null", "customer_name IS NULL"),
    *(
        ("movie_rental", c, "not_null", f"{c} IS NULL")
        for c in ("customer_id", "movie_id", "rental_date", "due_date")
    ),
    *(
        (
            table,
            column,
            "unique",
            f"{column} IN (SELECT {column} FROM {table} GROUP BY ALL HAVING count(*) > 1)",
        )
        for table, column in (
            ("rental_customer", "email"),
            ("movie_rental", "rental_id"),
        )
    ),
    *(
        (table, column, "max_length", f"NOT {fits_length_sql(column, limit)}")
        for table, column, limit in _LENGTH_LIMITS
    ),
    ("movie_rental", "status", "check", f"status NOT IN {STATUSES}"),
    *(
        (
            child,
            column,
            "foreign_key",
            f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent})",
        )
        for child, column, parent in FOREIGN_KEYS
    ),
]

ENFORCE_RENTAL_SCHEMA = f"""
SELECT *, max(violations) OVER (PARTITION BY table_name) = 0 AS table_accepted
FROM ({render_each("SELECT '{0}', '{1}', '{2}', count(*) FROM {0} WHERE {3}", _RULES)})
    AS counts (table_name, column_name, rule, violations)
"""
