"""DuckDB reference queries for the output of the rental streams."""

from tablewright.plans.report_sql import KEYED_REPORT
from tablewright.plans.tables_sql import rental_outcomes

STREAM_RENTAL_VALIDATION = f"""
WITH {rental_outcomes("SELECT customer_id FROM rental_customer", "SELECT movie_id FROM movie")}
SELECT rental_date, outcome, count(*) AS rentals FROM rental_outcomes GROUP BY ALL
"""

STREAM_RENTAL_DETAIL = f"SELECT DISTINCT * FROM ({KEYED_REPORT})"
