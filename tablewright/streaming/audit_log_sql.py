"""DuckDB reference queries for the output of the audit log streams."""

from tablewright.plans.audit_log_sql import LAST_LOGGED_ROWS

STREAM_AUDIT_REPLICA = LAST_LOGGED_ROWS

STREAM_AUDIT_ACTIVITY = """
SELECT date_time::DATE AS log_date, operation, count(*) AS entries, count(DISTINCT date_time) AS transactions,
       max(log_id) AS last_log_id
FROM customer_audit_log GROUP BY ALL
"""
