"""DuckDB reference queries for the expected results of the audit log jobs."""

from tablewright.plans.tables_sql import (
    CUSTOMER_COLUMNS,
    CUSTOMER_DETAILS,
    customer_struct_sql,
    render_each,
)

_IMAGE_JSON_SCHEMA = (
    '{"customer_id": "BIGINT", '
    + render_each('"{}": "VARCHAR"', CUSTOMER_DETAILS, ", ")
    + "}"
)


def _parse_row_image(column: str) -> str:
    return f"CASE WHEN json_type(try_cast({column} AS JSON)) = 'OBJECT' THEN from_json({column}, '{_IMAGE_JSON_SCHEMA}') END"


_KEY_EVENTS_CTES = f"""
entries AS (
    SELECT log_id, operation, date_time, {_parse_row_image("old_data")} AS old, {_parse_row_image("new_data")} AS new
    FROM customer_audit_log
), touches AS (
    SELECT customer_id, log_id, date_time,
           CASE WHEN old.customer_id = customer_id THEN old END AS before,
           CASE WHEN new.customer_id = customer_id THEN new END AS after
    FROM (SELECT *, unnest(list_distinct([old.customer_id, new.customer_id])) AS customer_id FROM entries)
), keyless AS (
    FROM (SELECT new AS image, 1 AS delta, date_time FROM entries UNION ALL SELECT old, -1, date_time FROM entries)
    WHERE image IS NOT NULL AND image.customer_id IS NULL
)"""

REPLAY_AUDIT_LOG_AS_OF = f"""
WITH {_KEY_EVENTS_CTES}
SELECT image.* FROM (
    SELECT arg_max_null(after, log_id) AS image, 1 AS copies
    FROM touches WHERE date_time < TIMESTAMP '2025-07-01' GROUP BY customer_id
    UNION ALL
    SELECT image, sum(delta)::BIGINT FROM keyless WHERE date_time < TIMESTAMP '2025-07-01' GROUP BY image
), range(copies) WHERE image IS NOT NULL
"""

ROLL_BACK_CUSTOMERS = f"""
WITH {_KEY_EVENTS_CTES}, undone AS (FROM touches WHERE date_time >= TIMESTAMP '2025-10-01')
SELECT image.* FROM (
    SELECT image, sum(delta)::BIGINT AS copies FROM (
        SELECT {customer_struct_sql("c")} AS image, 1 AS delta FROM customers c ANTI JOIN undone USING (customer_id)
        UNION ALL
        SELECT arg_min_null(before, log_id), 1 FROM undone GROUP BY customer_id
        UNION ALL
        SELECT image, -delta FROM keyless WHERE date_time >= TIMESTAMP '2025-10-01'
    ) GROUP BY image
), range(copies) WHERE image IS NOT NULL
"""

CUSTOMER_VERSION_HISTORY = f"""
WITH {_KEY_EVENTS_CTES}, changes AS (
    FROM touches QUALIFY after IS DISTINCT FROM lag(after) OVER (PARTITION BY customer_id ORDER BY log_id)
), periods AS (
    SELECT *, lead(date_time) OVER (PARTITION BY customer_id ORDER BY log_id) AS valid_to FROM changes
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY log_id)::INT AS version_no,
       {render_each("after.{}", CUSTOMER_DETAILS, ", ")}, date_time AS valid_from, valid_to
FROM periods WHERE after IS NOT NULL
"""

COMPACT_AUDIT_LOG = f"""
WITH {_KEY_EVENTS_CTES}, months AS (
    SELECT date_trunc('month', date_time)::DATE AS month_start, customer_id, arg_min_null(before, log_id) AS old,
           arg_max_null(after, log_id) AS new, min(log_id) AS first_log_id, max(log_id) AS last_log_id
    FROM touches GROUP BY ALL
)
SELECT month_start, customer_id,
       CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
       to_json(old)::VARCHAR AS old_data, to_json(new)::VARCHAR AS new_data, first_log_id, last_log_id
FROM months WHERE old IS DISTINCT FROM new
"""

AUDIT_FIELD_CHANGES = f"WITH {_KEY_EVENTS_CTES} " + render_each(
    """SELECT log_id, '{0}' AS column_name, new.customer_id, old.{0}::VARCHAR AS old_value,
              new.{0}::VARCHAR AS new_value, date_time
       FROM entries WHERE old IS NOT NULL AND new IS NOT NULL AND old.{0} IS DISTINCT FROM new.{0}""",
    CUSTOMER_COLUMNS,
)

FIND_AUDIT_CHAIN_BREAKS = f"""
WITH {_KEY_EVENTS_CTES}
SELECT entry.customer_id, entry.log_id, previous.log_id AS previous_log_id, CASE
    WHEN previous.after IS NULL THEN 'unlogged_insert'
    WHEN entry.before IS NULL THEN 'unlogged_delete'
    ELSE 'unlogged_update'
END AS kind
FROM touches entry
ASOF JOIN touches previous ON entry.customer_id = previous.customer_id AND entry.log_id > previous.log_id
WHERE entry.before IS DISTINCT FROM previous.after
"""

_LATEST_IMAGES_CTE = """
last_words AS (
    SELECT customer_id, arg_max_null(after, log_id) AS logged, max(log_id) AS last_log_id FROM touches GROUP BY ALL
)"""

LAST_LOGGED_ROWS = f"""
WITH {_KEY_EVENTS_CTES}, {_LATEST_IMAGES_CTE}
SELECT logged.*, last_log_id FROM last_words WHERE logged IS NOT NULL
"""

_MISMATCHED_COLUMNS = render_each(
    "CASE WHEN kept.{0} IS DISTINCT FROM logged.{0} THEN '{0}' END",
    CUSTOMER_COLUMNS,
    ", ",
)

RECONCILE_LOG_WITH_TABLE = f"""
WITH {_KEY_EVENTS_CTES}, {_LATEST_IMAGES_CTE}
SELECT customer_id, CASE
    WHEN kept IS NULL THEN 'missing_in_table'
    WHEN last_log_id IS NULL THEN 'never_logged'
    WHEN logged IS NULL THEN 'deleted_in_log'
    ELSE 'different'
END AS finding, last_log_id,
[name FOR name IN [{_MISMATCHED_COLUMNS}] IF name IS NOT NULL AND finding = 'different'] AS differing_columns
FROM (SELECT customer_id, {customer_struct_sql("c")} AS kept FROM customers c WHERE customer_id IS NOT NULL)
FULL JOIN last_words USING (customer_id)
WHERE kept IS DISTINCT FROM logged
"""

SUMMARIZE_AUDIT_TRANSACTIONS = f"""
WITH {_KEY_EVENTS_CTES}
SELECT date_time, count(*) AS entries, count(*) FILTER (operation = 'INSERT') AS inserts,
       count(*) FILTER (operation = 'UPDATE') AS updates, count(*) FILTER (operation = 'DELETE') AS deletes,
       count(*) FILTER (operation = 'UPDATE' AND old IS NOT NULL AND old IS NOT DISTINCT FROM new) AS unchanged_updates,
       list_unique(list(old.customer_id) || list(new.customer_id))::BIGINT AS customers_touched,
       min(log_id) AS first_log_id, max(log_id) AS last_log_id
FROM entries GROUP BY date_time
"""

TRACE_CUSTOMER_RENUMBERING = f"""
WITH RECURSIVE {_KEY_EVENTS_CTES},
moves AS (SELECT log_id, old.customer_id AS old_id, new.customer_id AS new_id FROM entries WHERE old_id <> new_id),
successors AS (
    SELECT move.log_id AS reached, min(later.log_id) AS next_log_id, arg_min(later.new_id, later.log_id) AS next_id
    FROM moves move JOIN moves later ON move.new_id = later.old_id AND move.log_id < later.log_id GROUP BY ALL
), paths AS (
    SELECT *, new_id AS final_id, 1 AS hops, log_id AS reached FROM moves
    UNION ALL
    SELECT log_id, old_id, new_id, next_id, hops + 1, next_log_id FROM paths JOIN successors USING (reached)
)
SELECT log_id, old_id, new_id, arg_max(final_id, hops) AS final_id, max(hops) AS hops FROM paths GROUP BY ALL
"""

_REDACTED_IMAGE_TEMPLATE = """CASE WHEN NOT redacted THEN {0}_data
    WHEN {0} IS NOT NULL THEN json_object('customer_id', {0}.customer_id)::VARCHAR END AS {0}_data"""

REDACT_DELETED_CUSTOMERS = f"""
WITH RECURSIVE {_KEY_EVENTS_CTES}, successors AS (
    SELECT earlier.log_id, min(later.log_id) AS successor
    FROM entries earlier JOIN entries later ON earlier.new.customer_id IS NOT DISTINCT FROM later.old.customer_id
    WHERE later.log_id > earlier.log_id AND earlier.new IS NOT NULL
      AND (earlier.new.customer_id IS NOT NULL OR earlier.new IS NOT DISTINCT FROM later.old)
    GROUP BY ALL
), doomed AS (
    SELECT log_id FROM entries WHERE old IS NOT NULL AND new IS NULL AND date_time < TIMESTAMP '2025-07-01'
    UNION
    SELECT successors.log_id FROM successors JOIN doomed ON successor = doomed.log_id
)
SELECT log_id, operation, {render_each(_REDACTED_IMAGE_TEMPLATE, ["old", "new"], ", ")}, date_time, redacted
FROM (SELECT log_id, old, new, log_id IN (FROM doomed) AS redacted FROM entries) JOIN customer_audit_log USING (log_id)
"""
