"""DuckDB reference queries for the customer jobs. Audit log ids and run timestamps are omitted."""

from tablewright.plans.tables_sql import (
    CUSTOMER_DETAILS,
    CUSTOMER_DETAILS_SQL,
    customer_struct_sql,
    render_each,
    fits_length_sql,
    parse_integer_sql,
)

INSERT_AND_DELETE_ENTRIES = f"""
WITH inserted AS (SELECT customer_id, {CUSTOMER_DETAILS_SQL} FROM customer_feed WHERE op = 'upsert' AND customer_id IS NULL)
SELECT 'INSERT' AS operation, NULL AS old_data, to_json({customer_struct_sql("r")})::VARCHAR AS new_data FROM inserted r
UNION ALL
SELECT 'DELETE', to_json({customer_struct_sql("r")})::VARCHAR, NULL
FROM (FROM customers UNION ALL FROM inserted) r WHERE age = '53'
"""

BATCH_ENTRIES = f"""
WITH accepted AS (
    SELECT batch_no FROM customer_feed GROUP BY batch_no
    HAVING count(customer_id) = count(DISTINCT customer_id) AND count(*) = count(*) FILTER (op IN ('upsert', 'delete'))
), states AS (
    SELECT NULL AS change_id, NULL AS batch_no, customer_id, {customer_struct_sql("c")} AS new FROM customers c
    UNION ALL
    SELECT change_id, batch_no, customer_id, CASE WHEN op = 'upsert' THEN {customer_struct_sql("f")} END
    FROM customer_feed f WHERE batch_no IN (FROM accepted)
), steps AS (
    SELECT *, CASE WHEN customer_id IS NOT NULL
                   THEN lag(new) OVER (PARTITION BY customer_id ORDER BY batch_no NULLS FIRST) END AS old
    FROM states
)
SELECT change_id, batch_no,
       CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
       to_json(old)::VARCHAR AS old_data, to_json(new)::VARCHAR AS new_data
FROM steps WHERE change_id IS NOT NULL AND coalesce(old, new) IS NOT NULL
"""

PREVIEW_UPSERT_BATCHES = f"""
WITH compared AS (
    SELECT batch_no, op, f.customer_id, c.customer_id IS NOT NULL AS stored,
           {customer_struct_sql("f")} IS NOT DISTINCT FROM {customer_struct_sql("c")} AS same,
           count(*) OVER (PARTITION BY batch_no, f.customer_id) AS uses
    FROM customer_feed f LEFT JOIN customers c ON f.customer_id = c.customer_id
)
SELECT batch_no,
       count(*) FILTER (op = 'upsert' AND NOT stored) AS inserts,
       count(*) FILTER (op = 'upsert' AND stored AND NOT same) AS updates,
       count(*) FILTER (op = 'upsert' AND stored AND same) AS unchanged,
       count(*) FILTER (op = 'delete' AND stored) AS deletes,
       count(*) FILTER (op = 'delete' AND NOT stored) AS missed_deletes,
       count(*) FILTER (op IS NULL OR op NOT IN ('upsert', 'delete')) AS bad_ops,
       count(DISTINCT customer_id) FILTER (uses > 1) AS repeated_ids,
       bad_ops + repeated_ids = 0 AS accepted
FROM compared GROUP BY batch_no
"""

MERGED_WITH_CHANGE_IDS = f"""
WITH changes AS (FROM customer_feed WHERE op IN ('upsert', 'delete'))
SELECT *, NULL::BIGINT AS change_id FROM customers ANTI JOIN changes USING (customer_id)
UNION ALL
SELECT customer_id, {CUSTOMER_DETAILS_SQL}, change_id FROM changes
QUALIFY op = 'upsert'
    AND (customer_id IS NULL OR row_number() OVER (PARTITION BY customer_id ORDER BY batch_no DESC, change_id DESC) = 1)
"""

MERGE_LATEST_CHANGES = f"SELECT * EXCLUDE (change_id) FROM ({MERGED_WITH_CHANGE_IDS})"

CAST_CUSTOMERS_TO_TYPED = f"""
SELECT customer_id, customer_name[:100] AS customer_name, gender[:10] AS gender, {parse_integer_sql("c.age", "INT")} AS age,
       NULL::VARCHAR AS phone, NULL::VARCHAR AS email
FROM customers c
WHERE customer_id IS NOT NULL AND c.customer_name IS NOT NULL AND {fits_length_sql("c.customer_name", 100)}
  AND {fits_length_sql("c.gender", 10)} AND (c.age IS NULL OR {parse_integer_sql("c.age", "INT")} IS NOT NULL)
"""

BACKFILL_CUSTOMER_IDS = f"""
SELECT coalesce(greatest((SELECT max(customer_id) FROM customers), (SELECT max(customer_id) FROM customer_feed)), 0)
       + row_number() OVER (ORDER BY batch_no NULLS FIRST, change_id, {render_each("{} NULLS FIRST", CUSTOMER_DETAILS, ", ")})
           AS customer_id,
       change_id, {CUSTOMER_DETAILS_SQL}
FROM (FROM customers UNION ALL BY NAME FROM customer_feed WHERE op = 'upsert') r
WHERE r.customer_id IS NULL
"""

EVERY_WRITE_ENTRIES = f"""
WITH deciding AS (
    FROM customer_feed WHERE op IN ('upsert', 'delete')
    QUALIFY customer_id IS NULL OR rank() OVER (PARTITION BY customer_id ORDER BY batch_no DESC, change_id DESC) = 1
), merged AS ({MERGE_LATEST_CHANGES}
), updated AS (
    SELECT * REPLACE (if(age = '53', 'Business', segment) AS segment), {customer_struct_sql("m")} AS old FROM merged m
), numbered AS (
    SELECT coalesce((SELECT max(customer_id) FROM (FROM customers UNION ALL BY NAME FROM customer_feed)), 0)
           + row_number() OVER (ORDER BY {render_each("{} NULLS FIRST", CUSTOMER_DETAILS, ", ")}) AS customer_id,
           {CUSTOMER_DETAILS_SQL}, {customer_struct_sql("u")} AS old
    FROM updated u WHERE u.customer_id IS NULL
), changes (statement, old, new) AS (
    SELECT 'merge', CASE WHEN c.customer_id IS NOT NULL THEN {customer_struct_sql("c")} END,
           CASE WHEN op = 'upsert' THEN {customer_struct_sql("f")} END
    FROM deciding f LEFT JOIN customers c ON f.customer_id = c.customer_id
    UNION ALL SELECT 'update', old, {customer_struct_sql("u")} FROM updated u WHERE age = '53'
    UNION ALL SELECT 'backfill', old, {customer_struct_sql("n")} FROM numbered n
)
SELECT statement, CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
       to_json(old)::VARCHAR AS old_data, to_json(new)::VARCHAR AS new_data
FROM changes WHERE coalesce(old, new) IS NOT NULL
"""
