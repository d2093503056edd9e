"""DuckDB reference queries for the jobs that process stored CSV records."""

from tablewright.plans.tables_sql import PARSED_CSV, date, parse_integer_sql

_CELLS_CTE = """
cells AS (
    SELECT record_id, folder, file_name, generate_subscripts(fields, 1) AS column_no, unnest(names) AS name,
           unnest(fields) AS cell
    FROM csv_data WHERE well_formed
)"""

DERIVE_CSV_SCHEMAS = f"""
WITH {PARSED_CSV}
SELECT *, CASE WHEN column_name LIKE '%id%' THEN 'bigint' ELSE 'string' END AS data_type,
       column_name <> '' AND count(*) OVER (PARTITION BY folder, file_name, column_name) = 1 AS name_ok
FROM (
    SELECT folder, file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM csv_files
)
"""

QUARANTINE_BAD_CSV_RECORDS = f"""
WITH {PARSED_CSV}, {_CELLS_CTE},
ids AS (SELECT *, {parse_integer_sql("cell")} AS number FROM cells WHERE name LIKE '%id%' AND cell IS NOT NULL),
invalid AS (SELECT record_id FROM ids WHERE number IS NULL),
repeats AS (
    SELECT record_id FROM ids WHERE record_id NOT IN (FROM invalid)
    QUALIFY row_number() OVER (PARTITION BY folder, file_name, column_no, number ORDER BY record_id) > 1
)
SELECT record_id, folder, file_name, CASE
    WHEN NOT well_formed THEN 'bad_record'
    WHEN record_id IN (FROM invalid) THEN 'bad_id'
    ELSE 'repeated_id'
END AS reason, record_text
FROM csv_data
WHERE header IS NOT NULL AND (NOT well_formed OR record_id IN (FROM invalid UNION FROM repeats))
"""

PROFILE_CSV_COLUMNS = f"""
WITH {PARSED_CSV}, {_CELLS_CTE}
SELECT folder, file_name, column_no::INT AS column_no, count(record_id) AS row_count,
       count(record_id) - count(cell) AS null_count, count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length,
       count({parse_integer_sql("cell")}) AS integer_count, count({date("cell")}) AS date_count
FROM (SELECT folder, file_name, generate_subscripts(names, 1) AS column_no FROM csv_files)
LEFT JOIN cells USING (folder, file_name, column_no)
GROUP BY ALL
"""
