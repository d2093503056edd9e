"""SQL fragments shared by the ``*_sql`` modules, whose DuckDB queries compute expected job results for the tests."""

CUSTOMER_DETAILS = [
    "customer_name",
    "gender",
    "segment",
    "country",
    "city",
    "state",
    "age",
]
CUSTOMER_COLUMNS = ["customer_id", *CUSTOMER_DETAILS]
CUSTOMER_DETAILS_SQL = ", ".join(CUSTOMER_DETAILS)
STATUSES = "('rented', 'returned', 'late', 'lost')"


def render_each(template: str, values, separator: str = " UNION ALL ") -> str:
    """Format the template with each value or tuple of values, and join the results with ``separator``."""
    rendered = (
        template.format(*value) if isinstance(value, tuple) else template.format(value)
        for value in values
    )
    return separator.join(rendered)


def parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}, ' ') AS {data_type}) END"


def date(expr: str) -> str:
    return f"""CASE
        WHEN {expr} LIKE '%0000%' THEN NULL
        WHEN regexp_full_match({expr}, ' *[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]? *')
            THEN try_strptime(trim({expr}, ' '), '%Y-%m-%d')::DATE
        WHEN regexp_full_match({expr}, ' *[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}} *')
            THEN try_strptime(trim({expr}, ' '), '%m/%d/%Y')::DATE
    END"""


def items(expr: str) -> str:
    return f"coalesce([trim(item, ' ') FOR item IN string_split(nullif({expr}, ''), ',')], [])"


def fits_length_sql(expr: str, max_length: int) -> str:
    return f"coalesce(length(rtrim({expr}, ' ')) <= {max_length}, true)"


def customer_struct_sql(alias: str) -> str:
    return (
        "struct_pack("
        + render_each(f"{{0}} := {alias}.{{0}}", CUSTOMER_COLUMNS, ", ")
        + ")"
    )


# ``csv_files`` has each file's header and normalized column names; ``csv_data`` has each data record's fields.
PARSED_CSV = r"""
csv_parsed AS (
    SELECT record_id, folder, file_name, record_text,
           record_id = min(record_id) OVER (PARTITION BY folder, file_name) AS is_header,
           regexp_replace(record_text, '\r$', '') || ',' AS body,
           CASE WHEN regexp_full_match(body, '(("([^"]|"")*"|[^",]*),)*') THEN [
               CASE WHEN token LIKE '"%' THEN replace(token[2:-3], '""', '"') ELSE nullif(token[:-2], '') END
               FOR token IN regexp_extract_all(body, '("([^"]|"")*"|[^",]*),')
           ] END AS fields
    FROM csv_records
), csv_files AS (
    SELECT folder, file_name, fields AS header,
           [regexp_replace(lower(trim(coalesce(field, ''), e' \t\r\n"')), '[^a-z0-9_]', '_', 'g') FOR field IN fields]
               AS names,
           coalesce(NOT list_contains(names, '') AND list_unique(names) = len(names), false) AS names_ok
    FROM csv_parsed WHERE is_header
), csv_data AS (
    SELECT record_id, folder, file_name, record_text, fields, header, names, names_ok,
           coalesce(len(fields) = len(header), false) AS well_formed
    FROM csv_parsed JOIN csv_files USING (folder, file_name) WHERE NOT is_header
)"""

# Existing bridge table rows, joined to their genre or director name.
STORED_LINKS = """
stored_links AS (
    SELECT 'genre' AS dimension, movie_id, genre_name AS item_name FROM movie_genre JOIN genre USING (genre_id)
    UNION ALL
    SELECT 'director', movie_id, director_name FROM movie_director JOIN director USING (director_id)
)"""

# Staged genre and director lists, exploded to one row per item.
STAGED_ITEMS = f"""
staged_items AS (
    SELECT dimension, movie_id, max_length, unnest(list) AS item_name, generate_subscripts(list, 1) AS place
    FROM (
        SELECT 'genre' AS dimension, movie_id, 50 AS max_length, {items("genre")} AS list FROM staging_movie
        UNION ALL
        SELECT 'director', movie_id, 100, {items("director")} FROM staging_movie
    )
)"""

# Staged rows that convert to the movie schema. Duplicate ids and overlong list items are flagged, not filtered out.
TYPED_MOVIES = f"""
converted AS (
    SELECT *, {parse_integer_sql("year", "INT")} AS year_number, {date("released")} AS release_date,
           count(*) OVER (PARTITION BY movie_id) = 1 AS single_id
    FROM staging_movie
), typed_movies AS (
    SELECT movie_id, title[:255] AS title, year_number AS year, rating, runtime, release_date, single_id,
           list_sort(list_distinct({items("genre")})) AS genres,
           list_sort(list_distinct({items("director")})) AS directors,
           len([x FOR x IN genres IF length(x) > 50]) + len([x FOR x IN directors IF length(x) > 100]) = 0 AS items_fit
    FROM converted
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND {fits_length_sql("converted.title", 255)}
      AND (converted.year IS NULL) = (year_number IS NULL) AND (released IS NULL) = (release_date IS NULL)
)"""

CUSTOMER_OUTCOMES = f"""
checked_customers AS (
    SELECT *, CASE
        WHEN customer_name IS NULL THEN 'missing_value'
        WHEN NOT ({fits_length_sql("customer_name", 100)} AND {fits_length_sql("email", 100)}
                  AND {fits_length_sql("gender", 10)} AND {fits_length_sql("phone", 20)}) THEN 'too_long'
    END AS fault
    FROM rental_customer
), customer_outcomes AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN email IS NOT NULL AND customer_id > min(customer_id) OVER (PARTITION BY fault, email[:100])
            THEN 'repeated_email'
        ELSE 'loaded'
    END AS outcome
    FROM checked_customers
)"""


def rental_outcomes(customer_ids_sql: str, movie_ids_sql: str) -> str:
    return f"""
rental_outcomes AS (
    SELECT DISTINCT *, CASE
        WHEN customer_id IS NULL OR movie_id IS NULL OR rental_date IS NULL OR due_date IS NULL THEN 'missing_value'
        WHEN status NOT IN {STATUSES} THEN 'bad_status'
        WHEN customer_id NOT IN ({customer_ids_sql}) THEN 'unknown_customer'
        WHEN movie_id NOT IN ({movie_ids_sql}) THEN 'unknown_movie'
        ELSE 'loaded'
    END AS outcome
    FROM movie_rental
)"""
