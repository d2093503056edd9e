"""DuckDB reference queries for the expected results of the delete and merge jobs."""

from tablewright.plans.tables_sql import render_each

DELETE_UNRENTED_MOVIES_CASCADE = """
WITH unrented AS (SELECT movie_id FROM movie ANTI JOIN movie_rental USING (movie_id))
SELECT 'movie' AS table_name, movie_id, NULL::BIGINT AS linked_id FROM unrented
UNION ALL SELECT 'movie_genre', * FROM movie_genre SEMI JOIN unrented USING (movie_id)
UNION ALL SELECT 'movie_director', * FROM movie_director SEMI JOIN unrented USING (movie_id)
"""

DELETE_BLANK_NAMES_CASCADE = render_each(
    """SELECT '{0}' AS table_name, {0}_id AS item_id, NULL::BIGINT AS movie_id FROM {0} WHERE trim({0}_name, ' ') = ''
       UNION ALL
       SELECT 'movie_{0}', {0}_id, movie_id FROM movie_{0} JOIN {0} USING ({0}_id) WHERE trim({0}_name, ' ') = ''""",
    ["genre", "director"],
)

FIND_DELETE_BLOCKERS = """
SELECT 'rental_customer' AS parent_table, rental_id, customer_id AS parent_id
FROM movie_rental JOIN rental_customer USING (customer_id) WHERE age = 53
UNION
SELECT 'movie', rental_id, movie_id FROM movie_rental JOIN movie USING (movie_id) WHERE year < 1930
"""

MERGE_DUPLICATE_DIRECTORS = """
SELECT DISTINCT movie_id, coalesce(survivor, director_id) AS director_id
FROM movie_director
LEFT JOIN (SELECT director_id, min(director_id) OVER (PARTITION BY director_name) AS survivor FROM director)
    USING (director_id)
"""

_ITEMS_WITH_LINK_COUNTS = render_each(
    """SELECT '{0}' AS dimension, {0}_id AS item_id, {0}_name AS item_name, count(movie_id) AS link_count
       FROM {0} LEFT JOIN movie_{0} USING ({0}_id) GROUP BY ALL""",
    ["genre", "director"],
)

FIND_NAME_VARIANTS = rf"""
SELECT *, first_value(item_id) OVER (alike ORDER BY link_count DESC, item_id) AS keep_id
FROM ({_ITEMS_WITH_LINK_COUNTS})
WINDOW alike AS (PARTITION BY dimension, trim(regexp_replace(lower(item_name), '[ \t\r\n\xA0]+', ' ', 'g'), ' '))
QUALIFY count(*) OVER alike > 1
"""

CLUSTER_DUPLICATE_CUSTOMERS = """
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM rental_customer
    UNION ALL
    SELECT customer_id, 'phone', nullif(trim(phone, ' '), '+999 000 000 0000') FROM rental_customer
), spokes AS (
    SELECT customer_id AS here, min(customer_id) OVER (PARTITION BY kind, contact) AS there
    FROM contacts WHERE contact <> ''
), links AS (
    SELECT here, there FROM spokes UNION ALL SELECT there, here FROM spokes
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM rental_customer
    WHERE customer_id NOT IN (SELECT here FROM spokes WHERE there < here)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE there > origin
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY customer_id
"""

MERGE_NAME_VARIANTS = f"WITH variants AS ({FIND_NAME_VARIANTS}) " + render_each(
    """SELECT DISTINCT '{0}' AS dimension, movie_id, {0}_name AS item_name, kept.{0}_id AS item_id
       FROM movie_{0} link
       LEFT JOIN variants ON variants.dimension = '{0}' AND variants.item_id = link.{0}_id
       JOIN {0} kept ON kept.{0}_id = coalesce(keep_id, link.{0}_id)""",
    ["genre", "director"],
)

MERGE_DUPLICATE_CUSTOMERS = f"""
SELECT customer_id, cluster_id AS merged_into, count(DISTINCT rental_id) AS moved_rentals
FROM ({CLUSTER_DUPLICATE_CUSTOMERS}) LEFT JOIN movie_rental USING (customer_id)
WHERE customer_id <> cluster_id GROUP BY ALL
"""
