"""DuckDB reference queries for the analytics jobs."""

OVERDUE_RENTALS = """
SELECT DISTINCT rental_id, customer_id, customer_name, phone, email, title, due_date,
       (DATE '2026-01-01' - due_date)::INT AS days_overdue
FROM movie_rental LEFT JOIN rental_customer USING (customer_id) LEFT JOIN movie USING (movie_id)
WHERE status IN ('rented', 'late') AND return_date IS NULL AND due_date < DATE '2026-01-01'
"""

MONTHLY_RENTALS_BY_GENRE = """
SELECT date_trunc('month', rental_date)::DATE AS month_start, genre_name, count(*) AS rentals,
       count(*) FILTER (status = 'late') AS late_rentals, count(*) FILTER (status = 'lost') AS lost_rentals,
       count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT * FROM movie_rental JOIN movie_genre USING (movie_id) JOIN genre USING (genre_id))
WHERE rental_date IS NOT NULL
GROUP BY ALL
"""

TOP_DIRECTORS_PER_GENRE = """
SELECT genre_name, row_number() OVER (PARTITION BY genre_name ORDER BY rentals DESC, director_name)::INT AS place,
       director_name, rentals, movies
FROM (
    SELECT genre_name, director_name, count(DISTINCT rental_id) AS rentals, count(DISTINCT movie_id) AS movies
    FROM movie_rental
    JOIN movie_genre USING (movie_id) JOIN genre USING (genre_id)
    JOIN movie_director USING (movie_id) JOIN director USING (director_id)
    GROUP BY ALL
)
QUALIFY place <= 10
"""

CUSTOMER_RENTAL_SUMMARY = """
SELECT customer_id, count(DISTINCT rental_id) AS rentals,
       count(DISTINCT rental_id) FILTER (status = 'late') AS late_rentals, count(DISTINCT movie_id) AS movies,
       min(rental_date) AS first_rental, max(rental_date) AS last_rental,
       string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres
FROM rental_customer
LEFT JOIN movie_rental USING (customer_id) LEFT JOIN movie_genre USING (movie_id) LEFT JOIN genre USING (genre_id)
GROUP BY customer_id
"""
