"""Test held-out model accuracy on the sample tables and behaviour on edge-case and degenerate inputs."""

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from tablewright.models import genres
from tablewright.models.genres import predict_genres, predict_movie_genres
from tablewright.models.late_returns import predict_late_returns, score_rentals
from tablewright.models.recommendations import recommend, recommend_movies
from tablewright.plans.tables import open_tables
from tests.helpers import run_sql

CUTOFF = date(2025, 10, 1)
MOVIE_SCHEMA = "movie_id bigint, genre string, plot string, fullplot string"


def test_genre_predictions_outperform_majority_class_baseline(spark, sample_dir):
    unique_movies_sql = "SELECT movie_id, any_value(genre) FROM staging_movie GROUP BY ALL HAVING count(movie_id) = 1"
    labels_by_movie = {
        movie_id: {item.strip(" ") for item in (genre or "").split(",")} - {""}
        for movie_id, genre in run_sql(sample_dir("0.01"), unique_movies_sql).fetchall()
    }
    predictions = predict_movie_genres(spark, sample_dir("0.01")).collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        (movie_id, bool(labels)) for movie_id, labels in labels_by_movie.items()
    )
    label_counts = Counter(
        label for labels in labels_by_movie.values() for label in labels
    )
    assert {row.predicted_genre for row in predictions} <= label_counts.keys()
    hits = sum(
        row.predicted_genre in labels_by_movie[row.movie_id] for row in predictions
    )
    assert (hits - max(label_counts.values())) / sum(
        map(bool, labels_by_movie.values())
    ) > 0.25


def test_learns_all_genres_across_multiple_passes(frame, monkeypatch):
    monkeypatch.setattr(genres, "LABELS_PER_PASS", 40)
    movies = [
        (movie_id, f"genre {movie_id % 100}", f"word{movie_id % 100} " * 5, None)
        for movie_id in range(2_000)
    ]
    assert all(
        row.predicted_genre == f"genre {row.movie_id % 100}"
        for row in predict_genres(frame(MOVIE_SCHEMA, *movies)).collect()
    )


def test_genre_predictions_have_no_label_leakage(frame):
    movies = [
        (movie_id, f"genre {movie_id}", f"word{movie_id} " * 20, None)
        for movie_id in range(12)
    ]
    predictions = predict_genres(
        frame(MOVIE_SCHEMA, *movies, (12, " ,", None, None))
    ).collect()
    assert len(predictions) == 13
    assert all(
        row.predicted_genre not in (None, f"genre {row.movie_id}")
        for row in predictions
    )


@pytest.mark.parametrize("other_id", range(2, 9))
def test_predicts_all_movies_from_two_labelled_examples(frame, other_id):
    movies_df = frame(
        MOVIE_SCHEMA,
        (1, "A", "x", None),
        (other_id, "B", None, "y"),
        (9, None, "x", "x"),
    )
    predictions = {
        row.movie_id: row.predicted_genre for row in predict_genres(movies_df).collect()
    }
    assert predictions.pop(9) in ("A", "B")
    assert predictions == {1: "B", other_id: "A"}


def test_late_return_roc_auc_exceeds_threshold(spark, sample_dir):
    scores_pdf = predict_late_returns(spark, sample_dir("0.01")).dropna().toPandas()
    is_late = scores_pdf.was_late.astype(bool)
    rank_sum = scores_pdf.late_probability.rank()[is_late].sum()
    roc_auc = (rank_sum - is_late.sum() * (is_late.sum() + 1) / 2) / (
        is_late.sum() * (~is_late).sum()
    )
    assert roc_auc > 0.72


def test_scores_all_held_out_rentals_without_label_leakage(spark, odd_dir):
    tables = open_tables(spark, odd_dir)
    scores = predict_late_returns(spark, odd_dir).collect()
    labels_sql = f"""
        SELECT DISTINCT rental_id, CASE WHEN status IN ('late', 'lost', 'returned') THEN status <> 'returned' END
        FROM movie_rental WHERE rental_date >= '{CUTOFF}' ORDER BY rental_id"""
    assert sorted(row[:2] for row in scores) == run_sql(odd_dir, labels_sql).fetchall()
    assert all(0 < row.late_probability < 1 for row in scores)

    is_before_cutoff = col("rental_date") < CUTOFF
    masked_df = tables["movie_rental"].withColumns(
        {name: when(is_before_cutoff, col(name)) for name in ("status", "return_date")}
    )
    masked_scores = dict(
        score_rentals(masked_df, tables["rental_customer"], CUTOFF)
        .drop("was_late")
        .collect()
    )
    assert masked_scores == pytest.approx(
        {row.rental_id: row.late_probability for row in scores}
    )


def test_late_probability_is_one_half_without_training_data(spark, odd_dir):
    assert {
        row.late_probability
        for row in predict_late_returns(spark, odd_dir, date(2000, 1, 1)).collect()
    } == {0.5}


def group_by_customer(pairs):
    movies_by_customer = defaultdict(set)
    for customer, movie in pairs:
        movies_by_customer[customer].add(movie)
    return movies_by_customer


def assert_recommendations_complete(recommendations, rental_history):
    """Assert that each customer gets ten distinct movies rented only by others (or all, if fewer), ranked from 1."""
    catalog = set().union(*rental_history.values())
    recommended = group_by_customer(row[::2] for row in recommendations)
    expected_counts = {
        customer: min(10, len(catalog - rented))
        for customer, rented in rental_history.items()
    }
    assert sorted(row[:2] for row in recommendations) == [
        (c, i + 1) for c in sorted(expected_counts) for i in range(expected_counts[c])
    ]
    assert all(
        len(movies) == expected_counts[c] and movies <= catalog - rental_history[c]
        for c, movies in recommended.items()
    )


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    join_sql = "movie_rental JOIN rental_customer USING (customer_id) JOIN movie USING (movie_id)"
    train, holdout = (
        group_by_customer(
            run_sql(
                sample_dir("0.01"),
                f"SELECT customer_id, movie_id FROM {join_sql} WHERE {predicate}",
            ).fetchall()
        )
        for predicate in (f"rental_date < '{CUTOFF}'", f"rental_date >= '{CUTOFF}'")
    )
    recommendations = recommend_movies(spark, sample_dir("0.01")).collect()
    assert_recommendations_complete(recommendations, train)

    renter_counts = Counter(movie for rented in train.values() for movie in rented)
    ranked_movies = sorted(
        renter_counts, key=lambda movie: (-renter_counts[movie], movie)
    )
    baseline_hits = sum(
        not holdout[c].isdisjoint([m for m in ranked_movies if m not in rented][:10])
        for c, rented in train.items()
    )
    hits = len(
        {
            row.customer_id
            for row in recommendations
            if row.movie_id in holdout[row.customer_id]
        }
    )
    assert hits > 1.25 * baseline_hits


def test_recommends_remaining_movies_when_customer_rented_most_of_catalog(
    frame, as_if_large
):
    pairs = (
        [(1, m) for m in range(150)]
        + [(2, m) for m in range(147)]
        + [(3, m) for m in range(130)]
    )
    pairs += [(customer, customer % 3) for customer in range(4, 20)] * 2 + [(20, 149)]
    assert_recommendations_complete(
        recommend(frame("customer_id bigint, movie_id bigint", *pairs)).collect(),
        group_by_customer(pairs),
    )


def test_frequent_renter_gets_lower_ranked_movies_from_own_segment(frame):
    mainstream_rentals = [
        (customer, movie)
        for customer in range(100, 160)
        for movie in (1, 2 + customer % 4)
    ]
    niche_rentals = [
        (customer, movie) for customer in range(20) for movie in range(10, 35)
    ]
    rentals_df = frame(
        "customer_id bigint, movie_id bigint",
        *mainstream_rentals,
        *niche_rentals,
        (1, 41),
        (2, 41),
        (3, 40),
    )
    recommendations_df = recommend(
        rentals_df, places=2, segments=2, refinements=0
    ).where("customer_id = 0")
    assert sorted(recommendations_df.collect()) == [(0, 1, 41), (0, 2, 40)]
