"""Recommend movies based on the rentals of customers with similar preferences.

Customers are clustered into a fixed number of segments, and each is recommended the top-ranked movies in their segment
that they have not rented. Every step is a join or count that scales linearly with the number of rentals: neither
per-customer movie pairs nor the customer-movie cross join is ever computed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    log1p,
    max_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from tablewright.operators.serial import assign_serial
from tablewright.operators.skew import (
    HotKeys,
    Lookup,
    find_hot_keys,
    lookup_join,
    repeat_rows,
)
from tablewright.plans.tables import open_tables
from tablewright.session import create_local_df
from tablewright.sources.scratch import checkpoint, store

NUM_SEGMENTS = 64
# Minimum lift (segment rental share / overall rental share) for a movie to count towards segment assignment.
MIN_LIFT = 2.0
# Weight of global popularity in a segment's movie scores.
GLOBAL_POPULARITY_WEIGHT = 0.3
# Candidates broadcast per segment and recommendation slot. Customers who need more fall back to a join.
CANDIDATES_PER_SLOT = 10

_GLOBAL_SEGMENT_ID = 2**31 - 1


def recommend(
    rentals: DataFrame,
    places: int = 10,
    segments: int = NUM_SEGMENTS,
    refinements: int = 1,
) -> DataFrame:
    """Return ``customer_id, place, movie_id``, recommending each customer movies that only other customers rented.

    Movies are ordered by their score in the customer's segment, followed by those the segment never rented, ordered by
    global popularity. A customer gets fewer than ``places`` movies only if no candidates remain.
    """
    interactions = checkpoint(rentals.select("customer_id", "movie_id").distinct())
    hot_keys = find_hot_keys(interactions, "customer_id", "movie_id")
    popularity = store(
        interactions.groupBy("movie_id").agg(
            (count("*") / max(interactions.count(), 1)).alias("overall_share")
        )
    )

    assignments = _seed_segments(interactions, popularity, segments)
    for _ in range(refinements):
        assignments = _reassign_segments(
            interactions,
            _compute_segment_preferences(
                interactions, assignments, popularity, hot_keys
            ),
            hot_keys,
        )
    score = col("share") + GLOBAL_POPULARITY_WEIGHT * col("overall_share")
    scores = _compute_segment_preferences(
        interactions, assignments, popularity, hot_keys
    ).select("segment", "movie_id", score.alias("score"))
    top_movies = _get_top_movies_per_segment(scores, places * CANDIDATES_PER_SLOT)

    candidates = checkpoint(
        _select_unseen_candidates(interactions, assignments, top_movies, places)
    )
    complete = candidates.filter(size("movies") == places).select(
        "customer_id", posexplode("movies")
    )
    recommendations = complete.selectExpr(
        "customer_id", "pos + 1 AS place", "col AS movie_id"
    )
    fallback_customers = candidates.filter(size("movies") < places).drop("movies")
    if fallback_customers.isEmpty():
        return recommendations
    fallback_interactions = checkpoint(
        lookup_join(
            interactions, Lookup(fallback_customers, "customer_id"), hot=hot_keys
        )
    )
    return recommendations.unionByName(
        _recommend_from_full_rankings(fallback_interactions, scores, popularity, places)
    )


def recommend_movies(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Recommend ten movies to each known customer, based on their rentals of known movies before ``cutoff``."""
    tables = open_tables(spark, data_dir)
    train_df = tables["movie_rental"].filter(col("rental_date") < cutoff)
    known_customers = Lookup(tables["rental_customer"], "customer_id", "left_semi")
    known_movies = Lookup(tables["movie"], "movie_id", "left_semi")
    return recommend(lookup_join(train_df, known_customers, known_movies))


def _seed_segments(
    interactions: DataFrame, popularity: DataFrame, segments: int
) -> DataFrame:
    """Seed segments with the most rented movies and assign each customer to the least popular seed they rented."""
    seeds = popularity.orderBy(desc("overall_share"), "movie_id").take(segments)
    seeds_df = create_local_df(
        interactions.sparkSession,
        enumerate(row.movie_id for row in seeds),
        "segment int, movie_id bigint",
    )
    return (
        interactions.join(broadcast(seeds_df), "movie_id")
        .groupBy("customer_id")
        .agg(F.max("segment").alias("segment"))
    )


def _compute_segment_preferences(
    interactions: DataFrame,
    assignments: DataFrame,
    popularity: DataFrame,
    hot_keys: HotKeys,
) -> DataFrame:
    """Compute each movie's ``share`` of each segment's rentals, alongside its ``overall_share``."""
    segment_interactions = lookup_join(
        interactions, Lookup(assignments, "customer_id"), hot=hot_keys
    )
    counts = checkpoint(segment_interactions.groupBy("segment", "movie_id").count())
    # Safe to broadcast: one row per segment.
    totals = broadcast(counts.groupBy("segment").agg(F.sum("count").alias("total")))
    shares = counts.join(totals, "segment").selectExpr(
        "segment", "movie_id", "count / total AS share"
    )
    return shares.join(popularity, "movie_id")


def _reassign_segments(
    interactions: DataFrame, preferences: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Assign each customer to the segment with the highest total log lift, or to 0 if no movie meets ``MIN_LIFT``."""
    lift = col("share") / col("overall_share")
    log_lifts = preferences.filter(lift >= MIN_LIFT).select(
        "movie_id", "segment", log1p(lift).alias("evidence")
    )
    scores = (
        lookup_join(interactions, Lookup(log_lifts, "movie_id", "left"), hot=hot_keys)
        .groupBy("customer_id", "segment")
        .agg(F.round(F.sum("evidence"), 9).alias("score"))
    )
    best_segment = coalesce(max_by("segment", struct("score", "segment")), lit(0))
    return checkpoint(scores.groupBy("customer_id").agg(best_segment.alias("segment")))


def _get_top_movies_per_segment(scores: DataFrame, top_n: int) -> DataFrame:
    """Return one row per segment with an array of its ``top_n`` movies in rank order."""
    rank_window = Window.partitionBy("segment").orderBy(desc("score"), "movie_id")
    ranked = scores.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top_n
    )
    ranked_movie_ids = sort_array(collect_list(struct("rank", "movie_id")))["movie_id"]
    return checkpoint(
        ranked.groupBy("segment").agg(ranked_movie_ids.alias("favourites"))
    )


def _select_unseen_candidates(
    interactions: DataFrame, assignments: DataFrame, top_movies: DataFrame, places: int
) -> DataFrame:
    """Select up to ``places`` unseen ``movies`` per customer. ``top_movies`` bounds broadcast and collected list sizes."""
    top_movie_ids = broadcast(
        top_movies.select(explode("favourites").alias("movie_id"))
    )
    rented_top_movies = interactions.join(top_movie_ids, "movie_id", "left_semi")
    seen = rented_top_movies.groupBy("customer_id").agg(
        collect_list("movie_id").alias("seen")
    )
    candidates = assignments.join(seen, "customer_id", "left").join(
        broadcast(top_movies), "segment"
    )
    unseen = array_except("favourites", coalesce("seen", array()))
    return candidates.select(
        "customer_id", "segment", F.slice(unseen, 1, places).alias("movies")
    )


def _recommend_from_full_rankings(
    interactions: DataFrame, scores: DataFrame, popularity: DataFrame, places: int
) -> DataFrame:
    """Recommend from the full rankings. A customer who rented ``n`` movies needs only the top ``n + places``."""
    # Treat global popularity as an additional segment.
    global_scores = popularity.selectExpr(
        f"{_GLOBAL_SEGMENT_ID} AS segment", "movie_id", "overall_share AS score"
    )
    ranked = assign_serial(
        scores.union(global_scores).withColumn("score", -col("score")),
        "row",
        ["segment", "score", "movie_id"],
    )
    # Safe to broadcast: one row per segment.
    row_ranges = broadcast(
        ranked.groupBy("segment").agg(
            F.min("row").alias("first"), count("*").alias("length")
        )
    )

    candidate_segments = explode(array("segment", lit(_GLOBAL_SEGMENT_ID)))
    seen_counts = (
        interactions.groupBy("customer_id", "segment")
        .count()
        .withColumn("segment", candidate_segments)
    )
    limits = seen_counts.join(row_ranges, "segment").withColumn(
        "count", least(col("count") + places, "length")
    )
    candidate_rows = checkpoint(
        repeat_rows(limits, "count", copy_no="rank").selectExpr(
            "customer_id", "first + rank AS row"
        )
    )
    unseen = lookup_join(candidate_rows, Lookup(ranked, "row")).join(
        interactions, ["customer_id", "movie_id"], "left_anti"
    )
    rank_window = Window.partitionBy("customer_id").orderBy("row")
    return (
        unseen.groupBy("customer_id", "movie_id")
        .agg(F.min("row").alias("row"))
        .select(
            "customer_id", row_number().over(rank_window).alias("place"), "movie_id"
        )
        .filter(col("place") <= places)
    )
