"""Estimate the probability that a rental is returned late or lost."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, expr, isnotnull, lit

from tablewright.operators.skew import Lookup, find_hot_keys, lookup_join
from tablewright.plans.tables import open_tables
from tablewright.sources.scratch import checkpoint, store

# Smoothing strength: each customer's history is combined with this many pseudo-rentals at the overall late rate.
PRIOR_RENTALS = 4

# Features are bucketed so that any number of rentals aggregates to a bounded number of weighted training rows.
_FEATURE_EXPRESSIONS = {
    "record": "round(ln((late + {prior_late}) / (labelled - late + {prior_on_time})), 1)",
    "loan_length": "round(log2(least(greatest(coalesce(loan_days, 4), 1), 64)) * 2) / 2",
    "loan_length_squared": "loan_length * loan_length",
    "weekend": "double(dayofweek(rental_date) IN (1, 6, 7))",
    "age_known": "double(coalesce(age BETWEEN 10 AND 100, false))",
    "age_band": "double(IF(age BETWEEN 10 AND 100, age DIV 5, 0))",
}


def score_rentals(rentals: DataFrame, customers: DataFrame, cutoff: date) -> DataFrame:
    """Train on rentals before ``cutoff`` and return ``rental_id, was_late, late_probability`` for those on or after it.

    The model is a logistic regression on the customer's history before the cutoff, their age, the loan length and the
    day of the week. Training uses leave-one-out customer history to avoid target leakage.
    """
    deduplicated = checkpoint(
        rentals.filter("rental_date is not null")
        .selectExpr(
            "rental_id",
            "customer_id",
            "rental_date",
            "datediff(due_date, rental_date) AS loan_days",
            "CASE WHEN status IN ('late', 'lost') THEN true WHEN status = 'returned' THEN false END AS was_late",
        )
        .distinct()
    )
    train_df = deduplicated.filter(
        (col("rental_date") < cutoff) & isnotnull("was_late")
    )
    history = train_df.groupBy("customer_id").agg(
        count("*").alias("labelled"), count_if("was_late").alias("late")
    )
    profiles = store(
        history.join(customers.select("customer_id", "age"), "customer_id", "full")
    )
    labelled_count, late_count = (
        total or 0 for total in profiles.agg(F.sum("labelled"), F.sum("late")).first()
    )
    base_rate = (late_count + 1) / (labelled_count + 2)

    hot_keys = find_hot_keys(deduplicated, "customer_id")

    def join_profiles(df: DataFrame) -> DataFrame:
        return lookup_join(df, Lookup(profiles, "customer_id", "left"), hot=hot_keys)

    probability = lit(base_rate)
    if 0 < late_count < labelled_count:
        leave_one_out = {
            "labelled": expr("labelled - 1"),
            "late": expr("late - int(was_late)"),
        }
        probability = _fit_logistic_regression(
            _with_features(
                join_profiles(train_df).withColumns(leave_one_out), base_rate
            )
        )
    scoring_df = _with_features(
        join_profiles(deduplicated.filter(col("rental_date") >= cutoff)), base_rate
    )
    return scoring_df.select(
        "rental_id", "was_late", probability.alias("late_probability")
    )


def predict_late_returns(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Score the rentals in ``data_dir`` dated on or after ``cutoff``."""
    tables = open_tables(spark, data_dir)
    return score_rentals(tables["movie_rental"], tables["rental_customer"], cutoff)


def _with_features(rentals: DataFrame, base_rate: float) -> DataFrame:
    priors = {
        "prior_late": f"{PRIOR_RENTALS * base_rate}D",
        "prior_on_time": f"{PRIOR_RENTALS * (1 - base_rate)}D",
    }
    features = (
        f"{template.format(**priors)} AS {name}"
        for name, template in _FEATURE_EXPRESSIONS.items()
    )
    return rentals.fillna(0, ["labelled", "late"]).selectExpr("*", *features)


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression over the features."""
    counts = train_df.groupBy(
        *_FEATURE_EXPRESSIONS, col("was_late").cast("double").alias("label")
    ).count()
    examples = checkpoint(
        VectorAssembler(
            inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features"
        ).transform(counts)
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=25, tol=1e-5
    ).fit(examples)
    # Round off floating-point noise caused by summation order so that scores are reproducible.
    weights = zip(
        _FEATURE_EXPRESSIONS,
        model.coefficients.toArray().round(4).tolist(),
        strict=True,
    )
    log_odds = sum(
        (col(name) * weight for name, weight in weights), lit(round(model.intercept, 4))
    )
    return 1 / (1 + exp(-log_odds))
