"""Repeat purchase propensity model."""

import math
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    exp,
    explode,
    expr,
    lit,
    log1p,
    map_from_arrays,
    median,
)

from starloom.models.linear import linear_score
from starloom.operators.sizing import get_scaled_shuffle_settings
from starloom.reports.customers import purchase_days
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Layer

# Purchase history features, log-transformed before training and scoring.
FEATURE_EXPRESSIONS = (
    "recency_days",
    "tenure_days",
    "order_days",
    "order_days_in_year",
    "order_days_in_quarter",
    # Recency relative to the customer's typical interval between orders.
    "double(recency_days) * order_days / (tenure_days - recency_days + 92)",
)


def predict_repeat_purchases(
    silver: Layer, cutoff: date, horizon_days: int = 92
) -> DataFrame:
    """Predict each past buyer's ``probability`` of ordering within ``horizon_days`` of ``cutoff``.

    A logistic regression is trained on a label window that ends at the cutoff, using features as
    of the window's start. It then scores features as of the cutoff. To support any history length,
    the label window matches the horizon but is capped at the median purchase age, and the odds are
    rescaled from the window length to the horizon. Sales from the cutoff onwards only populate the
    ``bought`` label, which can be used for evaluation.
    """
    purchases = purchase_days(silver)
    settings = get_scaled_shuffle_settings(purchases)
    days = materialize(purchases, settings)
    label_days = min(horizon_days, _median_purchase_age(days, cutoff))
    label_start = cutoff - timedelta(days=label_days)
    is_training = col("as_of") == label_start
    histories = _build_customer_histories(
        days, {label_start: label_days, cutoff: horizon_days}
    )
    customers = materialize(histories, settings)
    log_odds = _fit_log_odds(customers.filter(is_training)) + math.log(
        horizon_days / label_days
    )
    scored = customers.filter(~is_training).withColumn(
        "probability", 1 / (1 + exp(-log_odds))
    )
    return scored.select("customer_id", "recency_days", "bought", "probability")


def _median_purchase_age(days: DataFrame, cutoff: date) -> int:
    """Return the median age in days of purchases before the cutoff.

    The aggregation state is bounded by the number of distinct dates.
    """
    ages = days.select(datediff(lit(cutoff), "day").alias("age")).filter("age > 0")
    return int(ages.agg(median("age")).first()[0] or 1)


def _build_customer_histories(
    days: DataFrame, horizons: Mapping[date, int]
) -> DataFrame:
    """Build customer features per as-of date, with a ``bought`` label for that date's horizon."""
    horizon_map = map_from_arrays(lit(list(horizons)), lit(list(horizons.values())))
    exploded = days.select("*", explode(horizon_map).alias("as_of", "horizon"))
    return (
        exploded.withColumn("ago", datediff("as_of", "day"))
        .groupBy("customer_id", "as_of")
        .agg(
            expr("min(ago) FILTER (WHERE ago > 0) AS recency_days"),
            expr("max(ago) AS tenure_days"),
            expr("count_if(ago > 0) AS order_days"),
            expr("count_if(ago > 0 AND ago <= 365) AS order_days_in_year"),
            expr("count_if(ago > 0 AND ago <= 92) AS order_days_in_quarter"),
            expr("bool_or(ago <= 0 AND ago > -horizon) AS bought"),
        )
        .filter("order_days > 0")
    )


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit the regression and return its log-odds as a native expression over the history columns.

    Two synthetic all-zero examples, one per class, allow fitting on empty or single-class data.
    """
    features = [log1p(expr(expression)) for expression in FEATURE_EXPRESSIONS]
    synthetic_df = examples.sparkSession.range(2).select(
        lit([0.0] * len(features)), "id"
    )
    df = examples.select(array(*features), expr("double(bought)")).union(synthetic_df)
    training_df = df.toDF("features", "label").withColumn(
        "features", array_to_vector("features")
    )
    return linear_score(
        LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df), features
    )
