"""Scoring with fitted linear models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import lit


def linear_score(model: LogisticRegressionModel, features: Sequence[Column]) -> Column:
    """Return the linear predictor as a native expression, so executors do not need the model."""
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
