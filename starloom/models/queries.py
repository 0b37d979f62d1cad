"""Predefined model queries over a snapshot directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.models.categories import suggest_categories
from starloom.models.demand import forecast_demand
from starloom.models.repeat_purchase import predict_repeat_purchases
from starloom.models.segments import segment_customers
from starloom.plans.snapshot import Snapshot

# By default, models train on sales before this Monday, leaving one quarter as a holdout set.
CUTOFF = date(2024, 7, 1)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's purchase probability and outcome for the quarter after the cutoff."""
    return predict_repeat_purchases(Snapshot(spark, data_dir).silver, cutoff)


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual weekly units per category for the quarter after the cutoff."""
    return forecast_demand(Snapshot(spark, data_dir).star, cutoff)


def suggest_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an ERP category for each current product with an unmatched category id."""
    return suggest_categories(Snapshot(spark, data_dir).silver)
