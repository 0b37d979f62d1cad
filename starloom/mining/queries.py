"""Predefined basket analysis and identity resolution queries over a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.mining import baskets, identity
from starloom.plans.gold import integrate_customers
from starloom.plans.snapshot import Snapshot


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.product_pairs(Snapshot(spark, data_dir).bronze.sales)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of subcategories that are frequently ordered together."""
    return baskets.category_sets(Snapshot(spark, data_dir).silver)


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of likely duplicate customers, found by fuzzy name matching."""
    return identity.find_similar_pairs(
        integrate_customers(Snapshot(spark, data_dir).silver)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids into identities by shared customer numbers and personal details."""
    snapshot = Snapshot(spark, data_dir)
    return identity.resolve_identities(
        snapshot.bronze.customers, integrate_customers(snapshot.silver)
    )
