"""Inspection queries for the individual transformation steps on the product sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, substring, to_date, zeroifnull

from starloom.functions.text import split_composite_key
from starloom.operators.versions import filter_current_versions
from starloom.plans import gold, silver
from starloom.plans.snapshot import Snapshot


def split_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product keys with the parsed category ID and product number."""
    category_id, product_number = split_composite_key(
        "prd_key", silver.CATEGORY_PREFIX_LENGTH
    )
    return Snapshot(spark, data_dir).bronze.products.select(
        "prd_id",
        "prd_key",
        category_id.alias("category_id"),
        product_number.alias("product_number"),
    )


def product_key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw key into three parts. A non-hyphen separator indicates a malformed key."""
    prefix_length = silver.CATEGORY_PREFIX_LENGTH
    return Snapshot(spark, data_dir).bronze.products.select(
        "prd_id",
        substring("prd_key", 1, prefix_length).alias("prefix"),
        substring("prd_key", prefix_length + 1, 1).alias("separator"),
        substring("prd_key", prefix_length + 2, length("prd_key")).alias("remainder"),
    )


def decoded_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product line codes with their labels."""
    products = Snapshot(spark, data_dir).bronze.products
    return products.select(
        "prd_id", "prd_line", silver.product_line().alias("product_line")
    )


def defaulted_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and loaded costs. Nulls default to 0 and negative costs are unchanged."""
    products = Snapshot(spark, data_dir).bronze.products
    return products.select("prd_id", "prd_cost", zeroifnull("prd_cost").alias("cost"))


def version_start_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's start timestamp and the corresponding date."""
    products = Snapshot(spark, data_dir).bronze.products
    return products.select(
        "prd_id", "prd_start_dt", to_date("prd_start_dt").alias("start_date")
    )


def version_eves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's start timestamp and its predecessor's implied end, one day earlier."""
    return Snapshot(spark, data_dir).bronze.products.selectExpr(
        "prd_id", "prd_start_dt", "prd_start_dt - INTERVAL 1 DAY AS predecessor_end_dt"
    )


def rebuilt_product_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product versions with only their end dates recomputed."""
    return silver.rebuild_product_validity(Snapshot(spark, data_dir).bronze.products)


def current_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned product versions that have not been superseded."""
    return filter_current_versions(
        Snapshot(spark, data_dir).silver.products, "prd_end_dt"
    )


def products_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current products to the category table, keeping the source column names."""
    return gold.join_products_to_categories(Snapshot(spark, data_dir).silver)


def product_group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each current product by subcategory, falling back to category, then category ID."""
    label = coalesce("subcat", "cat", "cat_id").alias("group_label")
    return products_with_categories(spark, data_dir).select("prd_id", "prd_key", label)
