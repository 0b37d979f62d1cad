"""Revenue reports by market, month, product hierarchy and customer segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    isnotnull,
    to_json,
    try_divide,
    when,
    zeroifnull,
)

from starloom.functions.dates import month_start
from starloom.functions.measures import positive_or_null, total
from starloom.functions.text import UNKNOWN, count_distinct_keys, match_key
from starloom.operators.joins import lookup
from starloom.plans.gold import StarSchema
from starloom.sources.scratch import materialize


def by_country_category_year(star: StarSchema) -> DataFrame:
    """Aggregate lines, orders, units and revenue by customer country, category and order year.

    Sales with no customer, product or date are grouped under null keys, so the totals reconcile
    with the fact table.
    """
    sales_df = star.sales(
        "country",
        "category_name",
        "order_date",
        "sales_order_number",
        "quantity",
        "sale_amt",
    )
    return sales_df.groupBy(
        match_key("country").alias("country"),
        match_key("category_name").alias("category_name"),
        F.year("order_date").alias("order_year"),
    ).agg(
        count("*").alias("line_count"),
        count_distinct_keys("sales_order_number").alias("orders"),
        total("quantity").alias("quantity"),
        total("sale_amt").alias("revenue"),
    )


def monthly_trend(star: StarSchema) -> DataFrame:
    """Return monthly orders, customers and revenue, with YTD revenue and year-over-year growth."""
    monthly_df = (
        star.sales("order_date", "sales_order_number", "customer_key", "sale_amt")
        .filter("order_date IS NOT NULL")
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            count_distinct_keys("sales_order_number").alias("orders"),
            count_distinct("customer_key").alias("customers"),
            total("sale_amt").alias("revenue"),
        )
    )
    year = F.year("order_month")
    month = F.month("order_month")
    ytd_window = Window.partitionBy(year).orderBy(month)
    prior_year_window = Window.partitionBy(month).orderBy(year).rangeBetween(-1, -1)
    yoy_growth = expr("revenue - revenue_year_before") / positive_or_null(
        "revenue_year_before"
    )
    return monthly_df.withColumns(
        {
            "year_to_date": F.sum("revenue").over(ytd_window),
            "revenue_year_before": F.sum("revenue").over(prior_year_window),
        }
    ).withColumn("growth", yoy_growth)


def build_revenue_bridge(star: StarSchema) -> DataFrame:
    """Build a year-over-year price-volume-mix revenue bridge for each category.

    ``kept_before`` is ``revenue_before`` excluding products that no longer sold. Applying the
    current year's total units gives ``after_volume``, then its product mix gives ``after_mix``,
    and its prices give ``kept_revenue``. New products account for the rest of ``revenue``. Only
    sales with an order date, a known product and a positive quantity and amount are included.
    """
    product_cols = ("category_name", "product_key")
    yearly_df = (
        star.sales(*product_cols, "order_date", "quantity", "sale_amt")
        .dropna(subset=["product_key", "order_date"])
        .filter("quantity > 0 AND sale_amt > 0")
        .withColumn("category_name", match_key("category_name"))
        .groupBy(*product_cols, F.year("order_date").alias("order_year"))
        .agg(F.sum("quantity").alias("units"), F.sum("sale_amt").alias("amount"))
    )

    def get_prior_year(measure: str, partition_key: str) -> Column:
        # Window partitions stay small because each key has only one row per year.
        year_window = Window.partitionBy(partition_key).orderBy("order_year")
        return F.max(measure).over(year_window.rangeBetween(-1, -1))

    yoy_df = yearly_df.withColumns(
        {
            f"{name}_before": get_prior_year(name, "product_key")
            for name in ("units", "amount")
        }
    )
    is_retained = isnotnull("units_before")
    retained_units = F.sum(when(is_retained, col("units"))).cast("double")
    after_volume = retained_units * F.sum("amount_before") / F.sum("units_before")
    category_df = yoy_df.groupBy("category_name", "order_year").agg(
        total("amount_before").alias("kept_before"),
        zeroifnull(after_volume).alias("after_volume"),
        total(expr("double(units) * amount_before / units_before")).alias("after_mix"),
        total(when(is_retained, col("amount"))).alias("kept_revenue"),
        F.sum("amount").alias("revenue"),
    )
    category, year, *stage_cols = category_df.columns
    prior_revenue = get_prior_year("revenue", category).alias("revenue_before")
    return category_df.select(category, year, prior_revenue, *stage_cols).filter(
        "revenue_before IS NOT NULL"
    )


def category_rollup(star: StarSchema) -> DataFrame:
    """Roll up revenue by category, subcategory and product, including the grand total.

    Each row also reports its share of its parent's revenue.
    """
    per_product_df = (
        star.sales("product_key", "sale_amt")
        .groupBy("product_key")
        .agg(count("*").alias("line_count"), total("sale_amt").alias("revenue"))
    )
    labels = {name: match_key(name) for name in ("category_name", "subcategory")}
    hierarchy_cols = [*labels, "product_key"]
    rollup_df = materialize(
        per_product_df.join(star.products.withColumns(labels), "product_key")
        .rollup(*hierarchy_cols)
        .agg(
            (len(hierarchy_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("revenue"),
        )
    )

    def build_join_key(depth: Column) -> Column:
        return when(depth >= 0, to_json(F.slice(array(*labels), 1, depth))).alias(
            "parent"
        )

    # Use a join because a window partitioned by parent could be skewed: one subcategory may
    # contain most of the products.
    depth = col("depth")
    parents_df = rollup_df.filter(depth < len(hierarchy_cols)).select(
        build_join_key(depth), expr("revenue AS whole")
    )
    share = try_divide("revenue", "whole").alias("share_of_parent")
    children_df = lookup(
        rollup_df.select("*", build_join_key(depth - 1)), parents_df, "parent"
    )
    return children_df.select("depth", *hierarchy_cols, "line_count", "revenue", share)


def demographic_cube(star: StarSchema) -> DataFrame:
    """Cube line count, distinct customers and revenue by gender, marital status and age band."""
    age = F.year("order_date") - F.year("birthdate")
    age_band = (
        when(age < 30, "under 30")
        .when(age < 50, "30 to 49")
        .when(age >= 50, "50 and over")
        .otherwise(UNKNOWN)
    )
    dimension_cols = ["gender", "marital_status", "age_band"]
    # Pre-aggregate by customer because the cube expands each input row into eight.
    per_customer_df = (
        star.sales(
            "customer_id",
            "gender",
            "marital_status",
            "birthdate",
            "order_date",
            "sale_amt",
        )
        .filter("customer_id IS NOT NULL")
        .withColumn("age_band", age_band)
        .groupBy("customer_id", *dimension_cols)
        .agg(count("*").alias("line_count"), total("sale_amt").alias("revenue"))
    )
    cube_df = per_customer_df.cube(*dimension_cols).agg(
        F.sum("line_count").alias("line_count"),
        count_distinct("customer_id").alias("customers"),
        F.sum("revenue").alias("revenue"),
    )
    return cube_df.fillna("all", dimension_cols)
