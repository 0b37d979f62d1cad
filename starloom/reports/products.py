"""Product sales, cost and margin reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    when,
    year,
)

from starloom.functions.measures import positive_or_null, total, wide
from starloom.functions.text import count_distinct_keys, match_key
from starloom.operators.ordering import add_running_totals
from starloom.operators.sizing import compute_with_scaled_shuffle
from starloom.operators.versions import as_of_lookup, top_per_key
from starloom.plans.gold import StarSchema
from starloom.sources.warehouse import Layer


def category_costs(products: DataFrame) -> DataFrame:
    """Return the count, total cost and average cost of current products by category."""
    return products.groupBy(match_key("category_name").alias("category_name")).agg(
        count("*").alias("products"),
        F.sum("cost").alias("total_cost"),
        expr("sum(cost) / count(*) AS avg_cost"),
    )


def top_products_by_country(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue for each country and year."""
    revenue = (
        star.sales("country", "order_date", "customer_id", "product_key", "sale_amt")
        .filter(
            "product_key IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL"
        )
        .groupBy(
            match_key("country").alias("country"),
            year("order_date").alias("order_year"),
            "product_key",
        )
        .agg(total("sale_amt").alias("revenue"))
    )
    group_cols = ["country", "order_year"]
    top_products = top_per_key(
        revenue, group_cols, [desc("revenue"), "product_key"], top_n, "place"
    )
    return top_products.join(star.products, "product_key").select(
        *group_cols, "place", "product_key", "product_number", "product_name", "revenue"
    )


def product_summary(star: StarSchema) -> DataFrame:
    """Summarize sales, customer count and margin at current cost for each current product.

    Products with no sales are included.
    """
    sales = star.sales(
        "product_key",
        "sales_order_number",
        "customer_key",
        "quantity",
        "sale_amt",
        "order_date",
    )
    # Nearly every line is a distinct product-order pair, so partial aggregation before the shuffle
    # would hold a whole input split in memory while barely reducing the data.
    rebalanced = sales.hint("rebalance", "product_key", "customer_key")
    product_sales = rebalanced.groupBy("product_key").agg(
        count_distinct_keys("sales_order_number").alias("orders"),
        count_distinct("customer_key").alias("customers"),
        F.sum("quantity").alias("quantity"),
        F.sum("sale_amt").alias("revenue"),
        F.max("order_date").alias("last_order_date"),
    )
    metric_cols = ["orders", "customers", "quantity", "revenue"]
    return (
        star.products.join(
            compute_with_scaled_shuffle(product_sales), "product_key", "left"
        )
        .fillna(0, metric_cols)
        .select(
            "product_key",
            "product_number",
            *metric_cols,
            expr("revenue - cost * quantity AS margin"),
            (col("revenue") / positive_or_null("quantity")).alias("avg_price"),
            "last_order_date",
        )
    )


def abc_classes(
    star: StarSchema, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by descending revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    product_revenue = (
        star.sales("product_key", "sale_amt")
        .groupBy("product_key")
        .agg(F.sum("sale_amt").alias("revenue"))
        .filter("product_key IS NOT NULL AND revenue > 0")
    )
    ranked = add_running_totals(
        product_revenue,
        [desc("revenue"), "product_key"],
        place=lit(1),
        up_to=col("revenue"),
    )
    (total_revenue,) = ranked.select(total("revenue")).first()
    percent_before = expr(
        f"CAST(up_to - revenue AS decimal(30, 0)) * 100 div {total_revenue}"
    )
    abc_class = when(percent_before < a_percent, "A").when(
        percent_before < b_percent, "B"
    )
    return ranked.select(
        "product_key",
        "revenue",
        "place",
        (col("up_to") / total_revenue).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def historic_margins(silver: Layer) -> DataFrame:
    """Compute each sales line's margin using the product cost as of its order date.

    Rebuilt version histories have no gaps. Once empty validity ranges are excluded, the latest
    version starting on or before a date is therefore always valid on that date, even when a
    product number has multiple histories.
    """
    valid_versions = silver.products.filter(
        "prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt"
    )
    cost_history = valid_versions.select(
        match_key("prd_key"), "prd_start_dt", "prd_id", "prd_cost"
    )
    sales_with_cost = as_of_lookup(
        silver.sales.withColumn("product", match_key("sls_prd_key")),
        cost_history.toDF("product", "valid_from", "prd_id", "unit_cost"),
        key="product",
        date="sls_order_dt",
        start="valid_from",
        preference=[desc("prd_id"), desc("unit_cost")],
    )
    sales_cols = [
        "sls_ord_num",
        "sls_prd_key",
        "sls_order_dt",
        "sls_sales",
        "sls_quantity",
    ]
    margin = wide("sls_sales") - wide("sls_quantity") * wide("unit_cost")
    return sales_with_cost.select(
        *sales_cols, "prd_id", "unit_cost", margin.alias("margin")
    )
