"""Predefined report queries over a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.gold import integrate_products
from starloom.plans.snapshot import Snapshot
from starloom.reports import estimates, exports, fulfilment, orders, products, revenue
from starloom.sources.scratch import scratch_path
from starloom.sources.warehouse import Warehouse


def revenue_by_country_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report: revenue, units and orders by country, category and year."""
    return revenue.by_country_category_year(Snapshot(spark, data_dir).star)


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders, buyers and revenue, with YTD totals and year-over-year growth."""
    return revenue.monthly_trend(Snapshot(spark, data_dir).star)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute yearly category revenue changes to volume, mix, price, new and dropped products."""
    return revenue.build_revenue_bridge(Snapshot(spark, data_dir).star)


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue over the product hierarchy, with each node's share of its parent."""
    return revenue.category_rollup(Snapshot(spark, data_dir).star)


def demographic_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and buyers by gender, marital status and age band, with all subtotals."""
    return revenue.demographic_cube(Snapshot(spark, data_dir).star)


def category_product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and cost of current products by category."""
    return products.category_costs(integrate_products(Snapshot(spark, data_dir).silver))


def best_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each country and year."""
    return products.top_products_by_country(Snapshot(spark, data_dir).star)


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, customer count and margin for each current product."""
    return products.product_summary(Snapshot(spark, data_dir).star)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.abc_classes(Snapshot(spark, data_dir).star)


def margin_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sales line's margin using the product cost as of its order date."""
    return products.historic_margins(Snapshot(spark, data_dir).silver)


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days to ship and the share of late lines by country and month."""
    return fulfilment.shipping_performance(Snapshot(spark, data_dir).star)


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and value of unshipped lines, and the number overdue."""
    return fulfilment.open_backlog(Snapshot(spark, data_dir).silver.sales)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the order-level fact table, flagging orders with inconsistent lines."""
    fact = orders.build_order_fact(Snapshot(spark, data_dir).silver.sales)
    return Warehouse.scratch(spark).store("gold", "fact_orders", fact)


def export_wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalized sales table, partitioned by order year, and read it back."""
    star = Snapshot(spark, data_dir).star
    return exports.export_wide_sales(star, scratch_path(spark, "wide_sales"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per country and period from stored monthly sketches."""
    sketches = estimates.monthly_buyer_sketches(Snapshot(spark, data_dir).star)
    stored_sketches = Warehouse.scratch(spark).store(
        "gold", "monthly_buyer_sketches", sketches
    )
    return estimates.estimate_distinct_buyers(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles for each year."""
    return estimates.estimate_order_value_percentiles(
        Snapshot(spark, data_dir).silver.sales
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent customers and products in raw sales, with estimated line counts."""
    return estimates.estimate_heavy_hitters(Snapshot(spark, data_dir).bronze.sales)
