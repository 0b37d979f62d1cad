"""Sales aggregated to the order grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.functions.measures import total
from starloom.functions.text import match_key


def order_lines(sales: DataFrame) -> DataFrame:
    """Return silver sales lines with a non-null order number, normalized as ``order_number``."""
    lines = sales.filter("sls_ord_num IS NOT NULL")
    return lines.withColumn("order_number", match_key("sls_ord_num"))


def order_values(sales: DataFrame) -> DataFrame:
    """Return the earliest order date and total amount for each order."""
    orders = order_lines(sales).groupBy("order_number")
    return orders.agg(
        F.min("sls_order_dt").alias("order_date"), total("sls_sales").alias("amount")
    )


def build_order_fact(sales: DataFrame) -> DataFrame:
    """Build a fact table with one row per order, assigned to its most frequent customer.

    ``consistent`` is false if the lines have conflicting customers or order dates. Lines are
    pre-aggregated by (order, customer) and (order, product) to reduce skew from very large orders.
    """
    lines = order_lines(sales)
    per_customer = lines.groupBy("order_number", "sls_cust_id").agg(
        count("*").alias("lines"),
        F.min("sls_order_dt").alias("first_ordered"),
        F.max("sls_order_dt").alias("last_ordered"),
        F.max("sls_ship_dt").alias("last_shipped"),
        F.sum("sls_quantity").alias("quantity"),
        F.sum("sls_sales").alias("amount"),
    )
    per_product = lines.select(
        "order_number", match_key("sls_prd_key").alias("product")
    ).distinct()
    primary_customer = (
        "min((-lines, sls_cust_id AS id)) FILTER (WHERE sls_cust_id IS NOT NULL).id"
    )
    has_single_customer = "min(sls_cust_id) <=> max(sls_cust_id)"
    has_single_date = "min(first_ordered) <=> max(last_ordered)"
    return (
        per_customer.unionByName(per_product, allowMissingColumns=True)
        .groupBy("order_number")
        .agg(
            expr(primary_customer).alias("customer_id"),
            F.min("first_ordered").alias("order_date"),
            F.max("last_shipped").alias("shipping_date"),
            F.sum("lines").alias("line_count"),
            count("product").alias("products"),
            total("quantity").alias("quantity"),
            total("amount").alias("amount"),
            expr(f"{has_single_customer} AND {has_single_date}").alias("consistent"),
        )
    )
