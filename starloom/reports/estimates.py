"""Approximate aggregations that use fixed-size sketches to trade a small error for lower cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from starloom.functions.dates import month_label
from starloom.functions.text import match_key
from starloom.plans.gold import StarSchema
from starloom.reports.orders import order_values

# 2**14 buckets take about 8 KB and give a standard error of 0.8%.
BUYER_SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# With this many counters, the error in an estimated count is at most 0.05% of the total rows.
TRACKED_KEYS = 10_000


def monthly_buyer_sketches(star: StarSchema) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of buyers for each country and month."""
    return (
        star.sales("country", "order_date", "customer_id")
        .filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy(
            match_key("country").alias("country"),
            month_label("order_date").alias("month"),
        )
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into monthly, yearly and all-time buyer estimates per country."""
    periods = sketches.withColumn(
        "period", expr("explode(array(month, left(month, 4), 'all'))")
    )
    return periods.groupBy("country", "period").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )


def estimate_order_value_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order amount percentiles for each year, without interpolating between amounts."""
    fractions = [percentile / 100 for percentile in percentiles]
    per_year = (
        order_values(sales)
        .groupBy(year("order_date").alias("order_year"))
        .agg(
            lit(list(percentiles)).alias("percentile"),
            count("*").alias("orders"),
            percentile_approx("amount", fractions, PERCENTILE_ACCURACY).alias(
                "order_value"
            ),
        )
    )
    exploded_percentiles = inline(arrays_zip("percentile", "order_value"))
    return per_year.select("order_year", "orders", exploded_percentiles).select(
        *per_year.columns
    )


def estimate_heavy_hitters(raw_sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers and products that appear on at least ``min_share`` of all lines.

    Runs in one pass without shuffling keys. Because the counts are approximate, the threshold is
    lowered to 75% of ``min_share`` to avoid false negatives.
    """
    threshold = 0.75 * min_share
    keys = {"sls_cust_id": col("sls_cust_id"), "sls_prd_key": match_key("sls_prd_key")}
    # Upper bound on the number of keys that can reach the threshold.
    top_k = lit(int(1 / threshold) + 1)
    sketches = [
        call_function("approx_top_k", key, top_k, lit(TRACKED_KEYS))
        .cast("array<struct<key_value: string, estimated_lines: bigint>>")
        .alias(name)
        for name, key in keys.items()
    ]
    return (
        raw_sales.agg(count("*").alias("total_lines"), *sketches)
        .unpivot("total_lines", list(keys), "column_name", "leaders")
        .select("column_name", inline("leaders"), "total_lines")
        .filter(
            f"key_value IS NOT NULL AND estimated_lines >= {threshold}D * total_lines"
        )
    )
