"""Detect outliers and volume anomalies that rule-based checks do not catch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    size,
    sort_array,
    when,
    year,
)

from starloom.functions.text import match_key
from starloom.operators.calendar import daily_counts
from starloom.operators.joins import lookup
from starloom.operators.quantiles import compute_lower_medians
from starloom.sources.scratch import materialize


def price_outliers(sales: DataFrame, factor: int = 3, min_lines: int = 10) -> DataFrame:
    """Return silver lines priced over ``factor`` times above or below the product's yearly median.

    Product-year groups with fewer than ``min_lines`` lines are skipped.
    """
    group_cols = ["product", "year"]
    lines = sales.filter(
        "sls_price > 0 AND sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL"
    ).withColumns({"product": match_key("sls_prd_key"), "year": year("sls_order_dt")})

    def build_outlier_condition(min_col: str, max_col: str) -> str:
        return f"{min_col} * {factor} < median OR {max_col} > median * {factor}"

    # Few groups contain outliers, so filtering first keeps the lookup side of the join small.
    medians = compute_lower_medians(lines, group_cols, "sls_price").filter(
        col("size") >= min_lines
    )
    outlier_groups = medians.filter(build_outlier_condition("least", "greatest"))
    return (
        lookup(lines, materialize(outlier_groups), group_cols)
        .filter(build_outlier_condition("sls_price", "sls_price"))
        .select(
            "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_price", "median", "size"
        )
        .withColumnsRenamed({"median": "usual_price", "size": "group_lines"})
    )


def detect_volume_anomalies(
    sales: DataFrame, days: int = 28, factor: int = 2
) -> DataFrame:
    """Compare each day's line count with the rolling median of the preceding ``days`` days.

    A low count suggests a missing extract, and a high count suggests a duplicate load.
    """
    prior_counts = collect_list("count").over(
        Window.orderBy("day").rowsBetween(-days, -1)
    )
    median = when(
        size(prior_counts) == days, get(sort_array(prior_counts), (days - 1) // 2)
    )
    alert = expr(f"""
        CASE WHEN line_count > usual_lines * {factor} THEN 'high'
             WHEN line_count * {factor} < usual_lines THEN 'low'
             ELSE 'none'
        END""")
    series = daily_counts(sales, "sls_order_dt").select("day", "count", median)
    return series.toDF("order_date", "line_count", "usual_lines").withColumn(
        "alert", alert
    )
