"""Shipping performance and order backlog reports."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr

from starloom.functions.dates import month_start
from starloom.functions.text import match_key
from starloom.operators.calendar import daily_active_totals
from starloom.operators.quantiles import quantile_value
from starloom.plans.gold import StarSchema


def shipping_performance(star: StarSchema) -> DataFrame:
    """Compute days to ship (mean, exact median and p90) and late lines by country and month."""
    group_cols = ["country", "order_month"]
    # Pre-aggregate by days to ship so window size is bounded by the number of distinct durations.
    per_duration = (
        star.sales("country", "order_date", "shipping_date", "due_date")
        .filter("shipping_date >= order_date AND due_date IS NOT NULL")
        .groupBy(
            match_key("country").alias("country"),
            month_start("order_date").alias("order_month"),
            datediff("shipping_date", "order_date").alias("days"),
        )
        .agg(
            expr("count(*) AS lines"),
            expr("count_if(shipping_date > due_date) AS late"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = per_duration.withColumns(
        {
            "up_to": F.sum("lines").over(group_window.orderBy("days")),
            "line_count": F.sum("lines").over(group_window),
        }
    )
    return cumulative_counts.groupBy(*group_cols, "line_count").agg(
        expr("sum(late) AS late_lines"),
        expr("sum(late) / line_count AS late_share"),
        expr("sum(days * lines) / line_count AS avg_days"),
        quantile_value(Fraction(1, 2), "days", "up_to", "line_count").alias(
            "median_days"
        ),
        quantile_value(Fraction(9, 10), "days", "up_to", "line_count").alias(
            "p90_days"
        ),
    )


def open_backlog(sales: DataFrame) -> DataFrame:
    """Return the open line count, open amount and overdue line count for each day with a backlog.

    A line is open from its order date through the day before it ships, and is overdue on any of
    those days after its due date.
    """
    overdue_start = (
        "if(sls_due_dt IS NULL, NULL, greatest(sls_order_dt, sls_due_dt + 1))"
    )
    intervals = sales.filter("sls_order_dt IS NOT NULL").selectExpr(
        "sls_ship_dt AS stop",
        f"""stack(2, sls_order_dt,   1, sls_sales, 0,
                     {overdue_start}, 0, 0L,        1)
            AS (start, open_lines, open_amount, overdue_lines)""",
    )
    return (
        daily_active_totals(intervals)
        .filter("open_lines > 0")
        .withColumnRenamed("day", "backlog_date")
    )
