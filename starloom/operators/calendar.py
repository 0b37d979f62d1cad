"""Daily time series operators.

Rows are aggregated by day before any window function, so window size is bounded by the date range
regardless of input size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, lead


def daily_counts(df: DataFrame, date_col: str) -> DataFrame:
    """Return ``day`` and ``count`` from the first date to the last, filling gaps with 0."""
    counts = df.groupBy(col(date_col).alias("day")).count().filter("day IS NOT NULL")
    return _forward_fill_days(counts).selectExpr(
        "day", "if(days_since = 0, count, 0) AS count"
    )


def daily_active_totals(intervals: DataFrame) -> DataFrame:
    """Sum the amounts of all intervals active on each ``day``.

    ``intervals`` has ``start`` (inclusive), ``stop`` (exclusive) and any number of amount columns.
    Intervals with null or reversed bounds are ignored. The result covers the earliest start to the
    latest stop. Each interval contributes one positive and one negative delta to a running sum, so
    its cost is independent of its length.
    """
    amount_cols = [name for name in intervals.columns if name not in ("start", "stop")]
    deltas = intervals.filter("start < stop").selectExpr(
        *amount_cols, "stack(2, start, 1, stop, -1) AS (day, direction)"
    )
    net_deltas = deltas.groupBy("day").agg(
        *(
            expr(f"sum(direction * zeroifnull(`{name}`)) AS `{name}`")
            for name in amount_cols
        )
    )
    totals = net_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("day")) for name in amount_cols}
    )
    return _forward_fill_days(totals).select("day", *amount_cols)


def _forward_fill_days(daily_df: DataFrame) -> DataFrame:
    """Forward-fill missing days, adding ``days_since`` as the offset from the source row."""
    gap = datediff(lead("day").over(Window.orderBy("day")), "day")
    return (
        daily_df.withColumn("gap", gap)
        .withColumn("days_since", expr("explode(sequence(0, coalesce(gap, 1) - 1))"))
        .withColumn("day", date_add("day", "days_since"))
    )
