"""Exact quantiles, computed from value counts to avoid collecting a group's rows in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, posexplode

from starloom.operators.joins import lookup
from starloom.operators.ordering import add_running_totals
from starloom.sources.scratch import materialize, materialize_with_metrics


def quantile_value(
    fraction: Fraction, value: str, cumulative_count: str, total_count: str
) -> Column:
    """Return an aggregate for the smallest value whose cumulative frequency reaches ``fraction``.

    The string arguments are SQL expressions. ``cumulative_count`` counts the rows up to and
    including the value, and ``total_count`` counts all rows in the group.
    """
    reaches_quantile = f"({cumulative_count}) * {fraction.denominator} >= ({total_count}) * {fraction.numerator}"
    return expr(f"min({value}) FILTER (WHERE {reaches_quantile})")


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``size``, ``least``, lower ``median`` and ``greatest`` per group of non-null ``keys``."""
    counts = materialize(df.groupBy(*keys, value_col).count())
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    cumulative_counts = add_running_totals(
        counts, [value_col], within=keys, up_to=col("count")
    )
    return (
        lookup(cumulative_counts, group_sizes, keys)
        .groupBy(*keys, "size")
        .agg(
            F.min(value_col).alias("least"),
            quantile_value(Fraction(1, 2), value_col, "up_to", "size").alias("median"),
            F.max(value_col).alias("greatest"),
        )
    )


def add_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_buckets: int
) -> DataFrame:
    """Add a score from 1 to ``num_buckets`` for each integer measure, where higher is better.

    If W of the N rows have a strictly lower value, a row scores 1 + floor(num_buckets * W / N), so
    ties get the same score. Only the bucket boundaries are collected to the driver.
    """
    df, metrics = materialize_with_metrics(df, size=count("*"))
    total_count = f"{metrics['size']}L"
    values = array(*(measure.cast("bigint") for measure in measures.values()))
    grouped = df.select(posexplode(values).alias("merit", "value")).groupBy(
        "merit", "value"
    )
    cumulative_counts = add_running_totals(
        grouped.count(), ["merit", "value"], up_to=col("count")
    )
    quantile_exprs = [
        quantile_value(
            Fraction(bucket, num_buckets),
            "value",
            f"up_to - merit * {total_count}",
            total_count,
        )
        for bucket in range(1, num_buckets)
    ]
    bounds = {
        index: quantiles
        for index, *quantiles in cumulative_counts.groupBy("merit")
        .agg(*quantile_exprs)
        .collect()
    }
    return df.withColumns(
        {
            name: sum(
                ((measure > bound).cast("int") for bound in bounds.get(index, [])),
                lit(1),
            )
            for index, (name, measure) in enumerate(measures.items())
        }
    )
