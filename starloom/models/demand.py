"""Weekly demand forecasting per product category."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count_if,
    date_add,
    datediff,
    exp,
    expr,
    floor,
    greatest,
    lead,
    lit,
    pi,
    sin,
    sqrt,
    tanh,
    when,
)

from starloom.functions.text import match_key
from starloom.plans.gold import StarSchema
from starloom.sources.scratch import materialize

WEEKS_PER_YEAR = 365.25 / 7
BASELINE_WEEKS = 13
# Weight of the baseline in the forecast. Blending two forecasts limits the impact of their errors.
BASELINE_SHARE = 0.5
# Sample weights decay exponentially with a half-life of one year.
HALF_LIFE_WEEKS = 52
# Ridge penalty in weeks of pseudo-observations. Shrinks trend and seasonality towards zero.
PRIOR_WEEKS = 4
# Huber threshold: the loss switches from quadratic to linear beyond this many Poisson standard
# deviations plus this fraction of the expected units.
USUAL_DEVIATIONS, USUAL_SHARE = 6, 0.5
NEWTON_STEPS = 4


def forecast_demand(
    star: StarSchema, cutoff: date, horizon_weeks: int = 13
) -> DataFrame:
    """Forecast units per category for ``horizon_weeks`` from ``cutoff``, using only earlier sales.

    A single Poisson regression fits a level per category with shared trend and seasonality, so
    small categories benefit from pooling with large ones. A ridge penalty stabilizes the fit for
    any history length, and Huber loss downweights outlier weeks without modifying the data. The
    result also includes actual sales and a baseline, the mean of the 13 weeks before the cutoff.
    """
    series = materialize(_weekly_units(star, cutoff, horizon_weeks))
    last_quarter_units = when(col("week").between(-BASELINE_WEEKS, -1), col("units"))
    baseline = F.sum(last_quarter_units).over(_category_window()) / BASELINE_WEEKS
    forecast = (1 - BASELINE_SHARE) * col("expected") + BASELINE_SHARE * baseline
    return (
        _with_expected_units(series)
        .withColumns({"baseline_units": baseline, "forecast_units": forecast})
        .filter("week >= 0")
        .select(
            "category_name",
            date_add(lit(cutoff), col("week") * 7).alias("week_start"),
            col("units").alias("actual_units"),
            "baseline_units",
            "forecast_units",
        )
    )


def _weekly_units(star: StarSchema, cutoff: date, horizon_weeks: int) -> DataFrame:
    """Return zero-filled weekly units from each category's first sale to the end of the horizon.

    Week 0 starts at the cutoff. Rows per category are bounded by the date range. ``say`` is the
    sample weight of a training week: it decays with age and scales with the number of categories
    that had sales, so empty weeks between a misdated record and the real history get zero weight.
    """
    week = floor(datediff("order_date", lit(cutoff)) / 7).cast("int")
    weekly_sales = (
        star.sales("category_name", "product_number", "order_date", "quantity")
        .filter("product_number IS NOT NULL AND quantity > 0")
        .groupBy(
            match_key("category_name").alias("category_name"), week.alias("sold_in")
        )
        .agg(F.sum("quantity").alias("units"))
        .filter(col("sold_in") < horizon_weeks)
    )
    next_sale = lead("sold_in", default=horizon_weeks).over(
        _category_window().orderBy("sold_in")
    )
    active_category_count = count_if(col("units") > 0).over(Window.partitionBy("week"))
    decay = expr(f"pow(2, greatest(week / {HALF_LIFE_WEEKS}, -100))")
    return (
        weekly_sales.withColumns(
            {"first": F.min("sold_in").over(_category_window()), "next_sale": next_sale}
        )
        .filter("first < 0")
        .withColumn("week", expr("explode(sequence(sold_in, next_sale - 1))"))
        .withColumn("units", expr("if(week = sold_in, units, 0)"))
        .withColumn("selling", when(col("week") < 0, active_category_count))
        .withColumn(
            "say", decay * col("selling") / F.max("selling").over(_category_window())
        )
        .select("category_name", "week", "units", "say")
    )


def _with_expected_units(series: DataFrame) -> DataFrame:
    """Add ``expected`` units, fitted by reweighted Newton steps starting from category medians."""
    years = col("week") / WEEKS_PER_YEAR
    # Damp the trend with tanh so that it stays bounded for extreme dates.
    features = [10 * tanh(years / 10), sin(2 * pi() * years), cos(2 * pi() * years)]
    huber_delta = USUAL_DEVIATIONS * sqrt(col("expected") + 1) + USUAL_SHARE * col(
        "expected"
    )
    weight = (
        col("say") * huber_delta / greatest(expr("abs(units - expected)"), huber_delta)
    )

    def refit_levels(df: DataFrame, coefficients: np.ndarray) -> DataFrame:
        multiplier = exp(
            sum(float(coef) * feature for coef, feature in zip(coefficients, features))
        )
        level = _weighted_sum(col("units")) / _weighted_sum(multiplier)
        df = df.withColumn("weight", weight).withColumn("level", level)
        return df.withColumn("expected", col("level") * multiplier)

    median = F.median(expr("if(say > 0, units, NULL)")).over(_category_window())
    fitted, coefficients = series.withColumn("expected", median), np.zeros(
        len(features)
    )
    for _ in range(NEWTON_STEPS):
        fitted = refit_levels(fitted, coefficients)
        coefficients = coefficients + _newton_step(fitted, features, coefficients)
    return refit_levels(fitted, coefficients)


def _newton_step(
    fitted: DataFrame, features: list[Column], coefficients: np.ndarray
) -> np.ndarray:
    """Return the Newton update for the shared coefficients, with category levels profiled out."""
    expected = col("expected")
    weight = col("weight")
    indices = range(len(features))
    centred = [
        x - _weighted_sum(expected * x) / _weighted_sum(expected) for x in features
    ]
    training_df = fitted.filter("week < 0").withColumn("x", array(*centred))
    x = [col("x")[i] for i in indices]
    weekly_total, gradient, hessian = training_df.agg(
        expr("sum(level) FILTER (WHERE week = -1)"),
        array(*[F.sum(weight * (col("units") - expected) * x_i) for x_i in x]),
        array(
            *[array(*[F.sum(weight * expected * x_i * x_j) for x_j in x]) for x_i in x]
        ),
    ).first()
    if not weekly_total:
        return np.zeros(len(features))
    penalty = PRIOR_WEEKS * weekly_total
    return np.linalg.solve(
        hessian + penalty * np.eye(len(x)), gradient - penalty * coefficients
    )


def _weighted_sum(value: Column) -> Column:
    return F.sum(col("weight") * value).over(_category_window())


def _category_window() -> WindowSpec:
    return Window.partitionBy("category_name")
