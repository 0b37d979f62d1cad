"""Test approximate queries against exact results and evaluate models on held-out data."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, upper

from starloom import schemas
from starloom.models import queries as models
from starloom.models.categories import predict_categories
from starloom.models.demand import forecast_demand
from starloom.models.repeat_purchase import predict_repeat_purchases
from starloom.plans.gold import DerivedStarSchema
from starloom.plans.snapshot import Snapshot
from starloom.reports import queries as reports
from starloom.sources.warehouse import Layer
from starloom.sql_equivalents import build_sql
from tests.support import to_multiset, connect_duckdb_with_result, write_snapshot


def make_sql_runner(snapshot_dir, result_df, *query_names):
    """Return a function that runs SQL against the ``result`` table and one table per named query."""
    connection = connect_duckdb_with_result(snapshot_dir, result_df.toArrow())
    for name in query_names:
        connection.execute(f"CREATE TABLE {name} AS {build_sql(name)}")
    return lambda sql: connection.sql(sql).fetchall()


def filter_sales_before(silver, cutoff):
    sales_df = silver.sales.filter(col("sls_order_dt") < cutoff)
    return Layer(lambda table: sales_df if table == schemas.SALES else silver[table])


def test_approx_distinct_buyers_is_within_five_percent(spark, medium_dir):
    run_sql = make_sql_runner(
        medium_dir, reports.approx_distinct_buyers(spark, medium_dir), "labelled_star"
    )
    exact_rows = run_sql("""
        SELECT country, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([left(order_date::TEXT, 7), order_year::TEXT, 'all']) AS period
              FROM labelled_star WHERE customer_key IS NOT NULL AND order_date IS NOT NULL)
        GROUP BY ALL ORDER BY 1, 2""")
    for exact, estimate in zip(
        exact_rows, run_sql("FROM result ORDER BY 1, 2"), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    request, spark, tables
):
    snapshot_dir = request.getfixturevalue(tables)
    run_sql = make_sql_runner(
        snapshot_dir,
        reports.approx_order_value_quantiles(spark, snapshot_dir),
        "fact_orders",
    )
    amounts_by_year = dict(
        run_sql("SELECT year(order_date), list(amount) FROM fact_orders GROUP BY 1")
    )
    estimates = run_sql("FROM result")
    assert len(estimates) == 5 * len(amounts_by_year)
    for year, percentile, order_count, value in estimates:
        assert order_count == len(amounts_by_year[year])
        ranks = [
            n
            for n, amount in enumerate(sorted(amounts_by_year[year]), start=1)
            if amount == value
        ]
        assert (
            min(abs(rank - order_count * percentile / 100) for rank in ranks)
            <= order_count / 1000 + 1
        )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_heavy_keys_finds_all_heavy_hitters_and_excludes_rare_keys(
    request, spark, tables
):
    snapshot_dir = request.getfixturevalue(tables)
    run_sql = make_sql_runner(
        snapshot_dir, reports.approx_heavy_keys(spark, snapshot_dir)
    )
    rows = run_sql(
        "SELECT sls_cust_id::TEXT, upper(rtrim(sls_prd_key, ' ')) FROM crm_sales_details"
    )
    exact_counts = to_multiset(
        pair for row in rows for pair in zip(("sls_cust_id", "sls_prd_key"), row)
    )
    estimates = {
        (column, key): counts for column, key, *counts in run_sql("FROM result")
    }
    heavy_keys = {
        key
        for key, n in exact_counts.items()
        if key[1] is not None and n >= len(rows) / 100
    }
    assert heavy_keys and heavy_keys <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        assert key[1] is not None and total == len(rows)
        assert abs(estimate - exact_counts[key]) <= total / 200 <= exact_counts[key]


def area_under_curve(scores, labels):
    negative_scores = np.sort(scores[labels == 0])
    positive_ranks = [
        np.searchsorted(negative_scores, scores[labels == 1], side)
        for side in ("left", "right")
    ]
    return np.mean(positive_ranks) / len(negative_scores)


def filter_last_three_months(silver, outlier_date=None):
    """Keep sales from three months before the cutoff onward, optionally adding one misdated order."""
    sales_df = silver.sales.filter("sls_order_dt >= '2024-04-01'")
    if outlier_date:
        order_df = (
            sales_df.filter("sls_order_dt = '2024-04-01'")
            .orderBy(sales_df.columns)
            .limit(2)
        )
        sales_df = sales_df.union(
            order_df.withColumn("sls_order_dt", lit(outlier_date))
        )
    return Layer(lambda table: sales_df if table == schemas.SALES else silver[table])


@pytest.mark.parametrize("stray_day", [None, date(2022, 1, 1)])
def test_repeat_purchase_model_learns_from_three_months_of_history(
    spark, medium_dir, stray_day
):
    silver = filter_last_three_months(Snapshot(spark, medium_dir).silver, stray_day)
    _, recency, labels, probability = np.array(
        predict_repeat_purchases(silver, models.CUTOFF).collect()
    ).T
    assert (
        area_under_curve(probability, labels)
        > area_under_curve(-recency, labels) - 0.02
    )
    assert abs(probability.mean() - labels.mean()) < 0.15


def test_short_history_forecast_is_near_baseline_and_robust_to_date_outlier(
    spark, medium_dir
):
    def evaluate_forecast(outlier_date):
        star = DerivedStarSchema(
            filter_last_three_months(Snapshot(spark, medium_dir).silver, outlier_date)
        )
        error_exprs = [
            f"sum(abs({kind}_units - actual_units))"
            for kind in ("forecast", "baseline")
        ]
        forecast_df = forecast_demand(star, models.CUTOFF)
        return forecast_df.selectExpr("sum(forecast_units)", *error_exprs).first()

    total_units, error, baseline_error = evaluate_forecast(None)
    assert error <= 1.1 * baseline_error
    assert evaluate_forecast(date(2022, 1, 1))[0] == pytest.approx(
        total_units, rel=0.005
    )


def test_repeat_purchase_model_outperforms_recency_baseline(spark, medium_dir):
    run_sql = make_sql_runner(
        medium_dir, models.repeat_purchase_model(spark, medium_dir), "known_buyer_sales"
    )
    assert run_sql("SELECT * EXCLUDE (probability) FROM result ORDER BY 1") == run_sql(
        """
        SELECT customer_id, min(ago) FILTER (ago > 0), bool_or(ago BETWEEN -91 AND 0)
        FROM (SELECT *, DATE '2024-07-01' - sls_order_dt AS ago FROM known_buyer_sales)
        GROUP BY 1 HAVING max(ago) > 0 ORDER BY 1"""
    )
    recency, labels, probability = np.array(
        run_sql("SELECT * EXCLUDE (customer_id) FROM result")
    ).T
    assert 0 <= probability.min() and probability.max() <= 1
    assert area_under_curve(probability, labels) > area_under_curve(-recency, labels)
    assert abs(probability.mean() - labels.mean()) < 0.05


def test_demand_forecast_has_exact_actuals_and_error_near_baseline(spark, medium_dir):
    run_sql = make_sql_runner(
        medium_dir, models.demand_forecast(spark, medium_dir), "labelled_star"
    )
    daily_units = run_sql(
        """
        SELECT category_name, order_date, sum(quantity) FROM labelled_star
        WHERE product_key IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 GROUP BY ALL"""
    )

    def sum_units(category, start, days):
        end = start + timedelta(days)
        return sum(
            n for name, day, n in daily_units if name == category and start <= day < end
        )

    cutoff = models.CUTOFF
    assert to_multiset(
        run_sql("SELECT * EXCLUDE (forecast_units) FROM result")
    ) == to_multiset(
        (
            name,
            week,
            sum_units(name, week, 7),
            sum_units(name, cutoff - timedelta(days=91), 91) / 13,
        )
        for name in {name for name, day, _ in daily_units if day < cutoff}
        for week in (cutoff + timedelta(weeks=offset) for offset in range(13))
    )
    ((min_forecast, error, baseline_error),) = run_sql("""
        SELECT min(forecast_units), sum(abs(forecast_units - actual_units)),
               sum(abs(baseline_units - actual_units))
        FROM result""")
    assert min_forecast >= 0 and error <= 1.1 * baseline_error


def test_demand_forecast_captures_seasonality(spark, medium_dir):
    autumn_forecast_df = forecast_demand(
        Snapshot(spark, medium_dir).star, date(2023, 10, 2)
    )
    error_exprs = [
        f"sum(abs({kind}_units - actual_units))" for kind in ("forecast", "baseline")
    ]
    error, baseline_error = autumn_forecast_df.selectExpr(*error_exprs).first()
    assert error < 0.85 * baseline_error


def test_category_prediction_accuracy_on_held_out_products(spark, medium_dir):
    products_df = Snapshot(spark, medium_dir).star.products.filter(
        "category_name IS NOT NULL"
    )
    labelled_df = products_df.withColumns(
        {"category_id": upper("category_id"), "weight": lit(1)}
    )
    predictions_df = predict_categories(*labelled_df.randomSplit([0.8, 0.2], seed=1))
    (accuracy,) = predictions_df.selectExpr(
        "avg(int(suggested_category_id = category_id))"
    ).first()
    assert accuracy > 0.85


def test_suggests_known_category_for_every_named_product_with_unknown_category(
    spark, awkward_dir
):
    suggestions_df = models.suggest_missing_categories(spark, awkward_dir)
    run_sql = make_sql_runner(awkward_dir, suggestions_df, "current_product_versions")
    known_categories_sql = "(SELECT upper(rtrim(id, ' ')) FROM erp_px_cat_g1v2)"
    assert to_multiset(
        run_sql("SELECT product_id, product_number FROM result")
    ) == to_multiset(
        run_sql(
            f"""SELECT prd_id, prd_key FROM current_product_versions
                WHERE (upper(rtrim(cat_id, ' ')) IN {known_categories_sql}) IS NOT TRUE"""
        )
    )
    is_valid_sql = f"suggested_category_id IN {known_categories_sql} AND confidence BETWEEN 0 AND 1"
    assert not run_sql(
        f"FROM result WHERE (({is_valid_sql}) IS TRUE) <> ((product_name <> '') IS TRUE)"
    )


def test_can_suggest_category_with_no_products(spark, tmp_path):
    def make_product(product_id, category, name):
        return product_id, f"{category}-P{product_id}", name, 1, "R", None, None

    tents = [
        make_product(n, "SH-DT", f"{colour} Tents")
        for n, colour in enumerate(["Red", "Blue"] * 5)
    ]
    stoves = [
        make_product(20 + n, "GA-ST", f"{colour} Stoves")
        for n, colour in enumerate(["Red"] * 5)
    ]
    categories = {"SH_DT": "Tents", "GA_ST": "Stoves", "NV_BE": "Beacons"}
    snapshot_dir = write_snapshot(
        tmp_path,
        crm_prd_info=[*tents, *stoves, make_product(99, "NV-BK", "Red Beacons")],
        erp_px_cat_g1v2=[(key, "Gear", name, "No") for key, name in categories.items()],
    )
    suggestions_df = models.suggest_missing_categories(spark, snapshot_dir)
    assert to_multiset(
        suggestions_df.select("product_id", "suggested_category_id", "evidence")
    ) == to_multiset([(99, "NV_BE", "beacons")])
