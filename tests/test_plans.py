"""Test full queries on the large-table code paths and check their physical plans."""

import math
from functools import partial

import pytest

from starloom.operators import joins, sizing
from starloom.plans.snapshot import Snapshot
from starloom.registry import discover_queries
from tests.support import get_physical_plan

QUERIES = discover_queries()

# Together, these queries cover every operator with an alternative plan for large or skewed tables.
SIZE_AWARE_QUERIES = [
    "bronze_rejects",
    "category_revenue_rollup",
    "check_join_fanout",
    "customer_identity_groups",
    "export_wide_sales",
    "inspect_repeated_customers",
    "margin_at_historic_cost",
    "merge_duplicate_customers",
    "preview_validity",
    "price_outliers",
    "products_bought_together",
    "sales_change_ledger",
    "sales_quarantine",
    "similar_customer_pairs",
    "stream_extract_ingest",
    "stream_fact_sales",
    "stream_match_new_customers",
]


def test_hot_key_detection_repeats_no_shuffle_and_scans_sales_once(
    spark, at_scale, awkward, monkeypatch
):
    probed_plans = []
    find_hot_keys = sizing.hot_keys_of_each

    def capture_plan(df, keys):
        probed_plans.append(get_physical_plan(df))
        return find_hot_keys(df, keys)

    for module in (sizing, joins):
        monkeypatch.setattr(module, "hot_keys_of_each", capture_plan)
    fact_plan = get_physical_plan(awkward.star.fact)
    assert probed_plans and not any("Exchange" in plan for plan in probed_plans)
    assert (
        sum(plan.count("FileScan parquet [sls_") for plan in [*probed_plans, fact_plan])
        == 2
    )


def test_sorted_lines_are_globally_ordered_with_nulls_first(
    spark, at_scale, medium_dir
):
    df = QUERIES["sorted_unrepaired_lines"](spark, medium_dir)
    keys_df = df.selectExpr(
        "sls_sales", "sls_quantity", "sls_price", "spark_partition_id()"
    )
    keys = [
        [-math.inf if value is None else value for value in row]
        for row in keys_df.collect()
    ]
    assert keys == sorted(keys) and keys[0][0] == -math.inf and keys[-1][-1] > 0


def test_sales_cleaning_uses_no_shuffle_or_python_udf(spark, small_dir):
    plan = get_physical_plan(Snapshot(spark, small_dir).silver.sales)
    assert "Exchange" not in plan and "Python" not in plan


def test_customers_are_partially_deduplicated_before_shuffle(spark, small_dir):
    plan = get_physical_plan(Snapshot(spark, small_dir).silver.customers)
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_checks_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(QUERIES["check_non_negative"](spark, small_dir))
    assert "PushedFilters: [Or(IsNull(prd_cost),LessThan(prd_cost,0))]" in plan
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan


def test_small_dimensions_are_broadcast_without_shuffling_fact_table(spark, small_dir):
    plan = get_physical_plan(Snapshot(spark, small_dir).star.fact)
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["revenue_by_country_category_year", "product_abc_classes"]
)
def test_reports_prune_columns_and_avoid_expensive_operators(spark, small_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    for unwanted in (
        "sls_due_dt",
        "SinglePartition",
        "Cartesian",
        "NestedLoop",
        "Python",
    ):
        assert unwanted not in plan
