"""Standard data quality checks for bronze, silver and gold, and an entry point to run them."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from starloom.operators import checks
from starloom.plans.gold import integrate_products
from starloom.plans.silver import SALES_DATES, SALES_MEASURES
from starloom.session import run_in_parallel
from starloom.sources.tables import create_literal_df
from starloom.sources.warehouse import Layer, Warehouse


def bad_customer_ids(bronze: Layer) -> DataFrame:
    return checks.find_key_violations(bronze.customers, ["cst_id"])


def padded_first_names(bronze: Layer) -> DataFrame:
    return checks.find_padded_values(bronze.customers, "cst_firstname").select(
        "cst_id", "cst_firstname"
    )


def bad_costs(bronze: Layer) -> DataFrame:
    costs = bronze.products.select("prd_id", "prd_key", "prd_cost")
    return checks.find_negative_or_null(costs, "prd_cost")


def inverted_validity(bronze: Layer) -> DataFrame:
    return checks.find_out_of_sequence(bronze.products, "prd_start_dt", "prd_end_dt")


def bad_date_numbers(bronze: Layer) -> DataFrame:
    return checks.find_invalid_int_dates(
        bronze.sales, SALES_DATES, keep=["sls_ord_num", "sls_prd_key"]
    )


def misordered_dates(silver: Layer) -> DataFrame:
    return checks.find_out_of_sequence(silver.sales, *SALES_DATES)


def unrepaired_measures(silver: Layer) -> DataFrame:
    return checks.find_invalid_measures(silver.sales, *SALES_MEASURES)


def multiplied_customers(silver: Layer) -> DataFrame:
    erp_sources = [(silver.demographics, "cid"), (silver.locations, "cid")]
    fanout = checks.find_join_fanout(silver.customers, "cst_key", erp_sources)
    return fanout.select("cst_id", "row_count")


def multiplied_products(silver: Layer) -> DataFrame:
    duplicates = checks.find_duplicate_text_keys(
        integrate_products(silver), "product_number"
    )
    return duplicates.withColumnRenamed("product_number", "prd_key")


class QualityCheck(NamedTuple):
    """A data quality check and the layer it validates.

    Gold checks read from silver so they can detect problems before the star schema is published.
    """

    name: str
    layer: str
    find: Callable[[Layer], DataFrame]


CHECKS = (
    QualityCheck("check_primary_key", "bronze", bad_customer_ids),
    QualityCheck("check_whitespace", "bronze", padded_first_names),
    QualityCheck("check_non_negative", "bronze", bad_costs),
    QualityCheck("check_inverted_range", "bronze", inverted_validity),
    QualityCheck("check_int_date", "bronze", bad_date_numbers),
    QualityCheck("check_date_order", "silver", misordered_dates),
    QualityCheck("check_measures", "silver", unrepaired_measures),
    QualityCheck("check_join_fanout", "gold", multiplied_customers),
    QualityCheck("check_current_unique", "gold", multiplied_products),
)


def run_checks(warehouse: Warehouse, bronze: Layer, silver: Layer) -> DataFrame:
    """Run all checks in parallel and return the violation count for each.

    Failing rows are written to the warehouse as ``quality.<check name>``.
    """

    def run_check(check: QualityCheck) -> tuple[str, str, int, bool]:
        violations = check.find(bronze if check.layer == "bronze" else silver)
        violation_count = warehouse.replace("quality", check.name, violations)
        return check.name, check.layer, violation_count, violation_count == 0

    spark = warehouse.spark
    results = run_in_parallel(spark, *(partial(run_check, check) for check in CHECKS))
    return create_literal_df(
        spark,
        results,
        "check_name string, layer string, findings bigint, passed boolean",
    )
