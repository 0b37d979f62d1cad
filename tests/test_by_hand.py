"""Test every quality check and exact report against hand-computed results on a small synthetic dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from itertools import product

import pytest

from starloom import schemas
from starloom.registry import discover_queries
from tests.support import to_multiset, write_snapshot

QUERIES = discover_queries()
day = date.fromisoformat

# Ana has two records and gets customer key 1. The ERP lists Bo in two countries: keys 2 and 3.
CUSTOMERS = [
    (1, "K1", " Ana", "Lind", "s", "F", day("2021-01-01")),
    (1, "K1", "Ana", "Old", "M", "F", day("2020-01-01")),
    (2, "K2", "Bo", "Li", "M", None, day("2022-01-01")),
]
# Current versions get product keys in start date order: 1 (pole), 2 (tent), 3 and 4 (pegs).
PRODUCTS = [
    (10, "AA-BB-P1", "Tent", 4, "R ", datetime(2023, 1, 1), datetime(2022, 1, 1)),
    (11, "AA-BB-P1", "Tent", 6, "R ", datetime(2024, 1, 1), None),
    (12, "AA-CC-P2", "Pole", None, "S", datetime(2023, 6, 1), None),
    (13, "ZZ-ZZ-P3", "Peg", 1, None, datetime(2024, 2, 1), None),
    (14, "AA-BB-P3", "Peg", 3, None, datetime(2024, 3, 1), None),
]
SAMPLE_TABLES = {
    schemas.CUSTOMERS: CUSTOMERS,
    schemas.PRODUCTS: PRODUCTS,
    schemas.SALES: [
        ("SO1", "P1", 1, 20230110, 20230112, 20230115, 20, 2, 10),
        ("SO2", "P1", 1, 20240105, 20240108, 20240106, 30, 3, 10),
        ("SO2", "P1", 1, 20240105, 20240108, 20240106, 30, 3, 10),
        ("so2", "P2", 1, 20240105, 20240104, 20240110, None, 1, 5),
        ("SO3", "P2", 2, 20240201, 20240202, 20240205, 10, 2, None),
        ("SO4", "P9", 9, 0, 20240301, 20241301, 20, 2, 0),
    ],
    schemas.DEMOGRAPHICS: [
        ("NASK1", day("1990-06-01"), "Male"),
        ("K2", day("1970-01-01"), "M"),
    ],
    schemas.LOCATIONS: [("K-1", "DE"), ("K-2", "US"), ("K-2", "Peru")],
    schemas.CATEGORIES: [
        ("AA_BB", "Shelter", "Tents", "No"),
        ("AA_CC", "Shelter", "Poles", "No"),
        ("UU_UU", "Unused", "Spares", "Yes"),
    ],
}

FIRST = day("2023-01-10")
SECOND = day("2024-01-05")
THIRD = day("2024-02-01")
JANUARY_23 = day("2023-01-01")
JANUARY = day("2024-01-01")
FEBRUARY = day("2024-02-01")
SHIPPED_BEFORE_ORDER_ROW = (
    "so2",
    "P2",
    1,
    SECOND,
    day("2024-01-04"),
    day("2024-01-10"),
    5,
    1,
    5,
)
MULTIPLE_VIOLATIONS_ROW = ("SO4", "P9", 9, None, day("2024-03-01"), None, 0, 2, 10)


def subtotals(*labels):
    """Return the cube grouping combinations for the labels, excluding the grand total."""
    return list(product(*[(label, "all") for label in labels]))[:-1]


EXPECTED = {
    "check_primary_key": [(1, 2)],
    "check_whitespace": [(1, " Ana")],
    "check_non_negative": [(12, "AA-CC-P2", None)],
    "check_inverted_range": PRODUCTS[:1],
    "check_int_date": [
        ("SO4", "P9", "sls_order_dt", None, "not_positive"),
        ("SO4", "P9", "sls_due_dt", 20241301, "no_such_day"),
    ],
    "check_date_order": [SHIPPED_BEFORE_ORDER_ROW],
    "check_measures": [(1, 0, 2, 10)],
    "check_join_fanout": [(2, 2)],
    "check_current_unique": [("P3", 2)],
    "run_quality_checks": [
        ("check_primary_key", "bronze", 1, False),
        ("check_whitespace", "bronze", 1, False),
        ("check_non_negative", "bronze", 1, False),
        ("check_inverted_range", "bronze", 1, False),
        ("check_int_date", "bronze", 2, False),
        ("check_date_order", "silver", 1, False),
        ("check_measures", "silver", 1, False),
        ("check_join_fanout", "gold", 1, False),
        ("check_current_unique", "gold", 1, False),
    ],
    "inspect_repeated_customers": [(*CUSTOMERS[0], 1), (*CUSTOMERS[1], 2)],
    "profile_domain": [
        (schemas.PRODUCTS, "prd_line", "R ", 2, "Road"),
        (schemas.PRODUCTS, "prd_line", "S", 1, "Other Sales"),
        (schemas.PRODUCTS, "prd_line", None, 2, "n/a"),
    ],
    "profile_columns": [
        (schemas.CUSTOMERS, "cst_firstname", 3, 0, 3, " Ana", "Bo", 4, 1),
        (schemas.PRODUCTS, "prd_cost", 5, 1, 4, "1", "6", None, None),
    ],
    "preview_validity": [
        (*PRODUCTS[0][:3], *PRODUCTS[0][5:], datetime(2023, 12, 31), True),
        (*PRODUCTS[1][:3], *PRODUCTS[1][5:], None, False),
    ],
    "sales_repair_impact": [
        ("none", "none", 3, 80, 80, 0),
        ("missing", "none", 1, 0, 5, 0),
        ("none", "missing", 1, 10, 10, 0),
        ("mismatch", "not_positive", 1, 20, 0, 1),
    ],
    "repeated_sales_lines": [("SO2", "P1", 2, 1, 30)],
    "fact_orphans": [("product", "P9", 1, 0, None), ("customer", "9", 1, 0, None)],
    "customer_source_coverage": [("K2", 1, 1, 2)],
    "category_coverage": [
        ("AA_BB", 2, 1, "ok"),
        ("AA_CC", 1, 1, "ok"),
        ("ZZ_ZZ", 1, 0, "unlisted"),
        ("UU_UU", 0, 1, "unused"),
    ],
    "gender_source_agreement": [
        ("Female", "Male", 1, "Female", True),
        ("n/a", "Male", 1, "Male", False),
    ],
    "layer_reconciliation": [
        (JANUARY_23, 1, 20, 20, 1, 20, 20),
        (JANUARY, 3, 60, 65, 3, 65, 65),
        (FEBRUARY, 1, 10, 10, 2, 20, 20),
        (None, 1, 20, 0, 1, 0, 0),
    ],
    "sales_quarantine": [
        (*SHIPPED_BEFORE_ORDER_ROW, "date_order"),
        (*MULTIPLE_VIOLATIONS_ROW, "no_order_date,measures,no_product,no_customer"),
    ],
    "daily_volume_alerts": [
        (FIRST, 1, None, "none"),
        (SECOND, 3, 0, "high"),
        (THIRD, 1, 0, "high"),
    ],
    "revenue_by_country_category_year": [
        ("GERMANY", "SHELTER", 2023, 1, 1, 2, 20),
        ("GERMANY", "SHELTER", 2024, 3, 1, 7, 65),
        ("PERU", "SHELTER", 2024, 1, 1, 2, 10),
        ("UNITED STATES", "SHELTER", 2024, 1, 1, 2, 10),
        (None, None, None, 1, 1, 2, 0),
    ],
    "monthly_sales_trend": [
        (JANUARY_23, 1, 1, 20, 20, None, None),
        (JANUARY, 1, 1, 65, 65, 20, 2.25),
        (FEBRUARY, 1, 2, 20, 85, None, None),
    ],
    "category_revenue_rollup": [
        (0, None, None, None, 6, 105, None),
        (1, "SHELTER", None, None, 6, 105, 1),
        (2, "SHELTER", "TENTS", None, 3, 80, 80 / 105),
        (2, "SHELTER", "POLES", None, 3, 25, 25 / 105),
        (3, "SHELTER", "TENTS", 2, 3, 80, 1),
        (3, "SHELTER", "POLES", 1, 3, 25, 1),
    ],
    "demographic_revenue_cube": [
        *[(*labels, 4, 1, 85) for labels in subtotals("Female", "Single", "30 to 49")],
        *[
            (*labels, 2, 1, 20)
            for labels in subtotals("Male", "Married", "50 and over")
        ],
        ("all", "all", "all", 6, 2, 105),
    ],
    "category_product_costs": [("SHELTER", 3, 9, 3), (None, 1, 1, 1)],
    "best_products_by_country": [
        ("GERMANY", 2023, 1, 2, "P1", "Tent", 20),
        ("GERMANY", 2024, 1, 2, "P1", "Tent", 60),
        ("GERMANY", 2024, 2, 1, "P2", "Pole", 5),
        ("PERU", 2024, 1, 1, "P2", "Pole", 10),
        ("UNITED STATES", 2024, 1, 1, "P2", "Pole", 10),
    ],
    "product_report": [
        (1, "P2", 2, 3, 5, 25, 25, 5, THIRD),
        (2, "P1", 2, 1, 8, 80, 80 - 8 * 6, 10, SECOND),
        (3, "P3", 0, 0, 0, 0, 0, None, None),
        (4, "P3", 0, 0, 0, 0, 0, None, None),
    ],
    "product_abc_classes": [(2, 80, 1, 80 / 105, "A"), (1, 25, 2, 1, "A")],
    "margin_at_historic_cost": [
        ("SO1", "P1", FIRST, 20, 2, 10, 4, 12),
        ("SO2", "P1", SECOND, 30, 3, 11, 6, 12),
        ("SO2", "P1", SECOND, 30, 3, 11, 6, 12),
        ("so2", "P2", SECOND, 5, 1, 12, 0, 5),
        ("SO3", "P2", THIRD, 10, 2, 12, 0, 10),
        ("SO4", "P9", None, 0, 2, None, None, None),
    ],
    "shipping_performance": [
        ("GERMANY", JANUARY_23, 1, 0, 0, 2, 2, 2),
        ("GERMANY", JANUARY, 2, 2, 1, 3, 3, 3),
        ("PERU", FEBRUARY, 1, 0, 0, 1, 1, 1),
        ("UNITED STATES", FEBRUARY, 1, 0, 0, 1, 1, 1),
    ],
    "daily_open_backlog": [
        (FIRST, 1, 20, 0),
        (day("2023-01-11"), 1, 20, 0),
        (SECOND, 2, 60, 0),
        (day("2024-01-06"), 2, 60, 0),
        (day("2024-01-07"), 2, 60, 2),
        (THIRD, 1, 10, 0),
    ],
    "fact_orders": [
        ("SO1", 1, FIRST, day("2023-01-12"), 1, 1, 2, 20, True),
        ("SO2", 1, SECOND, day("2024-01-08"), 3, 2, 7, 65, True),
        ("SO3", 2, THIRD, day("2024-02-02"), 1, 1, 2, 10, True),
        ("SO4", 9, None, day("2024-03-01"), 1, 1, 2, 0, True),
    ],
    "export_wide_sales": [
        ("SO1", 2, 1, FIRST, day("2023-01-12"), day("2023-01-15"), 20, 2, 10, 2023)
        + (1, "Germany", "Single", "Female", day("1990-06-01"))
        + ("P1", "Tent", "Shelter", "Tents", "Road", 6),
        ("SO4", None, None, *MULTIPLE_VIOLATIONS_ROW[3:]) + (None,) * 12,
    ],
}
# These results are large, so only a filtered subset of rows is compared.
RESULT_FILTERS = {
    "profile_domain": "column_name = 'prd_line'",
    "profile_columns": "column_name IN ('cst_firstname', 'prd_cost')",
    "preview_validity": "prd_nm = 'Tent'",
    "daily_volume_alerts": "line_count > 0 OR alert != 'none'",
    "export_wide_sales": "sales_order_number IN ('SO1', 'SO4')",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    snapshot_dir = write_snapshot(tmp_path_factory.mktemp("shop"), **SAMPLE_TABLES)

    def run_query(name):
        return to_multiset(
            QUERIES[name](spark, snapshot_dir).filter(RESULT_FILTERS.get(name, "true"))
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(EXPECTED[name])


def test_price_outliers_require_ten_lines_and_over_threefold_deviation(spark, tmp_path):
    prices = {"P1": [3, 4, *[10] * 6, 30, 31], "P2": [1, *[10] * 7, 99]}
    sales_rows = [
        ("SO1", key, 1, 20240105, 0, 0, p, 1, p) for key in prices for p in prices[key]
    ]
    result_df = QUERIES["price_outliers"](
        spark, write_snapshot(tmp_path, **{schemas.SALES: sales_rows})
    )
    assert to_multiset(result_df) == to_multiset(
        [("SO1", "P1", SECOND, 3, 10, 10), ("SO1", "P1", SECOND, 31, 10, 10)]
    )


def test_shipping_state_is_unknown_without_due_date(spark, tmp_path):
    states_df = QUERIES["shipping_states"](
        spark, write_snapshot(tmp_path, **SAMPLE_TABLES)
    )
    expected = ["in time", "late", "late", "shipped before order", "in time", "unknown"]
    assert to_multiset(states_df.select("shipping_state")) == to_multiset(zip(expected))


def test_revenue_bridge_separates_volume_mix_and_price(spark, tmp_path):
    products = [
        (n, f"AA-BB-P{n}", "Tent", 1, "R", datetime(2020, 1, 1), None)
        for n in range(1, 5)
    ]
    # (year, product, units, price). No 2021 product sells in 2022; in 2023, P3 is dropped and P4 is new.
    sales = [(2021, 4, 1, 7), (2022, 1, 2, 10), (2022, 2, 2, 20), (2022, 3, 1, 5)]
    sales += [(2023, 1, 1, 11), (2023, 2, 5, 20), (2023, 4, 1, 9), (2023, 3, -1, 5)]
    sales_rows = [
        ("SO1", f"P{n}", 1, year * 10000 + 105, 0, 0, None, q, p)
        for year, n, q, p in sales
    ]
    snapshot_dir = write_snapshot(
        tmp_path, **{schemas.PRODUCTS: products, schemas.SALES: sales_rows}
    )
    expected = [
        (None, 2022, 7, 0, 0.0, 0.0, 0, 65),
        (None, 2023, 65, 60, 90.0, 110.0, 111, 120),
    ]
    assert to_multiset(QUERIES["revenue_bridge"](spark, snapshot_dir)) == to_multiset(
        expected
    )
