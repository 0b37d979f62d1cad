"""Merges produce the same tables whether updates are rebatched, replayed or interrupted."""

import pytest
from starloom.incremental.keys import CustomerKeys, KeyedSales
from starloom.plans.silver import clean_sales
from starloom.schemas import CUSTOMER_FEED, PRODUCT_FEED, SALES_FEED
from tests.support import assert_equals_sql, to_multiset


def line(order_number, day):
    return order_number, "P1", 1, day, day, day, 10, 1, 10


def test_incremental_key_assignment_matches_single_batch(warehouse, awkward):
    keys = CustomerKeys(warehouse)
    feed = awkward.feed(CUSTOMER_FEED)
    keys.store(awkward.bronze.customers)
    for cutoff in ("2024-03-11", "2024-03-18", "2025-01-01", "2025-01-02"):
        keys.merge(feed.filter(f"received_at < '{cutoff}'"))
    keys.store(awkward.bronze.customers)
    assert_equals_sql(keys.read().toArrow(), "stable_customer_keys", awkward.folder)


def test_late_arriving_keys_do_not_rewrite_settled_partition(warehouse, awkward):
    keys = CustomerKeys(warehouse)
    sales = KeyedSales(warehouse)
    keys.store(awkward.bronze.customers)
    sales.store(awkward.silver.sales, keys.read())
    settled_files = set(sales.table.read(["settled"]).inputFiles())
    keys.merge(awkward.feed(CUSTOMER_FEED))
    for _ in range(2):
        sales.resolve(keys.read())
        assert_equals_sql(
            sales.late_lines().toArrow(), "resolve_late_customers", awkward.folder
        )
        assert to_multiset(
            sales.read().select(awkward.silver.sales.columns)
        ) == to_multiset(awkward.silver.sales)
    assert settled_files < set(sales.read().inputFiles())
