"""Tests for correction feeds, the change ledger and customer deduplication, with failures and retries."""

from datetime import date, datetime

from starloom import schemas
from starloom.incremental.duplicates import MasterCustomers
from starloom.incremental.ledger import SalesLedger
from starloom.plans.silver import clean_sales
from starloom.sources.tables import create_literal_df
from tests.support import to_multiset, stop_at_commit

DAY = date(2024, 1, 5)
MONDAY, TUESDAY, FRIDAY = (datetime(2024, 10, day) for day in (7, 8, 11))


def line(order_number, product_key, quantity, customer_id=1):
    return (
        order_number,
        product_key,
        customer_id,
        20240105,
        0,
        0,
        quantity * 10,
        quantity,
        10,
    )


def create_clean_sales_df(spark, *rows):
    return clean_sales(create_literal_df(spark, rows, schemas.BRONZE[schemas.SALES]))


def test_ledger_handles_late_arriving_records_and_point_in_time_reads(spark, warehouse):
    def create_feed_df(*records):
        return create_literal_df(spark, records, schemas.FEEDS[schemas.SALES_FEED])

    ledger = SalesLedger(warehouse)
    ledger.store(
        create_clean_sales_df(spark, *[line("SO1", "P1", 1)] * 2, line("SO1", None, 4))
    )
    older_records = [
        (1, MONDAY, *line("so1 ", "p1", 2)),
        (2, MONDAY, *line("SO1", "P2", 5)),
    ]
    newer_records = [
        (3, TUESDAY, *line("SO1", "P2", 5)),
        (4, FRIDAY, *line("SO1", "P2", 5)),
    ]
    ledger.merge(create_feed_df(*newer_records, (5, FRIDAY, *line(None, "P1", 1))))
    with stop_at_commit("sales_ledger"):
        ledger.merge(create_feed_df(*older_records))
    ledger.merge(create_feed_df(*older_records, *older_records))
    assert to_multiset(ledger.read()) == to_multiset(
        [
            ("SO1", MONDAY, "P1", DAY, "changed", -1, 0, 0),
            ("SO1", MONDAY, None, DAY, "removed", -1, -4, -40),
            ("SO1", MONDAY, "P2", DAY, "added", 1, 5, 50),
            ("SO1", TUESDAY, "P1", DAY, "removed", -1, -2, -20),
        ]
    )
    expected_as_of_monday = [("SO1", "P1", DAY, 1, 2, 20), ("SO1", "P2", DAY, 1, 5, 50)]
    assert to_multiset(ledger.as_known_at(MONDAY)) == to_multiset(expected_as_of_monday)

    folders_before_replay = ledger.table.version().folders
    ledger.merge(create_feed_df(*newer_records, *older_records))
    assert ledger.table.version().folders == folders_before_replay


def test_customer_merge_applies_survivorship_rules_and_preserves_sales(
    spark, warehouse
):
    def create_groups_df(*rows):
        return create_literal_df(
            spark, rows, "customer_id bigint, master_id bigint, group_size bigint"
        )

    # Synthetic customer records.
    records = [
        (1, "K1", "Al", "Ek", "n/a", "n/a", None),
        (2, "K2", "Ana", "Old", "Single", "n/a", None),
        (3, "K3", " ", "Lind", "n/a", "n/a", DAY),
        (4, "K4", None, "Tied", "Married", "n/a", DAY),
    ]
    master = MasterCustomers(warehouse)
    master.store(
        create_literal_df(spark, records, schemas.SILVER[schemas.CUSTOMERS][:-1]),
        create_clean_sales_df(
            spark,
            *(line("SO1", "P1", 1, customer_id) for customer_id in (2, 3, 3, 9, None))
        ),
    )
    groups_df = create_groups_df((1, 1, 1), (2, 2, 3), (3, 2, 3), (4, 2, 3))
    with stop_at_commit("master_sales"):
        master.merge(groups_df)
    master.merge(groups_df)
    golden_record = (2, "K3", "Ana", "Lind", "Married", "n/a", DAY, 3, 3, 2, 30)
    assert to_multiset(master.read()) == to_multiset(
        [(*records[0], 1, 0, 0, 0), golden_record]
    )

    folders_before_replay = [
        table.version().folders for table in (master.customers, master.sales)
    ]
    master.merge(groups_df)
    assert [
        table.version().folders for table in (master.customers, master.sales)
    ] == folders_before_replay

    master.merge(create_groups_df((1, 1, 2), (2, 1, 2)))
    assert to_multiset(master.retired.read()) == to_multiset([(2, 1), (3, 1), (4, 1)])
    remapped_df = master.sales.read().select("sls_cust_id", "former_cust_id")
    assert to_multiset(remapped_df) == to_multiset(
        [(1, 2), (1, 3), (1, 3), (9, None), (None, None)]
    )
