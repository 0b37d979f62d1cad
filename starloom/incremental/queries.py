"""Built-in merge queries: store a snapshot's tables, apply its feeds and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc

from starloom.functions.dates import month_label, month_start
from starloom.functions.measures import total
from starloom.incremental.duplicates import MasterCustomers
from starloom.incremental.keys import CustomerKeys, KeyedSales
from starloom.incremental.ledger import SalesLedger
from starloom.mining.identity import resolve_identities
from starloom.operators.joins import lookup_all
from starloom.plans.gold import (
    FACT_COLUMNS,
    build_customer_dimension,
    integrate_customers,
)
from starloom.plans.silver import clean_sales
from starloom.plans.snapshot import Snapshot
from starloom.schemas import CUSTOMER_FEED, FEEDS, PRODUCT_FEED, SALES_FEED
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize
from starloom.sources.tables import create_literal_df
from starloom.sources.warehouse import FACT, Warehouse


def stable_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stable surrogate keys: loaded customers first, then feed customers by arrival."""
    snapshot = Snapshot(spark, data_dir)
    key_map = CustomerKeys(Warehouse.scratch(spark))
    key_map.store(snapshot.bronze.customers)
    key_map.merge(snapshot.feed(CUSTOMER_FEED))
    return key_map.read()


def resolve_late_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines whose key is backfilled from late-arriving customers in the feed."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    key_map = CustomerKeys(warehouse)
    keyed_sales = KeyedSales(warehouse)
    key_map.store(snapshot.bronze.customers)
    keyed_sales.store(snapshot.silver.sales, key_map.read())
    key_map.merge(snapshot.feed(CUSTOMER_FEED))
    keyed_sales.resolve(key_map.read())
    return keyed_sales.late_lines()


def sales_change_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items added, changed or removed by each order version in the feed."""
    snapshot = Snapshot(spark, data_dir)
    ledger = SalesLedger(Warehouse.scratch(spark))
    ledger.store(snapshot.silver.sales)
    ledger.merge(snapshot.feed(SALES_FEED))
    return ledger.read()


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per person, with the latest known attributes and sales across all ids."""
    snapshot = Snapshot(spark, data_dir)
    master_customers = MasterCustomers(Warehouse.scratch(spark))
    silver = snapshot.silver
    groups_df, _ = run_in_parallel(
        spark,
        lambda: resolve_identities(
            snapshot.bronze.customers, integrate_customers(silver)
        ),
        lambda: master_customers.store(silver.customers, silver.sales),
    )
    master_customers.merge(groups_df)
    return master_customers.read()


def compact_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sales feed in weekly batches, compact, and return monthly row and file stats."""
    warehouse = Warehouse.scratch(spark)
    table_id = ("live", "received_sales")
    table = warehouse.table(*table_id, month_label("sls_order_dt"))
    sales_df = clean_sales(Snapshot(spark, data_dir).feed(SALES_FEED).distinct())
    table.create(sales_df.schema)
    week = trunc(col("received_at").cast("date"), "week")
    weekly_df = materialize(
        sales_df.withColumn("week", week).sortWithinPartitions("week")
    )
    for (week_start,) in sorted(weekly_df.select("week").distinct().collect()):
        table.append(weekly_df.filter(col("week") == week_start).drop("week"))

    usage_before = table.usage()
    warehouse.compact([table])
    file_stats_df = create_literal_df(
        spark,
        [
            (month, *usage_before[month], usage_after.files)
            for month, usage_after in table.usage().items()
        ],
        "month string, files_before bigint, bytes_before bigint, files_after bigint",
    )
    by_month = warehouse.read(*table_id).groupBy(
        month_start("sls_order_dt").alias("order_month")
    )
    monthly_df = by_month.agg(
        count_distinct(week).alias("appends"),
        count("*").alias("line_count"),
        total("sls_sales").alias("revenue"),
        F.max("update_id").alias("last_update_id"),
    )
    return monthly_df.join(
        file_stats_df, month_label("order_month") == col("month")
    ).drop("month")
