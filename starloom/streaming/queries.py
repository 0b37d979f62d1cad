"""Queries that replay a snapshot's feeds through the streaming jobs and return the output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from starloom.plans.snapshot import Snapshot
from starloom.schemas import CUSTOMER_FEED, PRODUCT_FEED, SALES_FEED
from starloom.session import run_in_parallel
from starloom.sources.warehouse import Warehouse
from starloom.streaming import customers, ingest, products, sales
from starloom.streaming.batches import LAYER
from starloom.streaming.replay import Job, replay_extracts, replay_feeds


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest extract files into bronze as they arrive and return the counts for each file."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay_extracts(partial(ingest.start_ingest, warehouse), snapshot.extract_lines)
    return ingest.counts_per_file(warehouse)


def stream_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed sales lines, cleaned and with redelivered duplicates removed."""
    warehouse = Warehouse.scratch(spark)
    _replay(Snapshot(spark, data_dir), warehouse, sales.start_clean_sales, SALES_FEED)
    return warehouse.table(LAYER, "clean_sales").read()


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed sales lines as fact rows, with keys from the stored dimensions."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_in_parallel(
        spark,
        lambda: warehouse.replace("gold", "dim_customers", snapshot.star.customers),
        lambda: warehouse.replace("gold", "dim_product", snapshot.star.products),
    )
    _replay(snapshot, warehouse, sales.start_fact_sales, SALES_FEED)
    return warehouse.table(LAYER, "fact_sales").read()


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each streamed customer, regardless of arrival order."""
    warehouse = Warehouse.scratch(spark)
    _replay(
        Snapshot(spark, data_dir),
        warehouse,
        customers.start_latest_customers,
        CUSTOMER_FEED,
    )
    return warehouse.table(LAYER, "latest_customers").read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed revenue per order date, counting only the latest version of each order."""
    warehouse = Warehouse.scratch(spark)
    _replay(Snapshot(spark, data_dir), warehouse, sales.start_daily_revenue, SALES_FEED)
    return warehouse.table(LAYER, "daily_revenue").read()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid dates, repaired measures and late orders per sliding window of sales."""
    warehouse = Warehouse.scratch(spark)
    _replay(
        Snapshot(spark, data_dir), warehouse, sales.start_quality_windows, SALES_FEED
    )
    return warehouse.table(LAYER, "quality_windows").read()


def stream_match_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed sales for unknown customers to their CRM records from a second stream."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = partial(
        customers.start_new_customer_matches, loaded_customers=snapshot.bronze.customers
    )
    _replay(snapshot, warehouse, job, SALES_FEED, CUSTOMER_FEED)
    return warehouse.table(LAYER, "new_customer_matches").read().drop("received_at")


def _replay(snapshot: Snapshot, warehouse: Warehouse, job: Job, *feeds: str) -> None:
    replay_feeds(
        partial(job, warehouse=warehouse), {name: snapshot.feed(name) for name in feeds}
    )
