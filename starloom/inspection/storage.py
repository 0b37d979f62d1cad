"""Inspection queries that run individual storage steps, each in a scratch warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.plans.audit import LoadRun
from starloom.plans.silver import add_load_timestamp
from starloom.plans.snapshot import Snapshot
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS
from starloom.sources.extracts import read_extracts
from starloom.sources.tables import conform_to_schema
from starloom.sources.warehouse import Warehouse


def product_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product extract files without loading them into the warehouse."""
    source = Snapshot(spark, data_dir).restore_extracts(PRODUCTS)
    return read_extracts(spark, source, PRODUCTS)


def raw_customers_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw customer table by its catalog name using SQL."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("bronze", CUSTOMERS, Snapshot(spark, data_dir).bronze.customers)
    return spark.sql(f"SELECT * FROM {warehouse.name('bronze', CUSTOMERS)}")


def reloaded_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh a populated location table from the extract files, overwriting all rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("bronze", LOCATIONS, snapshot.bronze.locations)
    extract_df = read_extracts(spark, snapshot.restore_extracts(LOCATIONS), LOCATIONS)
    return warehouse.store("bronze", LOCATIONS, extract_df)


def raw_customers_in_silver_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store raw customers with the silver schema to show how columns are mapped by position."""
    snapshot = Snapshot(spark, data_dir)
    schema = schemas.SILVER[CUSTOMERS]
    df = conform_to_schema(snapshot.bronze.customers, schema, columns=schema.names[:-1])
    return Warehouse.scratch(spark).store(
        "silver", CUSTOMERS, add_load_timestamp(df, snapshot.as_of)
    )


def stamped_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and load timestamp of each stored location."""
    snapshot = Snapshot(spark, data_dir)
    df = add_load_timestamp(snapshot.silver.locations, snapshot.as_of)
    stored_df = Warehouse.scratch(spark).store("silver", LOCATIONS, df)
    return stored_df.select("cid", schemas.LOAD_TIMESTAMP_COLUMN)


def locations_per_country_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a gold view over an empty silver table, load the table, then read the view."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.create_table("silver", LOCATIONS)
    table_name = warehouse.name("silver", LOCATIONS)
    query = f"SELECT cntry AS country, count(*) AS locations FROM {table_name} GROUP BY cntry"
    warehouse.publish_view("gold", "locations_per_country", query)
    warehouse.replace(
        "silver",
        LOCATIONS,
        add_load_timestamp(snapshot.silver.locations, snapshot.as_of),
    )
    return warehouse.read("gold", "locations_per_country")


def erp_load_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw ERP customer tables and return the durations in whole seconds."""
    audit = _load_erp_customers(spark, data_dir)
    return audit.select(
        "table_name", "rows_written", "started_at", "ended_at", "duration_seconds"
    )


def erp_load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw ERP customer tables and return the audit log messages."""
    audit = _load_erp_customers(spark, data_dir)
    return audit.select("table_name", "rows_written", "duration_seconds", "message")


def _load_erp_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = Snapshot(spark, data_dir).bronze
    run = LoadRun(Warehouse.scratch(spark))
    writes = {
        table: partial(run.warehouse.prepare, "bronze", table, bronze[table])
        for table in (DEMOGRAPHICS, LOCATIONS)
    }
    run.load_layer("bronze", writes)
    return run.audit()
