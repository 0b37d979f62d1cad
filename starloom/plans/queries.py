"""Load jobs exposed as predefined queries over a snapshot folder.

Each query runs a job in a scratch warehouse and returns the resulting data or a summary of it.
"""

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from starloom import schemas
from starloom.functions.measures import total
from starloom.functions.text import UNKNOWN
from starloom.operators.joins import union_all
from starloom.operators.profiling import count_cells_equal_to, null_cells, row_counts
from starloom.plans import bronze, erasure
from starloom.plans.audit import LoadError, LoadRun
from starloom.plans.gold import FACT_COLUMNS, PublishedStarSchema
from starloom.plans.silver import clean_layer, add_load_timestamp
from starloom.plans.snapshot import Snapshot
from starloom.session import run_in_parallel
from starloom.sources.extracts import read_extracts
from starloom.sources.scratch import materialize
from starloom.sources.tables import (
    TextTooLongError,
    first_overlong_column_index,
    create_literal_df,
    text_columns,
)
from starloom.sources.warehouse import LAYERS, LOADED_LAYERS, Layer, Warehouse

RETENTION_CUTOFF = date(2022, 1, 1)


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse to twelve empty tables derived from the raw schemas and describe them."""
    snapshot = Snapshot(spark, data_dir)
    bronze_layer = Layer(snapshot.as_stored)
    silver_layer = clean_layer(bronze_layer, snapshot.as_of)
    layer_schemas = {
        "bronze": {table: bronze_layer[table].schema for table in schemas.TABLES},
        "silver": {
            table: add_load_timestamp(silver_layer[table], snapshot.as_of).schema
            for table in schemas.TABLES
        },
    }
    warehouse = snapshot.as_warehouse()
    warehouse.create(reset=True, layers=LAYERS | layer_schemas)
    return union_all(_describe_layer(warehouse, layer) for layer in LOADED_LAYERS)


def _describe_layer(warehouse: Warehouse, layer: str) -> DataFrame:
    tables = {table: warehouse.read(layer, table) for table in schemas.TABLES}
    columns_df = create_literal_df(
        warehouse.spark,
        [
            (layer, table, field.name, field.dataType.simpleString(), field.nullable)
            for table, df in tables.items()
            for field in df.schema
        ],
        "layer string, table_name string, column_name string, data_type string, nullable boolean",
    )
    joined_df = columns_df.join(row_counts(tables, "row_count"), "table_name")
    return joined_df.select(*columns_df.columns, "row_count")


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extract files and count each table's files, rows, rejects and null values."""
    warehouse = _load_bronze_from_files(spark, data_dir)
    bronze_layer = warehouse.bronze
    metrics_df = union_all(
        [
            *(_count_loaded(table, bronze_layer[table]) for table in schemas.TABLES),
            bronze.rejects_table(warehouse)
            .read()
            .selectExpr("source_table", "1 AS rejected"),
            bronze.headers_table(warehouse).read().select("source_table", "file_name"),
        ]
    )
    return metrics_df.groupBy(col("source_table").alias("table_name")).agg(
        count_distinct("file_name").alias("files"),
        total("loaded").alias("rows_loaded"),
        total("rejected").alias("rows_rejected"),
        total("nulls").alias("null_cells"),
    )


def _count_loaded(table: str, df: DataFrame) -> DataFrame:
    counts_df = df.select(lit(table), count("*"), F.sum(null_cells(*df.columns)))
    return counts_df.toDF("source_table", "loaded", "nulls")


def bronze_sales_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the sales extracts and return the typed, uncleaned table."""
    warehouse = Warehouse.scratch(spark)
    source = Snapshot(spark, data_dir).restore_extracts(schemas.SALES)
    commit = bronze.prepare_table(warehouse, source, schemas.SALES, max_rejects=None)
    commit()
    return warehouse.read("bronze", schemas.SALES)


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extract files and return the rejected lines with their rejection reasons."""
    return bronze.rejects_table(_load_bronze_from_files(spark, data_dir)).read()


def _load_bronze_from_files(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    bronze.load_bronze(
        warehouse, Snapshot(spark, data_dir).restore_extracts(), max_rejects=None
    )
    return warehouse


def load_bronze_error_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a populated bronze layer with the default reject limit and report per-table status."""
    snapshot = Snapshot(spark, data_dir)
    source, warehouse = run_in_parallel(
        spark, snapshot.restore_extracts, snapshot.copy_to_warehouse
    )
    run = LoadRun(warehouse)
    with suppress(LoadError):
        bronze.load_bronze(warehouse, source, run=run)
    summary_df = _summarize_run(run, "bronze")
    return summary_df.select(
        "step", "table_name", "status", "rows_stored", "failed_file"
    )


def _summarize_silver(warehouse: Warehouse, table: str) -> DataFrame:
    df = warehouse.read("silver", table)
    return df.select(
        lit(table).alias("table_name"),
        count("*").alias("rows_written"),
        total(null_cells(*df.columns)).alias("null_cells"),
        total(count_cells_equal_to(UNKNOWN, df)).alias("unknown_cells"),
        F.max(schemas.LOAD_TIMESTAMP_COLUMN).alias("load_time"),
    )


def _summarize_run(run: LoadRun, layer: str) -> DataFrame:
    """Join a run's audit records to each table's row count immediately after the run."""
    tables = {
        table: run.warehouse.table(layer, table).read() for table in schemas.TABLES
    }
    return run.audit().join(row_counts(tables, "rows_stored"), "table_name")


def _summarize_gold(warehouse: Warehouse, name: str) -> DataFrame:
    df = warehouse.read("gold", name)
    keys = [key for key in ("customer_key", "product_key") if key in df.columns]
    return df.select(
        lit(name).alias("object_name"),
        count("*").alias("row_count"),
        *(count_distinct(key).alias(f"{key}s") for key in keys),
        count_if(null_cells(*keys) > 0).alias("unmatched_rows"),
    )


def enforce_text_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try writing extracts with unbounded text to bronze and silver; report each write's status."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    source, _ = run_in_parallel(spark, snapshot.restore_extracts, warehouse.create)
    extract_layer = Layer(
        lambda table: read_extracts(spark, source, table, text_limit=None)
    )

    def build_table_df(layer: str, table: str, raw_layer: Layer) -> DataFrame:
        if layer == "bronze":
            return raw_layer[table]
        return add_load_timestamp(
            clean_layer(raw_layer, snapshot.as_of)[table], snapshot.as_of
        )

    def try_write(layer: str, table: str) -> tuple:
        baseline_df = build_table_df(layer, table, snapshot.bronze)
        within_limit = first_overlong_column_index(
            text_columns(baseline_df.schema), schemas.MAX_TEXT_LENGTH
        ).isNull()
        warehouse.replace(layer, table, baseline_df.filter(within_limit))
        try:
            rows_written = warehouse.replace(
                layer, table, build_table_df(layer, table, extract_layer)
            )
        except TextTooLongError as error:
            return (
                layer,
                table,
                error.rows_offered,
                error.long_rows,
                error.column,
                "refused",
            )
        return layer, table, rows_written, 0, None, "stored"

    tasks = [
        partial(try_write, layer, table)
        for layer in LOADED_LAYERS
        for table in schemas.TABLES
    ]
    results_df = create_literal_df(
        spark,
        run_in_parallel(spark, *tasks),
        "layer string, table_name string, rows_offered bigint, long_rows bigint,"
        " column_name string, status string",
    )
    joined_df = results_df.join(
        _summarize_tables(warehouse, *LOADED_LAYERS), ["layer", "table_name"]
    )
    return joined_df.selectExpr(*results_df.columns, "row_count AS rows_stored")


def _summarize_tables(warehouse: Warehouse, *layers: str) -> DataFrame:
    """Read each table in ``layers`` by name and return its ``row_count`` and ``null_cells``."""

    def summarize_table(layer: str, table: str) -> DataFrame:
        df = warehouse.read(layer, table)
        null_count = total(null_cells(*df.columns))
        counts_df = df.select(lit(layer), lit(table), count("*"), null_count)
        return counts_df.toDF("layer", "table_name", "row_count", "null_cells")

    return union_all(
        summarize_table(layer, table) for layer in layers for table in LAYERS[layer]
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return silver customers: the latest record per ID, trimmed and decoded."""
    return _store_silver(spark, data_dir, schemas.CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return silver product versions with split keys and rebuilt validity intervals."""
    return _store_silver(spark, data_dir, schemas.PRODUCTS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return silver sales with parsed dates and repaired amounts and prices."""
    return _store_silver(spark, data_dir, schemas.SALES)


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver table of ERP birth dates and genders."""
    return _store_silver(spark, data_dir, schemas.DEMOGRAPHICS)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver table of ERP customer countries."""
    return _store_silver(spark, data_dir, schemas.LOCATIONS)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return silver categories, unchanged except for the added load timestamp."""
    return _store_silver(spark, data_dir, schemas.CATEGORIES)


def _store_silver(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    df = add_load_timestamp(snapshot.silver[table], snapshot.as_of)
    return Warehouse.scratch(spark).store("silver", table, df)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension to the gold layer and read it back by name."""
    customers_df = Snapshot(spark, data_dir).star.customers
    return Warehouse.scratch(spark).store("gold", "dim_customers", customers_df)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dimension of current products to the gold layer and read it back by name."""
    products_df = Snapshot(spark, data_dir).star.products
    return Warehouse.scratch(spark).store("gold", "dim_product", products_df)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales fact table to the gold layer and read it back by name."""
    fact_df = Snapshot(spark, data_dir).star.fact
    return Warehouse.scratch(spark).store("gold", "fact_sales", fact_df)
