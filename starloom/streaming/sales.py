"""Structured Streaming jobs that consume sales line updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.incremental.orders import DailyRevenue, OrderLines
from starloom.operators.profiling import null_cells
from starloom.plans.gold import PublishedStarSchema, join_dimensions
from starloom.plans.silver import SALES_DATES, clean_sales
from starloom.session import with_isolated_session
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import LAYER, start_job, filter_new_updates

STREAMED_FACT_SCHEMA = StructType(
    [schemas.RECEIPT_SCHEMA["update_id"], *schemas.GOLD["fact_sales"]]
)

QUALITY_WINDOW = "24 hours"
QUALITY_SLIDE = "6 hours"
LATE_AFTER_DAYS = 7
# Window counts produce only a few rows per day and are partially aggregated before the shuffle,
# so a few state store partitions are enough.
_STATE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def start_clean_sales(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append cleaned sales lines to ``streams/clean_sales``, deduplicating redelivered updates."""
    table = warehouse.table(LAYER, "clean_sales")
    cleaned_df = clean_sales(updates)
    table.create(cleaned_df.schema)

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.append(filter_new_updates(batch_df, table))

    return start_job(cleaned_df, warehouse, "clean_sales", append_batch, every)


def start_fact_sales(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append sales lines to ``streams/fact_sales`` with their dimension surrogate keys.

    Keys are looked up in the published dimensions as of job start.
    """
    table = warehouse.table(LAYER, "fact_sales")
    table.create(STREAMED_FACT_SCHEMA)
    star_schema = PublishedStarSchema(warehouse)
    customers_df = star_schema.customers.select("customer_key", "customer_id")
    products_df = star_schema.products.select("product_key", "product_number")

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        facts_df = join_dimensions(
            filter_new_updates(batch_df, table), customers_df, products_df
        )
        table.append(facts_df.select(*STREAMED_FACT_SCHEMA.names))

    return start_job(clean_sales(updates), warehouse, "fact_sales", append_batch, every)


def start_daily_revenue(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``streams/daily_revenue``, retracting the previous lines of restated orders."""
    order_lines = OrderLines(warehouse, LAYER)
    daily_revenue = DailyRevenue(warehouse, order_lines, LAYER)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        order_lines.merge(batch_df)
        daily_revenue.refresh()

    return start_job(updates, warehouse, "daily_revenue", merge_batch, every)


def quality_counts(updates: DataFrame) -> DataFrame:
    """Count deliveries, bad dates, repaired measures and late lines per sliding window.

    Windows are based on ``received_at``.
    """
    raw_measures_df = updates.selectExpr(
        "*", "sls_sales AS raw_amount", "sls_price AS raw_price"
    )
    flags_df = clean_sales(raw_measures_df).select(
        "received_at",
        (null_cells(*SALES_DATES) > 0).alias("bad_dates"),
        expr("NOT (sls_sales <=> raw_amount AND sls_price <=> raw_price) AS repaired"),
        expr(
            f"datediff(date(received_at), sls_order_dt) > {LATE_AFTER_DAYS} AS late_lines"
        ),
    )
    count_exprs = [count_if(flag).alias(flag) for flag in flags_df.columns[1:]]
    return (
        flags_df.groupBy(window("received_at", QUALITY_WINDOW, QUALITY_SLIDE))
        .agg(count("*").alias("deliveries"), *count_exprs)
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )


def start_quality_windows(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Write the output of ``quality_counts`` to ``streams/quality_windows`` in complete mode.

    State is one row per window and is bounded by the date range, so Spark's state store holds it.
    """
    table = warehouse.table(LAYER, "quality_windows")
    counts_df = quality_counts(updates)
    table.create(counts_df.schema)

    def overwrite_counts(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(batch_df)

    counts_df = with_isolated_session(counts_df, _STATE_PARTITION_SETTINGS)
    return start_job(
        counts_df, warehouse, "quality_windows", overwrite_counts, every, "complete"
    )
