"""Streaming jobs for CRM customer records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.incremental.customers import tidy_updates, winning_records
from starloom.operators.joins import lookup, split_by_match
from starloom.operators.merge import id_range, rewrite_keys
from starloom.schemas import BIGINT, INT, TIMESTAMP, build_schema
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import (
    LAYER,
    is_batch_applied,
    start_job,
    filter_new_updates,
)

LATEST_CUSTOMERS_SCHEMA = StructType(
    [
        *schemas.SILVER[schemas.CUSTOMERS][:-1],
        *build_schema(update_id=BIGINT, updates_seen=BIGINT),
    ]
)
ARRIVALS_SCHEMA = build_schema(
    update_id=BIGINT, received_at=TIMESTAMP, customer_id=BIGINT
)
MATCHES_SCHEMA = build_schema(
    sale_update_id=BIGINT,
    customer_update_id=BIGINT,
    customer_id=BIGINT,
    days_apart=INT,
    received_at=TIMESTAMP,
)

MATCH_WITHIN_DAYS = 7


def start_latest_customers(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each customer's latest record and update count into ``streams/latest_customers``."""
    job_name = "latest_customers"
    customers = warehouse.table(LAYER, job_name, id_range("cst_id"))
    processed_updates = warehouse.table(LAYER, f"{job_name}_counted")
    customers.create(LATEST_CUSTOMERS_SCHEMA)
    processed_updates.create(build_schema(update_id=BIGINT))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_updates_df = materialize(filter_new_updates(batch_df, processed_updates))

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(
                new_updates_df.selectExpr("*", "1L AS updates_seen")
            )
            counts_df = combined_df.groupBy("cst_id").agg(
                F.sum("updates_seen").alias("updates_seen")
            )
            return winning_records(combined_df.drop("updates_seen")).join(
                counts_df, "cst_id"
            )

        # Stopping between the two writes replays the batch; the upsert must not double-count it.
        if not is_batch_applied(customers, job_name, batch_id):
            rewrite_keys(
                customers,
                col("cst_id"),
                new_updates_df,
                merge_updates,
                {job_name: batch_id},
            )
        processed_updates.append(new_updates_df.select("update_id"))

    return start_job(tidy_updates(updates), warehouse, job_name, upsert_batch, every)


def start_new_customer_matches(
    sales_updates: DataFrame,
    customer_updates: DataFrame,
    loaded_customers: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Join sales for customers that are not yet loaded to CRM records received within a week.

    ``streams/new_customer_matches`` has one row per match and one per unmatched sales line. Both
    inputs and the result are partitioned by week received. Each batch recomputes only the weeks
    its rows can affect, so a CRM record matches its sales lines however late it arrives.
    """
    sales_lines = warehouse.table(LAYER, "new_customer_lines", _week_bucket())
    crm_records = warehouse.table(LAYER, "new_customer_records", _week_bucket())
    matches = warehouse.table(LAYER, "new_customer_matches", _week_bucket())
    for table, schema in (
        (sales_lines, ARRIVALS_SCHEMA),
        (crm_records, ARRIVALS_SCHEMA),
        (matches, MATCHES_SCHEMA),
    ):
        table.create(schema)
    loaded_ids_df = materialize(loaded_customers.select("cst_id").distinct())

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _, unmatched_df = split_by_match(batch_df, col("customer_id"), loaded_ids_df)
        unmatched_df = materialize(unmatched_df)

        def append_new_updates(table: Table, predicate: str) -> None:
            table.append(
                filter_new_updates(
                    unmatched_df.filter(predicate).select(*ARRIVALS_SCHEMA.names), table
                )
            )

        batch_weeks, *_ = run_in_parallel(
            warehouse.spark,
            lambda: matches.partitions_of(unmatched_df),
            lambda: append_new_updates(sales_lines, "is_sale"),
            lambda: append_new_updates(crm_records, "NOT is_sale"),
        )
        weeks = _with_adjacent_weeks(batch_weeks)
        matches.replace(
            _join_within_interval(
                sales_lines.read(weeks), crm_records.read(_with_adjacent_weeks(weeks))
            ),
            weeks,
        )

    receipt_columns = schemas.RECEIPT_SCHEMA.names
    sales_df = sales_updates.selectExpr(
        *receipt_columns, "sls_cust_id AS customer_id", "true AS is_sale"
    )
    customers_df = customer_updates.selectExpr(
        *receipt_columns, "cst_id AS customer_id", "false AS is_sale"
    )
    arrivals_df = sales_df.union(customers_df).filter("customer_id IS NOT NULL")
    return start_job(
        arrivals_df, warehouse, "new_customer_matches", process_batch, every
    )


def _join_within_interval(sales_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Left-join sales lines to their customer's records received within ``MATCH_WITHIN_DAYS``."""
    candidates_df = customers_df.select(
        "customer_id",
        explode(sequence(_week_bucket() - 1, _week_bucket() + 1)).alias("week"),
        col("update_id").alias("customer_update_id"),
        col("received_at").alias("recorded_at"),
    )
    interval = f"INTERVAL {MATCH_WITHIN_DAYS} DAYS"
    within_interval = expr(
        f"recorded_at >= received_at - {interval} AND recorded_at <= received_at + {interval}"
    )
    joined_df = lookup(
        sales_df.withColumn("week", _week_bucket()),
        candidates_df,
        ["customer_id", "week"],
        within_interval,
    )
    return joined_df.selectExpr(
        "update_id AS sale_update_id",
        "customer_update_id",
        "customer_id",
        "datediff(date(recorded_at), date(received_at)) AS days_apart",
        "received_at",
    )


def _week_bucket() -> Column:
    return expr(f"floor(unix_date(date(received_at)) / {MATCH_WITHIN_DAYS})")


def _with_adjacent_weeks(weeks: list[str]) -> list[str]:
    return sorted({str(int(week) + offset) for week in weeks for offset in (-1, 0, 1)})
