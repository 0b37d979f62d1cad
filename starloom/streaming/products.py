"""Streaming job for product versions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.incremental.products import ProductHistory
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import start_job


def start_product_versions(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge incoming versions into the product history, initializing it from bronze if needed."""
    history = ProductHistory(warehouse)
    if not history.table.exists():
        history.store(warehouse.bronze.products)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        history.merge(batch_df)

    return start_job(updates, warehouse, "product_versions", merge_batch, every)
