"""Shared streaming helpers for reading feeds, starting jobs and deduplicating redelivered data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2
from pyspark.sql.streaming import StreamingQuery

from starloom import schemas
from starloom.sources.filesystem import create_file_stream_reader
from starloom.sources.scratch import scratch_scope
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

LAYER = "streams"


def read_feed(
    spark: SparkSession, input_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under ``input_dir``, using the schema of ``feed``."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        schemas.FEEDS[feed]
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


def start_job(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, resuming from checkpoint ``name``.

    ``every`` is a trigger interval such as '1 minute'. Without one, the job processes all
    available data and then stops.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .foreachBatch(process_in_scratch_scope)
        .trigger(**trigger)
        .start()
    )


def await_jobs(jobs: Sequence[StreamingQuery]) -> None:
    """Wait for all jobs. If one fails, stop the others and raise its error."""
    running = list(jobs)
    try:
        while running:
            running = [job for job in running if not job.awaitTermination(timeout=1)]
    finally:
        for job in running:
            job.stop()


def is_batch_applied(table: Table, job_name: str, batch_id: int) -> bool:
    """Return whether this batch is already committed to ``table``, as on replay after a restart."""
    return table.version().progress.get(job_name, -1) >= batch_id


def filter_new_updates(batch_df: DataFrame, table: Table) -> DataFrame:
    """Return the distinct rows of a batch whose ``update_id`` is not yet in ``table``.

    Only stored IDs within the batch's ID ranges are compared. IDs increase over time, so Parquet
    statistics skip most of the table, yet duplicates are detected however late they arrive.
    """
    deduplicated_df = batch_df.distinct()
    if not table.version().folders:
        return deduplicated_df
    range_filter = lit(False)
    for min_id, max_id in compute_id_ranges(batch_df):
        range_filter |= col("update_id").between(min_id, max_id)
    return deduplicated_df.join(
        table.read().filter(range_filter), "update_id", "anti"
    ).select(*batch_df.columns)


def compute_id_ranges(batch_df: DataFrame) -> list[tuple[int, int]]:
    """Return ranges covering a batch's IDs, bucketed by log2 of the distance from the latest ID."""
    (latest_id,) = batch_df.selectExpr("double(max(update_id))").first()
    distance_bucket = floor(log2(lit(latest_id) - col("update_id") + 1))
    ranges = (
        batch_df.groupBy(distance_bucket)
        .agg(F.min("update_id"), F.max("update_id"))
        .collect()
    )
    return sorted((min_id, max_id) for _, min_id, max_id in ranges)
