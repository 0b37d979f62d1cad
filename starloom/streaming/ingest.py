"""Streaming ingestion of extract files into the bronze layer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from starloom import schemas
from starloom.functions.measures import total
from starloom.operators.joins import union_all
from starloom.operators.profiling import null_cells
from starloom.plans import bronze
from starloom.sources.extracts import (
    ACCEPTED,
    HEADER,
    REJECTED,
    get_extract_name,
    stream_lines,
)
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import is_batch_applied, start_job


def start_ingest(
    warehouse: Warehouse,
    source: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Append each file under ``source`` to its bronze table exactly once, using one job per table.

    Invalid lines go to the rejects table and never fail a job, however many there are.
    """
    rejects = bronze.rejects_table(warehouse)
    headers = bronze.headers_table(warehouse)
    rejects.create(bronze.REJECTS_SCHEMA)
    headers.create(bronze.HEADERS_SCHEMA)

    def append_batch(table: str, lines_df: DataFrame, batch_id: int) -> None:
        job_name = f"ingest_{table}"
        bronze_table = warehouse.table("bronze", table)
        staged = bronze.stage_lines(warehouse, table, lines_df)
        for outcome, target in {
            REJECTED: rejects,
            HEADER: headers,
            ACCEPTED: bronze_table,
        }.items():
            if not is_batch_applied(target, job_name, batch_id):
                target.commit(
                    staged[outcome], replacing=(), progress={job_name: batch_id}
                )

    def start_table_ingest(table: str) -> StreamingQuery:
        warehouse.create_table("bronze", table)
        lines_df = stream_lines(warehouse.spark, source, table, files_per_batch)
        return start_job(
            lines_df, warehouse, f"ingest_{table}", partial(append_batch, table), every
        )

    return [start_table_ingest(table) for table in schemas.TABLES]


def counts_per_file(warehouse: Warehouse) -> DataFrame:
    """Count the loaded rows, rejected rows and null cells for each extract file."""
    loaded_df = union_all(_count_stored(warehouse, table) for table in schemas.TABLES)
    rejected_df = bronze.rejects_table(warehouse).read()
    return (
        union_all(
            [
                loaded_df.withColumn("file_name", get_extract_name("file_path")),
                rejected_df,
            ]
        )
        .groupBy("source_table", "file_name")
        .agg(
            total("rows").alias("rows_loaded"),
            count("reason").alias("rows_rejected"),
            total("nulls").alias("null_cells"),
        )
    )


def _count_stored(warehouse: Warehouse, table: str) -> DataFrame:
    null_count = null_cells(*schemas.BRONZE[table].names)
    return (
        bronze.read_with_origin(warehouse, table)
        .groupBy("file_path")
        .agg(lit(table), count("*"), F.sum(null_count))
        .toDF("file_path", "source_table", "rows", "nulls")
    )
