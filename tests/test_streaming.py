"""Streaming jobs neither lose nor duplicate records when interrupted mid-batch."""

import os
from unittest import mock

import pytest
from pyspark.sql.functions import expr

from starloom import schemas
from starloom.schemas import CUSTOMER_FEED, PRODUCT_FEED, SALES_FEED
from starloom.sources.extracts import deliver_extracts, stage_extracts
from starloom.streaming import ingest, sales
from starloom.streaming.batches import LAYER, compute_id_ranges, read_feed, await_jobs
from tests.support import (
    assert_equals_sql,
    to_multiset,
    split_into_batches,
    stop_at_commit,
)


def test_ingest_recovers_from_failure_between_rejects_and_data_commits(
    spark, warehouse, awkward, tmp_path
):
    source = str(tmp_path / "source")
    stage_extracts(
        awkward.extract_lines, source, expr("int(startswith(file_name, '_'))")
    )

    def ingest_available_files():
        await_jobs(ingest.start_ingest(warehouse, source, files_per_batch=2))
        assert to_multiset(warehouse.read("bronze", schemas.SALES)) == to_multiset(
            warehouse.bronze.sales
        )

    deliver_extracts(spark, source, 0)
    ingest_available_files()
    deliver_extracts(spark, source, 1)
    with stop_at_commit("rejects", after=True):
        ingest_available_files()
    ingest_available_files()
    counts = ingest.counts_per_file(warehouse).toArrow()
    assert_equals_sql(counts, "stream_extract_ingest", awkward.folder)
    assert len(warehouse.table("bronze", schemas.SALES).version().paths()) > 1


def test_job_with_processing_time_trigger_keeps_running(
    spark, warehouse, awkward, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = sales.start_clean_sales(
        read_feed(spark, str(input_dir), SALES_FEED), warehouse, "1 second"
    )
    try:
        for batch_id, batch_df in enumerate(
            split_into_batches(awkward.feed(SALES_FEED), 2)
        ):
            batch_df.coalesce(1).write.parquet(f"{input_dir}/{batch_id}")
            job.processAllAvailable()
    finally:
        job.stop()
    stored_df = warehouse.table(LAYER, "clean_sales").read()
    assert_equals_sql(stored_df.toArrow(), "stream_silver_sales", awkward.folder)


def test_file_with_old_modification_time_is_still_read(
    spark, warehouse, awkward, tmp_path
):
    for batch_id, batch_df in enumerate(
        split_into_batches(awkward.feed(SALES_FEED), 2)
    ):
        batch_df.coalesce(1).write.parquet(f"{tmp_path}/inbox/{batch_id}")
        for file in tmp_path.glob("inbox/1/*"):
            os.utime(file, (0, 0))
        stream_df = read_feed(spark, f"{tmp_path}/inbox", SALES_FEED)
        await_jobs([sales.start_clean_sales(stream_df, warehouse)])
    stored_df = warehouse.table(LAYER, "clean_sales").read()
    assert_equals_sql(stored_df.toArrow(), "stream_silver_sales", awkward.folder)


def test_window_job_does_not_modify_session_conf(spark, warehouse, awkward, tmp_path):
    awkward.feed(SALES_FEED).write.parquet(f"{tmp_path}/inbox")
    stream_df = read_feed(spark, f"{tmp_path}/inbox", SALES_FEED)
    with mock.patch.object(spark.conf, "set", side_effect=AssertionError):
        job = sales.start_quality_windows(stream_df, warehouse)
    await_jobs([job])
    assert job.lastProgress.stateOperators[0].numShufflePartitions == 4


def test_late_duplicate_does_not_widen_id_ranges(spark):
    batch_df = (
        spark.range(10**9, 10**9 + 500).union(spark.range(7, 8)).toDF("update_id")
    )
    assert (
        sum(max_id - min_id + 1 for min_id, max_id in compute_id_ranges(batch_df))
        == 501
    )
