"""Test that large tables avoid skewed joins, unnecessary shuffles and sorts, and oversized tasks."""

import itertools
import random
import re
from unittest import mock
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, rand

from starloom.models import queries as models
from starloom.models import repeat_purchase
from starloom.operators import joins, similarity, sizing
from starloom.plans import gold
from starloom.plans.snapshot import Snapshot
from starloom.quality import quarantine
from starloom.registry import discover_queries
from starloom.sources.tables import create_literal_df
from tests.support import (
    assert_equals_sql,
    to_multiset,
    get_physical_plan,
    settings,
    write_snapshot,
)
from tests.test_operators import edit_distance

QUERIES = discover_queries()
LOW_BROADCAST_THRESHOLD_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "8k"}


def line(number, day=20240105):
    return f"SO{number}", "P1", number, day, day, day, 10, 1, 10


def sales_are_summed_before_any_join(df):
    *plans_above_scans, _ = get_physical_plan(df).split("FileScan parquet [sls_")
    return {re.findall("Join|Aggregate", plan)[-1] for plan in plans_above_scans} == {
        "Aggregate"
    }


def test_signatures_are_generated_only_for_large_blocks(spark):
    rng = random.Random(1)
    blocks = ["large"] * 270 + ["small"] * 25 + ["unequal"] * 25
    texts = ["".join(rng.choices("abé", k=rng.randrange(1, 7))) for _ in blocks]
    records = list(zip(blocks, texts, itertools.count()))
    df = create_literal_df(spark, records, "block string, text string, id int")
    with mock.patch.object(
        similarity, "_signatures", wraps=similarity._signatures
    ) as signatures_spy:
        pairs_df = similarity.find_similar_text_pairs(
            df, 2, equal_in="block != 'unequal'"
        )
    assert to_multiset(
        signatures_spy.call_args.args[0].select("block").distinct()
    ) == to_multiset([("large",)])
    assert to_multiset(pairs_df) == to_multiset(
        (a, b, edits)
        for (block_a, text_a, a), (block_b, text_b, b) in itertools.combinations(
            records, 2
        )
        if block_a == block_b and (edits := edit_distance(text_a, text_b)) <= 2
        if edits or block_a != "unequal"
    )


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    df = spark.range(3000).selectExpr("int(nullif(id div 2, 7)) AS k")
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        df, col("k"), spark.range(0, 1500, 10)
    )
    assert to_multiset(candidates_df) + to_multiset(unmatched_df) == to_multiset(df)
    assert unmatched_df.filter("k % 10 = 0").isEmpty() and candidates_df.count() < 400


def test_product_attributes_are_joined_after_shuffle_by_customer(spark):
    sales_df = spark.range(5000).selectExpr("'P1' AS sls_prd_key", "id AS sls_cust_id")
    customers_df = spark.range(5000).selectExpr(
        "id AS customer_id", "-id AS customer_key"
    )
    products_df = create_literal_df(
        spark, [("P1", "Tent")], "product_number string, product_name string"
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        wide_df = gold.join_dimensions(sales_df, customers_df, products_df)
        assert get_physical_plan(wide_df).index("Broadcast") < get_physical_plan(
            wide_df
        ).index("Exchange hashpartitioning")
        assert to_multiset(wide_df) == to_multiset(
            ("P1", "Tent", customer_id, -customer_id) for customer_id in range(5000)
        )


def test_repeat_purchase_model_aggregates_sales_before_joining(spark, awkward_dir):
    with mock.patch.object(
        repeat_purchase, "materialize", wraps=sizing.materialize
    ) as materialize_spy:
        models.repeat_purchase_model(spark, awkward_dir)
    assert sales_are_summed_before_any_join(materialize_spy.call_args_list[0].args[0])


def test_stored_tables_use_zstd_compression(spark, warehouse):
    files = warehouse.store("live", "numbers", spark.range(100)).inputFiles()
    footers = [pq.read_metadata(unquote(urlparse(file).path)) for file in files]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_quarantine_does_not_shuffle_sales_when_few_keys_are_unmatched(spark, tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path,
        crm_cust_info=[(customer_id, *[None] * 6) for customer_id in range(3, 8000)],
        crm_sales_details=list(map(line, [None, *range(8000)])),
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        checked_df = quarantine.add_quarantine_reasons(
            Snapshot(spark, snapshot_dir).silver
        )
        assert "hashpartitioning" not in get_physical_plan(checked_df)
        quarantined_df = QUERIES["sales_quarantine"](spark, snapshot_dir)
        assert_equals_sql(quarantined_df.toArrow(), "sales_quarantine", snapshot_dir)


def get_summary_partition_count(spark, folder, query_name, task_bytes):
    with mock.patch.object(sizing, "_TASK_BYTES", task_bytes):
        with mock.patch.object(
            sizing, "materialize", wraps=sizing.materialize
        ) as materialize_spy:
            assert_equals_sql(
                QUERIES[query_name](spark, folder).toArrow(), query_name, folder
            )
    return int(materialize_spy.call_args.args[1]["spark.sql.shuffle.partitions"])


def test_column_profiling_scales_shuffle_partitions_with_input_size(spark, awkward_dir):
    assert get_summary_partition_count(spark, awkward_dir, "profile_columns", 1000) > 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_product_report_scales_shuffle_partitions_with_input_size(spark, awkward_dir):
    assert get_summary_partition_count(spark, awkward_dir, "product_report", 1000) > 8


def test_orphan_check_aggregates_sales_before_joining(spark, awkward_dir):
    assert sales_are_summed_before_any_join(QUERIES["fact_orphans"](spark, awkward_dir))


def test_repeat_purchase_model_scales_shuffle_partitions_and_avoids_broadcast(
    spark, awkward_dir
):
    expected = to_multiset(
        models.repeat_purchase_model(spark, awkward_dir).drop("probability")
    )
    with mock.patch.object(sizing, "_TASK_BYTES", 250):
        with mock.patch.object(
            repeat_purchase, "materialize", wraps=sizing.materialize
        ) as materialize_spy:
            scored_df = models.repeat_purchase_model(spark, awkward_dir)
    assert to_multiset(scored_df.drop("probability")) == expected
    daily_args, history_args = (call.args for call in materialize_spy.call_args_list)
    assert "Broadcast" not in get_physical_plan(daily_args[0])
    assert all(
        int(conf["spark.sql.shuffle.partitions"]) > 8
        for _, conf in (daily_args, history_args)
    )


def test_direct_writes_preserve_rows_in_small_overflow_and_null_partitions(
    spark, warehouse, at_scale
):
    df = sizing.materialize(spark.range(0, 1003, 1, 2).selectExpr("id div 2 AS n"))
    table = warehouse.table("ops", "numbers", expr("nullif(n div 50, 3)"))
    with mock.patch.object(sizing, "_OPEN_FILES", 3):
        partition_groups = sizing.plan_direct_write_partitions(
            df, table.partition_by.cast("string")
        )
        staged = table.stage(df)
    table.commit(staged)
    assert list(map(len, partition_groups)) == [2, 2, 2]
    assert to_multiset(table.read()) == to_multiset(df) and staged.row_count == 1003
    assert to_multiset(table.read(["5", "10"])) == to_multiset(
        df.filter("n div 50 IN (5, 10)")
    )


@pytest.mark.parametrize(
    "derive", [lambda df: df.filter(rand() < 0.9), lambda df: df.limit(900)]
)
def test_nondeterministic_input_disables_direct_writes(spark, at_scale, derive):
    df = sizing.materialize(spark.range(0, 1000, 1, 2))
    partition_expr = expr("string(id % 2)")
    assert sizing.plan_direct_write_partitions(df, partition_expr)
    assert not sizing.plan_direct_write_partitions(derive(df), partition_expr)
