"""Tests for table storage, the catalog, scratch space and extract files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr

from starloom import schemas
from starloom.session import run_in_parallel
from starloom.sources import extracts
from starloom.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from starloom.sources.tables import StagedWrite, Table, create_literal_df
from starloom.sources.warehouse import Warehouse
from tests.support import to_multiset, get_physical_plan, settings, write_files


def create_failing_df(spark):
    return spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('disk full')) AS id"
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("ops", "numbers", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace("ops", "numbers", create_failing_df(spark))
    assert to_multiset(warehouse.read("ops", "numbers")) == to_multiset(spark.range(3))
    assert to_multiset(warehouse.table("ops", "numbers").read()) == to_multiset(
        spark.range(3)
    )


def test_self_overwrite_preserves_snapshot_isolation(spark, warehouse):
    table = warehouse.table("ops", "numbers")
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(table.read().selectExpr("id + 3 AS id"))
    assert to_multiset(table.read()) == to_multiset(spark.range(3, 6))
    assert to_multiset(snapshot_df) == to_multiset(spark.range(3))


def test_partitions_are_overwritten_truncated_and_appended_independently(
    spark, warehouse
):
    table = warehouse.table("ops", "numbers", expr("id div 10"))
    table.replace(spark.range(0, 40, 5))
    table.replace(
        create_literal_df(spark, [(1,), (21,), (41,)], "id bigint"),
        partitions=["0", "1"],
    )
    assert to_multiset(table.read()) == to_multiset(zip([1, 20, 21, 25, 30, 35, 41]))
    assert to_multiset(table.read(["1", "2"])) == to_multiset(zip([20, 21, 25]))
    assert table.changed_partitions(since=1) == ["0", "1", "2", "4"]


def test_compaction_preserves_rows_partitions_and_progress(spark, warehouse):
    partitioned = warehouse.table("ops", "parts", col("id"))
    unpartitioned = warehouse.table("ops", "whole")
    for batch_id in range(2):
        partitioned.append(spark.range(batch_id + 1), {"job": batch_id})
        unpartitioned.append(spark.range(2))
    assert warehouse.read("ops", "whole").count() == 4

    warehouse.compact()
    assert warehouse.read("ops", "whole").count() == 4
    assert to_multiset(partitioned.read(["0"])) == to_multiset([(0,), (0,)])
    assert len(
        partitioned.version().paths()
    ) == 2 and partitioned.version().progress == {"job": 1}


def test_catalog_stays_in_sync_with_table_for_any_number_of_folders(spark, warehouse):
    table = warehouse.table("live", "numbers", expr("id div 10"))
    for write in (
        lambda: table.replace(spark.range(5)),
        lambda: table.append(spark.range(3, 35)),
        lambda: table.replace(spark.range(41, 42), ["0", "2"]),
        lambda: table.replace(spark.range(0)),
        lambda: table.append(spark.range(15)),
    ):
        write()
        assert to_multiset(warehouse.read("live", "numbers")) == to_multiset(
            table.read()
        )
    reopened = Warehouse(spark, warehouse.root, f"again_{warehouse.prefix}")
    reopened.register_all()
    assert to_multiset(reopened.read("live", "numbers")) == to_multiset(spark.range(15))


def test_version_returns_latest_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version_number in range(1, 40):
        table.commit(StagedWrite(schemas.RECEIPT_SCHEMA))
        assert table.version().number == version_number


def test_reading_missing_table_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError, match="No table"):
        warehouse.table("ops", "nothing").read()


def test_store_resolves_columns_by_position_and_rejects_missing_columns(
    spark, warehouse
):
    df = create_literal_df(spark, [("K1", "Peru")], "cntry string, other string")
    stored_df = warehouse.store("bronze", schemas.LOCATIONS, df)
    assert stored_df.first().asDict() == {"cid": "K1", "cntry": "Peru"}
    with pytest.raises(ValueError, match="Cannot store"):
        warehouse.store("silver", schemas.LOCATIONS, df)


def test_tables_register_under_new_prefix_and_views_reflect_reloads(spark, warehouse):
    warehouse.replace("ops", "numbers", spark.range(3))
    reopened = Warehouse(spark, warehouse.root, f"again_{warehouse.prefix}")
    reopened.register_all()
    query = f"SELECT sum(id) AS total FROM {reopened.name('ops', 'numbers')}"
    reopened.publish_view("gold", "total", query)
    assert reopened.read("gold", "total").first().total == 3
    reopened.replace("ops", "numbers", spark.range(5))
    assert reopened.read("gold", "total").first().total == 10


def test_unused_folders_are_listed_but_not_deleted(spark, warehouse):
    unpartitioned = warehouse.table("ops", "whole")
    partitioned = warehouse.table("ops", "parts", col("id"))
    unpartitioned.replace(spark.range(2))
    partitioned.replace(spark.range(2))
    superseded_paths = unpartitioned.version().paths() + partitioned.version().paths(
        ["0"]
    )
    unpartitioned.replace(spark.range(1))
    partitioned.replace(spark.range(1), ["0"])
    assert sorted(warehouse.unused_folders()) == sorted(superseded_paths)
    assert all(map(warehouse.files.exists, superseded_paths))


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
            files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_scope_deletes_only_its_own_files(spark, warehouse):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (files,) = run_in_parallel(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
        assert all(map(warehouse.files.exists, files))
    assert not any(map(warehouse.files.exists, files))
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("large", [False, True])
def test_header_is_skipped_once_per_file_across_splits(
    spark, tmp_path, monkeypatch, large
):
    if large:
        monkeypatch.setattr(extracts, "MAX_SHUFFLED_BYTES", 0)
    lines = [f"K{number},Peru" for number in range(3000)]
    files = {f"{schemas.LOCATIONS}_{suffix}.csv": "\n".join(lines) for suffix in "ab"}
    files |= {
        f"{schemas.LOCATIONS}_{suffix}.csv": "K0,Peru\nK0,Peru" for suffix in "cdef"
    }
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_split_conf):
        df = extracts.read_extracts(
            spark, write_files(tmp_path, files), schemas.LOCATIONS
        )
        assert to_multiset(df) == to_multiset(
            line.split(",") for line in lines[1:] * 2 + lines[:1] * 4
        )
    assert ("Exchange" if large else "Python") not in get_physical_plan(df)


def test_lines_are_accepted_skipped_or_rejected_with_first_error(spark, tmp_path):
    # Synthetic lines, most deliberately malformed, mapped to the expected (reason, column_name).
    expected_errors = {
        ' "K1 |2020-02-29|': (None, None),
        "||": (None, None),
        "K2|2021-02-29|" + "x" * 51: ("bad_value", "bdate"),
        "x" * 51 + "|never|F": ("too_long", "cid"),
        "x" * 51 + "|never": ("field_count", None),
        '"K|3"|2020-01-01|F': ("field_count", None),
        "cid|bdate|gen": ("bad_value", "bdate"),
        "\t": ("field_count", None),
    }
    text = "\r\n".join(["", *expected_errors, "", "   "])
    source = write_files(tmp_path, {f"{schemas.DEMOGRAPHICS}/2024/any name.txt": text})
    lines_df = extracts.read_lines(spark, source, schemas.DEMOGRAPHICS)
    parsed_df = extracts.parse_lines(
        lines_df, schemas.BRONZE[schemas.DEMOGRAPHICS], separator="|"
    )

    accepted_df = parsed_df.filter("outcome = 'accepted'").select("cid", "bdate", "gen")
    assert to_multiset(accepted_df) == to_multiset(
        [(' "K1 ', date(2020, 2, 29), None), (None, None, None)]
    )
    rejected_df = parsed_df.filter("outcome = 'rejected'")
    assert to_multiset(
        rejected_df.select("file_name", "line_text", "reason", "column_name")
    ) == to_multiset(
        ("any name.txt", line, *error)
        for line, error in expected_errors.items()
        if error[0]
    )


def test_large_extract_round_trips_through_part_files(spark, at_scale, tmp_path):
    lines = [
        ("big.csv", number, schemas.LOCATIONS, f"K{number},Peru")
        for number in range(1, 100)
    ]
    lines_df = create_literal_df(spark, lines[::-1], schemas.EXTRACT_LINES_SCHEMA)
    extracts.write_extracts(lines_df, str(tmp_path), lines_per_part=7)
    assert len(list(Path(tmp_path, schemas.LOCATIONS).rglob("part-*"))) > 1
    df = extracts.read_extracts(spark, str(tmp_path), schemas.LOCATIONS)
    assert to_multiset(df) == to_multiset(
        (f"K{number}", "Peru") for number in range(2, 100)
    )
