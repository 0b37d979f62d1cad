"""End-to-end load tests covering reruns, failures, restarts, the audit log and the CLI."""

from datetime import datetime
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from starloom import cli, schemas
from starloom.inspection import storage
from starloom.plans import queries
from starloom.plans.audit import LoadError, LoadRun
from starloom.plans.bronze import load_bronze, rejects_table
from starloom.quality import quarantine
from starloom.reports.queries import revenue_by_country_category_year
from tests.support import to_multiset, write_files, write_snapshot

AS_OF = datetime(2025, 1, 1)

# Synthetic source extracts with one malformed sales line.
SOURCE_FILES = {
    "crm_cust_info.csv": "header\n1,K1, Ana ,Old,S,F,2020-01-01\n1,K1, Ana ,Lind,m,,2021-01-01\n",
    "crm_prd_info.csv": "header\n7,AA-BB-P1,Tent,5,R ,2020-01-01,\n8,AA-BB-P1,Tent,,R ,2021-01-01,",
    "crm_sales_details_1.csv": "header\nSO1,p1,1,20240105,0,20241301,,2,10\nbroken\n",
    "crm_sales_details_2.csv": "header\nSO2,P9,2,20240106,20240107,20240108,7,1,7\n",
    "erp_cust_az12.csv": "header\nNASK1,1980-05-05,female\n",
    "erp_loc_a101.csv": "header\nK-1,DE\n",
    "erp_px_cat_g1v2.csv": "header\nAA_BB,Shelter,Tents,No\n",
}
STAR_COLUMNS = (
    "sales_order_number",
    "last_name",
    "gender",
    "country",
    "product_id",
    "sale_amt",
)
STAR_ROWS = [
    ("SO1", "Lind", "Female", "Germany", 8, 20),
    ("SO2", None, None, None, None, 7),
]


@pytest.fixture
def source(tmp_path):
    return write_files(tmp_path / "source", SOURCE_FILES)


def get_step_statuses(run):
    return [
        row.status for row in run.audit().filter("step > 0").orderBy("step").collect()
    ]


def test_load_fails_above_max_rejects_and_rerun_completes(warehouse, source, tmp_path):
    load_bronze(warehouse, source)
    bad_source = {
        "crm_sales_details_b.csv": "x\n" * 12,
        "crm_sales_details_a.csv": "x\n" * 11,
    }
    bad_source = write_files(tmp_path / "worse", bad_source)

    run = LoadRun(warehouse)
    with pytest.raises(LoadError, match="crm_sales_details_b.csv has 11 bad lines"):
        load_bronze(warehouse, bad_source, run=run)
    assert get_step_statuses(run) == [
        "loaded",
        "loaded",
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert [warehouse.read("bronze", t).count() for t in schemas.TABLES] == [
        0,
        0,
        2,
        1,
        1,
        1,
    ]
    assert rejects_table(warehouse).read().count() == 21

    load_bronze(warehouse, bad_source, max_rejects=11)
    assert [warehouse.read("bronze", t).count() for t in schemas.TABLES] == [0] * 6


def test_missing_source_folder_does_not_truncate_tables(
    spark, warehouse, awkward, tmp_path
):
    row_count = warehouse.replace("bronze", schemas.CUSTOMERS, awkward.bronze.customers)
    with pytest.raises(LoadError):
        load_bronze(warehouse, str(tmp_path / "nowhere"))
    assert warehouse.bronze.customers.count() == row_count


def test_load_fails_on_files_not_mapped_to_a_table(warehouse, source, tmp_path, capsys):
    def get_row_counts():
        return [warehouse.read("bronze", table).count() for table in schemas.TABLES]

    def run_load(*options):
        return cli.main(
            [
                "bronze",
                warehouse.root,
                renamed_source,
                "--prefix",
                warehouse.prefix,
                *options,
            ]
        )

    load_bronze(warehouse, source)
    files = {
        "crm/items.csv": SOURCE_FILES["crm_prd_info.csv"],
        "PLACES_1.csv": "header\nK,DE\nL,US",
    }
    renamed_source = write_files(
        tmp_path / "re named", files | {"_SUCCESS": "", "crm/.hidden": "x"}
    )
    product_args = ("--file", schemas.PRODUCTS, "crm/items.csv")
    assert run_load() == run_load(*product_args) == 1
    assert (
        "PLACES_1.csv is one of 1 files that no table claims" in capsys.readouterr().err
    )
    assert run_load("--file", schemas.SALES, "orders*.csv", "--ignore-other-files") == 1
    assert "Nothing matches" in capsys.readouterr().err
    assert get_row_counts() == [2, 2, 2, 1, 1, 1]

    assert (
        run_load(
            *product_args, "--file", schemas.LOCATIONS, f"{renamed_source}/PLACES_*.csv"
        )
        == 0
    )
    assert get_row_counts() == [0, 2, 0, 0, 2, 0]
    assert run_load(*product_args, "--ignore-other-files") == 0
    assert get_row_counts() == [0, 2, 0, 0, 0, 0]


def test_failed_write_cancels_remaining_tables(spark, warehouse):
    long_running_df = spark.range(0, 10**15, 1, 2).filter("xxhash64(id) = 0")
    writes = {
        "first": mock.Mock(side_effect=OSError("disk full")),
        "second": lambda: warehouse.prepare("ops", "second", long_running_df),
    }
    run = LoadRun(warehouse)
    with pytest.raises(LoadError, match="disk full"):
        run.load_layer("ops", writes)
    assert get_step_statuses(run) == ["failed", "skipped"]


def test_created_tables_match_input_schemas(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.create_layer_tables(spark, str(tmp_path))
    folder = write_snapshot(tmp_path)
    extended_table = pa.table({"CID": ["K1"], "cntry": ["DE"], "region": [7]})
    pq.write_table(extended_table, f"{folder}/{schemas.LOCATIONS}.parquet")
    metadata_df = queries.create_layer_tables(spark, folder).filter(
        f"layer = 'bronze' AND table_name = '{schemas.LOCATIONS}'"
    )
    expected = [("cid", "string", 0), ("cntry", "string", 0), ("region", "bigint", 0)]
    assert to_multiset(
        metadata_df.select("column_name", "data_type", "row_count")
    ) == to_multiset(expected)


def test_trial_loads_report_durations_and_messages(spark, awkward, awkward_dir):
    expected_count = (
        awkward.bronze.demographics.count() + awkward.bronze.locations.count()
    )
    summary = (
        storage.erp_load_durations(spark, awkward_dir)
        .filter("table_name = 'all'")
        .first()
    )
    assert summary.rows_written == expected_count
    assert (
        abs(
            (summary.ended_at - summary.started_at).total_seconds()
            - summary.duration_seconds
        )
        < 1
    )
    for row in storage.erp_load_messages(spark, awkward_dir).collect():
        assert row.message == f"Load Duration: {row.duration_seconds} seconds"


def test_quarantine_splits_sales_and_is_idempotent(warehouse, awkward):
    for _ in range(2):
        quarantine.validate_and_quarantine_sales(warehouse, awkward.silver)
    accepted = to_multiset(warehouse.read("quality", quarantine.ACCEPTED))
    quarantined = to_multiset(
        warehouse.read("quality", quarantine.QUARANTINED).drop("reasons")
    )
    assert (
        accepted
        and quarantined
        and accepted + quarantined == to_multiset(awkward.silver.sales)
    )


def test_cli_loads_checks_and_reports(spark, warehouse, source, tmp_path, capsys):
    def run_cli(command, *args):
        return cli.main([command, warehouse.root, *args, "--prefix", warehouse.prefix])

    assert run_cli("load", source, "--max-rejects", "0") == 1
    assert "has 1 bad lines" in capsys.readouterr().err
    assert run_cli("load", source, "--as-of", "2025-01-01") == 0
    assert run_cli("check") == 1
    assert (
        run_cli(
            "sql",
            f"FROM {warehouse.name('quality', 'check_non_negative')} SELECT prd_key",
        )
        == 0
    )
    assert "AA-BB-P1" in capsys.readouterr().out

    report_path = str(tmp_path / "report")
    cli.main(
        [
            "query",
            "revenue_by_country_category_year",
            warehouse.root,
            "--output",
            report_path,
        ]
    )
    expected = [
        ("GERMANY", "SHELTER", 2024, 1, 1, 2, 20),
        (None, None, 2024, 1, 1, 1, 7),
    ]
    assert to_multiset(spark.read.parquet(report_path)) == to_multiset(expected)

    cli.main(
        [
            "query",
            "demand_forecast",
            warehouse.root,
            "--cutoff",
            "2024-01-08",
            "--rows",
            "1",
        ]
    )
    assert "|2024-01-08|" in capsys.readouterr().out
