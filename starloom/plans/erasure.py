"""Erase customers past their retention period. Their sales are kept with a null customer ID."""

import dataclasses
from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, expr, lit, when

from starloom import schemas
from starloom.functions.text import match_key, strip_prefix, remove_hyphens
from starloom.operators.joins import (
    MAX_BLOOM_KEYS,
    mark_bloom_matches,
    mark_matches,
    split_by_match,
    union_all,
)
from starloom.operators.sizing import fits_broadcast
from starloom.plans.audit import LoadRun, CommitFn
from starloom.plans.bronze import read_with_origin
from starloom.plans.loads import load_silver
from starloom.plans.silver import LEGACY_CUSTOMER_PREFIX, clean_sales
from starloom.schemas import BIGINT, DATE, INT, build_schema
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.tables import StagedWrite, Table, TableVersion
from starloom.sources.warehouse import LOADED_LAYERS, Layer, Warehouse

ERASURE_LOG_SCHEMA = build_schema(cst_id=BIGINT, erasure_no=INT, cutoff=DATE)

# Commit customers last: a rerun needs them to determine which ERP rows to delete.
_PII_TABLES = (
    schemas.DEMOGRAPHICS,
    schemas.LOCATIONS,
    schemas.SALES,
    schemas.CUSTOMERS,
)


def erasure_log_table(warehouse: Warehouse) -> Table:
    """Return the table that logs erased customer IDs and the cutoff applied to each."""
    return warehouse.table("ops", "erased_customers")


def erase_inactive_customer_data(
    warehouse: Warehouse, cutoff: date, as_of: datetime | None = None
) -> list[str]:
    """Erase customers last active before ``cutoff`` from bronze, silver and gold.

    IDs are logged first, so a rerun completes an interrupted erasure. Silver and gold are rebuilt
    from the remaining bronze data; as after any load, merged feeds must be reapplied.
    Tables outside the three layers, such as the rejects table, are not scanned.

    Superseded files are deleted if this application wrote them. The folders of any others are
    returned, and the erasure is only complete once the warehouse operator has deleted those.
    """
    erasure_log = erasure_log_table(warehouse)
    erasure_log.create(ERASURE_LOG_SCHEMA)
    erasure_no = erasure_log.version().progress.get("finished", 0) + 1

    def read_pending_ids() -> DataFrame:
        return (
            erasure_log.read().filter(col("erasure_no") == erasure_no).select("cst_id")
        )

    with scratch_scope(warehouse.spark):
        synced_tables = [
            t for t in (schemas.CUSTOMERS, schemas.SALES) if _is_in_sync(warehouse, t)
        ]
        inactive_df = find_inactive_customer_ids(
            warehouse.bronze, warehouse.silver, cutoff, synced_tables
        )
        entries_df = inactive_df.join(read_pending_ids(), "cst_id", "anti").select(
            "*", lit(erasure_no), lit(cutoff)
        )
        staged = erasure_log.stage(entries_df.toDF(*ERASURE_LOG_SCHEMA.names))
        if staged.row_count:
            erasure_log.commit(staged, replacing=())
        if not read_pending_ids().isEmpty():
            run = _erase_from_bronze(warehouse, materialize(read_pending_ids()))
            load_silver(warehouse, as_of, resume=True, run=run)
            erasure_log.commit(
                StagedWrite(ERASURE_LOG_SCHEMA), (), {"finished": erasure_no}
            )

    pii_tables = [
        warehouse.table(layer, name) for layer in LOADED_LAYERS for name in _PII_TABLES
    ]
    return warehouse.remove_unused(
        pii_tables + [warehouse.table("gold", t) for t in schemas.GOLD]
    )


def find_inactive_customer_ids(
    bronze: Layer, silver: Layer, cutoff: date, synced_tables: Collection[str] = ()
) -> DataFrame:
    """Return each bronze ``cst_id`` whose latest record or order is dated before ``cutoff``.

    IDs with no dates are not considered inactive. Both layers are read, since bronze may have a
    newer load and silver may have merged feeds. ``synced_tables`` are read from one layer only.
    """
    customer_exprs = ("cst_id", "cst_create_date AS day")
    order_exprs = ("sls_cust_id AS cst_id", "sls_order_dt AS day")
    sources = [
        bronze.customers.selectExpr(*customer_exprs, "true AS on_record"),
        silver.sales.selectExpr(*order_exprs),
    ]
    if schemas.CUSTOMERS not in synced_tables:
        sources.append(silver.customers.selectExpr(*customer_exprs))
    if schemas.SALES not in synced_tables:
        sources.append(clean_sales(bronze.sales).selectExpr(*order_exprs))
    activity_df = union_all(sources)
    is_inactive = (bool_or("on_record") & (F.max("day") < lit(cutoff))).alias("lapsed")
    status_df = (
        activity_df.filter("cst_id IS NOT NULL").groupBy("cst_id").agg(is_inactive)
    )
    return status_df.filter("lapsed").select("cst_id")


def find_exclusive_customer_numbers(
    raw_customers_df: DataFrame, ids_df: DataFrame
) -> DataFrame:
    """Return the customer numbers used only by IDs in ``ids_df``, as normalized join keys."""
    keys_df = raw_customers_df.select(
        "cst_id", match_key("cst_key").alias("number")
    ).dropna()
    flagged_df = mark_matches(keys_df, col("cst_id"), ids_df, "erased")
    numbers_df = flagged_df.groupBy("number").agg(bool_and("erased").alias("released"))
    return numbers_df.filter("released").select("number")


def _is_in_sync(warehouse: Warehouse, name: str) -> bool:
    """Return whether a silver table is known to hold only a load of the current bronze data."""
    bronze = warehouse.table("bronze", name)
    silver = warehouse.table("silver", name)
    bronze_version = bronze.version()
    silver_version = silver.version()
    # Appends inherit the load's progress marker; external files can change without a new version.
    return (
        silver_version.progress == {"bronze": bronze_version.number}
        and silver.version(silver_version.number - 1).progress
        != silver_version.progress
        and all(path.startswith(f"{bronze.path}/") for path in bronze_version.paths())
    )


def _erase_from_bronze(warehouse: Warehouse, ids_df: DataFrame) -> LoadRun:
    bronze = Layer(partial(read_with_origin, warehouse))
    exclusive_numbers_df = materialize(
        find_exclusive_customer_numbers(bronze.customers, ids_df)
    )

    def exclude_erased_numbers(df: DataFrame, customer_number: Column) -> DataFrame:
        return split_by_match(df, match_key(customer_number), exclusive_numbers_df)[1]

    _, retained_customers_df = split_by_match(bronze.customers, col("cst_id"), ids_df)
    unprefixed_cid = strip_prefix("cid", LEGACY_CUSTOMER_PREFIX)
    retained_dfs = {
        schemas.DEMOGRAPHICS: exclude_erased_numbers(
            bronze.demographics, unprefixed_cid
        ),
        schemas.LOCATIONS: exclude_erased_numbers(
            bronze.locations, remove_hyphens("cid")
        ),
        schemas.CUSTOMERS: exclude_erased_numbers(
            retained_customers_df, expr("if(cst_id IS NULL, cst_key, NULL)")
        ),
    }

    def stage_table(name: str) -> CommitFn:
        table = warehouse.table("bronze", name)
        current_version = table.version()
        if name == schemas.SALES:
            staged = _stage_anonymized(table, bronze.sales, ids_df)
        else:
            staged = table.stage(retained_dfs[name])
        staged = dataclasses.replace(staged, schema=current_version.schema)
        return partial(
            warehouse.switch, "bronze", name, staged, current_version.progress
        )

    run = LoadRun(warehouse)
    run.load_layer("bronze", {name: partial(stage_table, name) for name in _PII_TABLES})
    return run


def _stage_anonymized(
    table: Table, sales_df: DataFrame, ids_df: DataFrame
) -> StagedWrite:
    """Stage all of ``sales_df``, setting customer IDs found in ``ids_df`` to null.

    If the IDs are too large to broadcast but fit a Bloom filter, one pass separates definite
    non-matches from candidate matches. Only the candidates are joined; their intermediate folder
    is left unreferenced for later cleanup.
    """
    customer_id = col("sls_cust_id")
    schema = sales_df.schema

    def anonymize_and_stage(df: DataFrame) -> StagedWrite:
        flagged_df = mark_matches(df, customer_id, ids_df, "erased")
        anonymized_df = flagged_df.withColumn(
            "sls_cust_id", when(~col("erased"), customer_id)
        )
        return table.stage(anonymized_df.drop("erased"))

    if fits_broadcast(ids_df) or ids_df.count() > MAX_BLOOM_KEYS:
        return anonymize_and_stage(sales_df)
    bloom_flagged_df = mark_bloom_matches(sales_df, customer_id, ids_df, "likely")
    split_key = expr("if(likely, 'aside', 'kept')")
    splits = table.stage_split(
        bloom_flagged_df, split_key, {"kept": schema, "aside": schema}, partition="kept"
    )
    unchanged = splits["kept"]
    candidate_folders = {"aside": list(splits["aside"].folders.values())}
    joined = anonymize_and_stage(
        table.read(version=TableVersion(schema=schema, folders=candidate_folders))
    )
    return StagedWrite(
        schema,
        unchanged.folders | joined.folders,
        unchanged.row_count + joined.row_count,
    )
