"""Merge duplicate customers into one master record and reassign their sales to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    min_by,
    struct,
    trim,
    unix_date,
)

from starloom.functions.measures import total
from starloom.functions.text import UNKNOWN
from starloom.incremental.customers import ATTRIBUTES
from starloom.operators.joins import lookup, union_all
from starloom.operators.merge import id_range, rewrite_keys
from starloom.schemas import BIGINT, build_schema
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize
from starloom.sources.tables import StagedWrite
from starloom.sources.warehouse import Warehouse

RETIRED_IDS = build_schema(retired_id=BIGINT, survivor_id=BIGINT)

_SURVIVORSHIP_COLUMNS = (*ATTRIBUTES, "cst_create_date")


class MasterCustomers:
    """Deduplicated customers, their sales, and a mapping from retired ids to surviving ids.

    A reassigned sales line retains its original customer id in ``former_cust_id``.
    """

    def __init__(self, warehouse: Warehouse):
        self.customers = warehouse.table("live", "master_customers", id_range("cst_id"))
        self.sales = warehouse.table("live", "master_sales", id_range("sls_cust_id"))
        self.retired = warehouse.table("live", "retired_ids")

    def store(self, clean_customers_df: DataFrame, clean_sales_df: DataFrame) -> None:
        sales_df = clean_sales_df.selectExpr("*", "bigint(NULL) AS former_cust_id")
        self.retired.commit(StagedWrite(RETIRED_IDS))
        run_in_parallel(
            sales_df.sparkSession,
            lambda: self.customers.replace(
                clean_customers_df.select("cst_id", *_SURVIVORSHIP_COLUMNS)
            ),
            lambda: self.sales.replace(sales_df),
        )

    def merge(self, groups_df: DataFrame) -> None:
        """Merge each group from ``mining.identity.resolve_identities`` into its master id.

        Each of the three tables is derived only from its own rows and the groups, so rerunning
        completes an interrupted merge and otherwise leaves all rows unchanged.
        """
        members_df = materialize(
            groups_df.filter("group_size > 1").select("customer_id", "master_id")
        )
        id_map_df = members_df.filter("customer_id != master_id")
        run_in_parallel(
            groups_df.sparkSession,
            lambda: self._retire(id_map_df),
            lambda: self._move_sales(id_map_df.toDF("sls_cust_id", "master_id")),
            lambda: self._collapse(members_df.toDF("cst_id", "master_id")),
        )

    def read(self) -> DataFrame:
        """Return each customer with revenue and counts of accounts, lines and reassigned lines."""
        sales_df = self.sales.read().selectExpr(
            "*", "sls_cust_id AS cst_id", "1 AS line"
        )
        retired_df = self.retired.read().withColumnRenamed("survivor_id", "cst_id")
        agg_exprs = {
            "accounts": count("retired_id") + 1,
            "line_count": count("line"),
            "moved_lines": count("former_cust_id"),
            "revenue": total("sls_sales"),
        }
        totals_df = (
            union_all([sales_df, retired_df]).groupBy("cst_id").agg(*agg_exprs.values())
        )
        customers_df = self.customers.read().join(
            totals_df.toDF("cst_id", *agg_exprs), "cst_id", "left"
        )
        return customers_df.fillna(dict.fromkeys(agg_exprs, 0) | {"accounts": 1})

    def _retire(self, id_map_df: DataFrame) -> None:
        """Record retired ids, remapping existing entries whose survivor is now also retired."""
        survivor_map_df = id_map_df.toDF("survivor_id", "master_id")
        existing_df = lookup(
            self.retired.read(), survivor_map_df, "survivor_id", unique=True
        )
        combined_df = id_map_df.union(
            existing_df.select("retired_id", coalesce("master_id", "survivor_id"))
        )
        resolved_df = combined_df.groupBy("customer_id").agg(F.min("master_id"))
        self.retired.replace(resolved_df.toDF(*RETIRED_IDS.names))

    def _move_sales(self, id_map_df: DataFrame) -> None:
        def remap_customer_ids(sales_df: DataFrame) -> DataFrame:
            original_id = coalesce("former_cust_id", "sls_cust_id")
            joined_df = lookup(sales_df, id_map_df, "sls_cust_id", unique=True)
            return joined_df.withColumns(
                {"former_cust_id": original_id, "sls_cust_id": col("master_id")}
            )

        rewrite_keys(self.sales, col("sls_cust_id"), id_map_df, remap_customer_ids)

    def _collapse(self, members_df: DataFrame) -> None:
        def build_master_records(customers_df: DataFrame) -> DataFrame:
            by_master_id = lookup(
                customers_df, members_df, "cst_id", unique=True
            ).groupBy("master_id")
            return by_master_id.agg(
                *map(_latest_known_value, _SURVIVORSHIP_COLUMNS)
            ).toDF("cst_id", *_SURVIVORSHIP_COLUMNS)

        rewrite_keys(self.customers, col("cst_id"), members_df, build_master_records)


def _latest_known_value(column: str) -> Column:
    """Aggregate to the latest non-missing value, falling back to the latest record's value.

    Records with a null create date are treated as oldest. Ties are broken by the lowest id.
    """
    text = col(column).cast("string")
    is_missing = text.isNull() | (trim(text) == "") | (text == UNKNOWN)
    sort_key = struct(
        is_missing, isnull("cst_create_date"), -unix_date("cst_create_date"), "cst_id"
    )
    return min_by(column, sort_key)
