"""Stable surrogate keys, and key backfill for sales with late-arriving customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starloom.operators.joins import lookup
from starloom.operators.ordering import add_row_numbers
from starloom.schemas import BIGINT, TIMESTAMP, build_schema
from starloom.sources.warehouse import Warehouse

KEY_MAP = build_schema(
    customer_id=BIGINT, customer_key=BIGINT, first_received_at=TIMESTAMP
)

_PENDING = "waiting"


class CustomerKeys:
    """An append-only map from customer id to surrogate key. Assigned keys never change."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("live", "customer_keys")
        self.table.create(KEY_MAP)

    def store(self, customers_df: DataFrame) -> None:
        """Assign keys to the new customer ids in a full load, in ascending id order."""
        self.merge(
            customers_df.selectExpr(
                "cst_id", "CAST(NULL AS timestamp_ntz) AS received_at"
            )
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Assign the next available keys to new customer ids, in arrival order."""
        existing_df = self.read()
        (max_key,) = existing_df.selectExpr("zeroifnull(max(customer_key))").first()
        new_customers_df = (
            updates_df.filter("cst_id IS NOT NULL")
            .groupBy(col("cst_id").alias("customer_id"))
            .agg(F.min("received_at").alias("first_received_at"))
            .join(existing_df, "customer_id", "anti")
        )
        sort_cols = ["first_received_at", "customer_id"]
        new_keys_df = add_row_numbers(
            new_customers_df, sort_cols, "customer_key", start=max_key + 1
        )
        self.table.append(new_keys_df.select(*KEY_MAP.names))

    def read(self) -> DataFrame:
        return self.table.read()


class KeyedSales:
    """Cleaned sales lines with their stable customer surrogate key.

    Lines whose customer has not arrived yet are stored in a separate partition. Backfilling keys
    reads and rewrites only that partition, regardless of the table's size.
    """

    def __init__(self, warehouse: Warehouse):
        is_pending = "customer_key IS NULL AND sls_cust_id IS NOT NULL"
        partition = expr(f"if({is_pending}, '{_PENDING}', 'settled')")
        self.table = warehouse.table("live", "keyed_sales", partition, gather=False)

    def store(self, clean_sales_df: DataFrame, keys_df: DataFrame) -> None:
        self.table.replace(_with_customer_keys(clean_sales_df, keys_df))

    def resolve(self, keys_df: DataFrame) -> None:
        """Backfill pending sales lines with newly assigned customer keys."""
        pending_df = self.table.read([_PENDING]).drop(
            "customer_key", "first_received_at"
        )
        self.table.replace(_with_customer_keys(pending_df, keys_df), [_PENDING])

    def read(self) -> DataFrame:
        return self.table.read()

    def late_lines(self) -> DataFrame:
        """Return lines whose customer arrived via the feed, with the days from order to arrival."""
        return (
            self.read()
            .filter("first_received_at IS NOT NULL")
            .selectExpr(
                *(
                    "sls_ord_num",
                    "sls_prd_key",
                    "sls_cust_id",
                    "sls_order_dt",
                    "sls_sales",
                ),
                "customer_key",
                "datediff(date(first_received_at), sls_order_dt) AS days_waited",
            )
        )


def _with_customer_keys(sales_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return lookup(
        sales_df, keys_df.withColumnRenamed("customer_id", "sls_cust_id"), "sls_cust_id"
    )
