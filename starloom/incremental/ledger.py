"""A change ledger of the items added, changed or removed in each version of an order."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from starloom import schemas
from starloom.functions.dates import month_label, timestamp_ntz_literal
from starloom.functions.measures import total
from starloom.functions.text import match_key
from starloom.operators.joins import lookup, split_by_match
from starloom.operators.merge import rewrite_keys
from starloom.operators.ordering import add_lead_value
from starloom.plans.silver import clean_sales
from starloom.schemas import BIGINT, DATE, TEXT, TIMESTAMP, build_schema
from starloom.sources.key_index import KeyIndex
from starloom.sources.scratch import materialize
from starloom.sources.tables import StagedWrite
from starloom.sources.warehouse import Warehouse

LEDGER = build_schema(
    order_number=TEXT,
    received_at=TIMESTAMP,
    product_number=TEXT,
    order_date=DATE,
    change_kind=TEXT,
    line_change=BIGINT,
    quantity_change=BIGINT,
    amount_change=BIGINT,
)

_ITEM_KEY_COLUMNS = ("order_number", "product_number", "order_date")
_MEASURES = ("line_count", "quantity", "amount")
_DELTA_COLUMNS = ("line_change", "quantity_change", "amount_change")


class SalesLedger:
    """One entry per changed item per order version. An item groups lines by product and date.

    The lines of every version are also retained, because a late-arriving version changes the
    entries of the next one. Lines without an order number are excluded.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("live", "sales_ledger", month_label("received_at"))
        self._lines = warehouse.table("live", "ledger_lines", month_label("order_date"))
        self._index = KeyIndex(warehouse, self.table, col("order_number"))
        self._line_index = KeyIndex(warehouse, self._lines, col("order_number"))

    def store(self, clean_sales_df: DataFrame) -> None:
        """Initialize an empty ledger, using the given lines as the orders' initial versions."""
        self.table.commit(StagedWrite(LEDGER))
        self._lines.replace(
            _to_ledger_lines(
                clean_sales_df.selectExpr("*", *schemas.NULL_RECEIPT_EXPRS)
            )
        )
        self._line_index.build()

    def merge(self, updates_df: DataFrame) -> None:
        """Merge possibly duplicate or out-of-order feed lines, recomputing only affected orders."""
        order_key = col("order_number")
        incoming_df = materialize(_to_ledger_lines(clean_sales(updates_df)).distinct())
        candidates_df = self._lines.read(self._line_index.partitions_with(incoming_df))
        affected_orders_df = materialize(incoming_df.select(order_key).distinct())
        existing_df = materialize(
            split_by_match(candidates_df, order_key, affected_orders_df)[0]
        )
        new_df = materialize(
            incoming_df.subtract(existing_df.filter("update_id IS NOT NULL").distinct())
        )

        entries_df = compute_order_changes(existing_df.unionByName(new_df))
        self._line_index.add(new_df)
        self._lines.append(new_df)
        rewrite_keys(
            self.table,
            order_key,
            affected_orders_df,
            lambda _old_df: entries_df,
            index=self._index,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def as_known_at(self, as_of: datetime) -> DataFrame:
        """Return each item's line count, quantity and amount from data received up to ``as_of``."""
        initial_df = self._lines.read().filter("received_at IS NULL")
        entries_df = self.read().filter(
            col("received_at") <= timestamp_ntz_literal(as_of)
        )
        combined_df = initial_df.selectExpr(
            *_ITEM_KEY_COLUMNS, "1L AS line_count", "quantity", "amount"
        ).union(entries_df.select(*_ITEM_KEY_COLUMNS, *_DELTA_COLUMNS))
        items_df = combined_df.groupBy(*_ITEM_KEY_COLUMNS).agg(
            *(total(name).alias(name) for name in _MEASURES)
        )
        return items_df.filter("line_count > 0")


def compute_order_changes(lines_df: DataFrame) -> DataFrame:
    """Compute ledger entries for complete orders, whose initial lines have a null ``received_at``.

    Each item gets a positive posting when its version arrives and a reversal when the next one
    does. Summing the postings diffs consecutive versions without moving a whole order to one task.
    """
    # The initial version has a null timestamp, so derive a non-null join key.
    version_key = expr("coalesce(string(received_at), 'opening') AS state")
    agg_exprs = [count("*"), total("quantity"), total("amount")]
    items_df = materialize(
        lines_df.groupBy(*_ITEM_KEY_COLUMNS, "received_at")
        .agg(*agg_exprs)
        .toDF(*_ITEM_KEY_COLUMNS, "received_at", *_MEASURES)
    )
    versions_df = materialize(
        items_df.select("order_number", "received_at", version_key).distinct()
    )
    end_times_df = add_lead_value(
        versions_df, ["order_number"], ["received_at"], "received_at", "replaced_at"
    )
    end_times_df = end_times_df.filter("replaced_at IS NOT NULL").drop("received_at")
    item_versions_df = lookup(
        items_df.select("*", version_key),
        end_times_df,
        ["order_number", "state"],
        unique=True,
    )
    postings_expr = "stack(2, received_at, 1, replaced_at, -1) AS (booked_at, sign)"
    change_kind_expr = (
        "CASE sum(sign) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' ELSE 'changed' END"
    )
    delta_exprs = [
        expr(f"sum(sign * {measure}) AS {name}")
        for measure, name in zip(_MEASURES, _DELTA_COLUMNS)
    ]
    return (
        item_versions_df.selectExpr(*_ITEM_KEY_COLUMNS, *_MEASURES, postings_expr)
        .filter("booked_at IS NOT NULL")
        .groupBy(*_ITEM_KEY_COLUMNS, col("booked_at").alias("received_at"))
        .agg(expr(change_kind_expr).alias("change_kind"), *delta_exprs)
        .filter(" OR ".join(f"{name} != 0" for name in _DELTA_COLUMNS))
        .select(*LEDGER.names)
    )


def _to_ledger_lines(clean_sales_df: DataFrame) -> DataFrame:
    return clean_sales_df.filter("sls_ord_num IS NOT NULL").select(
        match_key("sls_ord_num").alias("order_number"),
        match_key("sls_prd_key").alias("product_number"),
        col("sls_order_dt").alias("order_date"),
        col("sls_quantity").alias("quantity"),
        col("sls_sales").alias("amount"),
        *schemas.RECEIPT_SCHEMA.names,
    )
