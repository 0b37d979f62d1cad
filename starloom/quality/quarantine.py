"""Validate sales lines before reporting and quarantine invalid ones with their failure reasons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from starloom.functions.dates import is_after_any
from starloom.functions.measures import has_invalid_measures
from starloom.functions.text import match_key, concat_true_condition_names
from starloom.operators.joins import mark_orphan_keys
from starloom.plans.gold import get_known_customer_ids, get_known_product_numbers
from starloom.plans.silver import SALES_DATES, SALES_MEASURES
from starloom.sources.warehouse import Layer, Warehouse

ACCEPTED = "accepted_sales"
QUARANTINED = "quarantined_sales"


def add_quarantine_reasons(silver: Layer) -> DataFrame:
    """Return all silver sales lines with a ``reasons`` column listing the rules each one fails."""
    lines = mark_orphan_keys(
        silver.sales,
        no_product=(match_key("sls_prd_key"), get_known_product_numbers(silver)),
        no_customer=(col("sls_cust_id"), get_known_customer_ids(silver)),
    )
    reasons = concat_true_condition_names(
        {
            "no_order_date": isnull("sls_order_dt"),
            "date_order": is_after_any(*SALES_DATES),
            "measures": has_invalid_measures(*SALES_MEASURES),
            "no_product": col("no_product"),
            "no_customer": col("no_customer"),
        }
    )
    return lines.select(*silver.sales.columns, reasons.alias("reasons"))


def validate_and_quarantine_sales(warehouse: Warehouse, silver: Layer) -> None:
    """Overwrite ``quality.accepted_sales`` and ``quality.quarantined_sales`` in one pass."""
    checked_sales = add_quarantine_reasons(silver)
    target_table = when(col("reasons") == "", ACCEPTED).otherwise(QUARANTINED)
    schemas = {ACCEPTED: silver.sales.schema, QUARANTINED: checked_sales.schema}
    staged = warehouse.table("quality", ACCEPTED).stage_split(
        checked_sales, target_table, schemas
    )
    for table, staged_data in staged.items():
        warehouse.switch("quality", table, staged_data)
