"""Inspection queries for the individual transformation steps on the sales lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, length, nullifzero, rtrim, when

from starloom.functions import measures
from starloom.functions.dates import parse_int_date
from starloom.operators.profiling import value_counts
from starloom.plans.gold import SALES_COLUMN_MAPPING
from starloom.plans.silver import SALES_DATES, SALES_MEASURES
from starloom.plans.snapshot import Snapshot

LINE_KEY_COLUMNS = ("sls_ord_num", "sls_prd_key")


def sales_in_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned pass-through columns, renamed to match the fact table."""
    sales = Snapshot(spark, data_dir).silver.sales
    return sales.select(*SALES_COLUMN_MAPPING).withColumnsRenamed(SALES_COLUMN_MAPPING)


def sales_key_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched natural keys and their surrogate keys for each fact row."""
    return Snapshot(spark, data_dir).star.sales(
        "sales_order_number",
        "product_number",
        "product_key",
        "customer_id",
        "customer_key",
    )


def parsed_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three integer-encoded dates of each sales line."""
    dates = [
        parse_int_date(column).alias(SALES_COLUMN_MAPPING[column])
        for column in SALES_DATES
    ]
    return Snapshot(spark, data_dir).bronze.sales.select(*LINE_KEY_COLUMNS, *dates)


def order_date_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct integer-encoded order date with its row count and parsed date."""
    counts = value_counts(Snapshot(spark, data_dir).bronze.sales, "sls_order_dt")
    return counts.withColumn("order_date", parse_int_date("sls_order_dt"))


def sales_field_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by product key length and raw order date length, ignoring trailing spaces."""
    lengths = [
        length(rtrim(col(column).cast("string"))).alias(name)
        for column, name in (
            ("sls_prd_key", "key_length"),
            ("sls_order_dt", "date_length"),
        )
    ]
    sales = Snapshot(spark, data_dir).bronze.sales
    return sales.groupBy(*lengths).agg(count("*").alias("line_count"))


def due_dates_without_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's integer-encoded due date, replacing the placeholder 0 with null."""
    due_date = nullifzero("sls_due_dt").alias("sls_due_dt")
    return Snapshot(spark, data_dir).bronze.sales.select(*LINE_KEY_COLUMNS, due_date)


def shipping_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned line a shipping state using the first matching date condition."""
    order_date, ship_date, due_date = map(col, SALES_DATES)
    state = (
        when(ship_date.isNull(), "not shipped")
        .when(ship_date < order_date, "shipped before order")
        .when(ship_date > due_date, "late")
        .when(ship_date <= due_date, "in time")
        .otherwise("unknown")
    )
    return Snapshot(spark, data_dir).silver.sales.select(
        *LINE_KEY_COLUMNS, state.alias("shipping_state")
    )


def late_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines shipped after their due date, with the number of days late."""
    sales = Snapshot(spark, data_dir).silver.sales
    with_days_late = sales.select(
        "*", datediff("sls_ship_dt", "sls_due_dt").alias("days_late")
    )
    return with_days_late.filter("days_late > 0")


def raw_lines_with_wrong_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with non-positive or inconsistent measures. Nulls alone do not qualify."""
    amount, quantity, price = map(measures.wide, SALES_MEASURES)
    is_invalid = (
        (amount <= 0) | (quantity <= 0) | (price <= 0) | (amount != quantity * price)
    )
    return Snapshot(spark, data_dir).bronze.sales.filter(is_invalid)


def sorted_unrepaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines whose measures are still invalid.

    Rows are sorted by amount, quantity and price, nulls first.
    """
    sales = Snapshot(spark, data_dir).silver.sales
    invalid_sales = sales.filter(measures.has_invalid_measures(*SALES_MEASURES))
    return invalid_sales.select(*SALES_MEASURES, *LINE_KEY_COLUMNS).orderBy(
        *SALES_MEASURES
    )


def unsigned_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw prices with the absolute price used to validate the amount."""
    abs_price = F.abs(measures.wide("sls_price")).alias("unsigned_price")
    return Snapshot(spark, data_dir).bronze.sales.select(
        *LINE_KEY_COLUMNS, "sls_price", abs_price
    )


def extended_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw measures with the extended price (quantity * price)."""
    extended_price = measures.wide("sls_quantity") * measures.wide("sls_price")
    return _read_raw_measures(spark, data_dir).withColumn(
        "extended_price", extended_price
    )


def implied_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw measures with the unit price from integer division of amount by quantity."""
    implied_price = measures.safe_int_divide("sls_sales", "sls_quantity")
    return _read_raw_measures(spark, data_dir).withColumn(
        "implied_price", implied_price
    )


def repaired_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw measures with the repaired amount that the load writes."""
    repaired_amount = measures.repair_amount(*SALES_MEASURES)
    return _read_raw_measures(spark, data_dir).withColumn(
        "repaired_amount", repaired_amount
    )


def repaired_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw measures with the repaired price that the load writes."""
    repaired_price = measures.repair_price(*SALES_MEASURES)
    return _read_raw_measures(spark, data_dir).withColumn(
        "repaired_price", repaired_price
    )


def _read_raw_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).bronze.sales.select(
        *LINE_KEY_COLUMNS, *SALES_MEASURES
    )
