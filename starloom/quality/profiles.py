"""Profile the bronze tables and preview the effect of the cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from starloom import schemas
from starloom.functions.measures import has_invalid_measures, repair_amount, total
from starloom.functions.text import match_key
from starloom.operators.joins import lookup, union_all
from starloom.operators.ordering import add_running_totals
from starloom.operators.profiling import value_counts
from starloom.operators.versions import latest_first_order
from starloom.plans import silver
from starloom.sources.warehouse import Layer


def profile_coded_values(bronze: Layer) -> DataFrame:
    """Return each distinct raw value in the coded columns with its row count and cleaned value."""
    customer_rules = silver.customer_cleaning_rules()
    coded_columns = [
        (schemas.PRODUCTS, "prd_line", silver.product_line()),
        (
            schemas.CUSTOMERS,
            "cst_material_status",
            customer_rules["cst_material_status"],
        ),
        (schemas.CUSTOMERS, "cst_gender", customer_rules["cst_gender"]),
        (schemas.DEMOGRAPHICS, "gen", silver.erp_gender()),
        (schemas.LOCATIONS, "cntry", silver.country()),
        (schemas.CATEGORIES, "maintenance", col("maintenance")),
    ]
    return union_all(
        value_counts(bronze[table], column)
        .select(lit(table), lit(column), column, "row_count", rule)
        .toDF("table_name", "column_name", "raw_value", "row_count", "silver_value")
        for table, column, rule in coded_columns
    )


def find_duplicate_customer_records(raw_customers: DataFrame) -> DataFrame:
    """Return all records with a duplicate id, ranked in ``flag``. Deduplication keeps rank 1."""
    duplicate_ids = raw_customers.groupBy("cst_id").count().filter("count > 1")
    records = (
        lookup(raw_customers, duplicate_ids, "cst_id")
        .filter("count IS NOT NULL")
        .drop("count")
    )
    sort_order = latest_first_order(records, ["cst_id"], "cst_create_date")
    return add_running_totals(records, sort_order, within=["cst_id"], flag=lit(1))


def compare_product_end_dates(raw_products: DataFrame) -> DataFrame:
    """Compare each product version's source end date with the one derived by the silver load."""
    return silver.rebuild_product_validity(
        raw_products, end="proposed_end_dt"
    ).selectExpr(
        "* EXCEPT (prd_cost, prd_line)",
        "proposed_end_dt IS DISTINCT FROM prd_end_dt AS differs",
    )


def summarize_repair_impact(raw_sales: DataFrame) -> DataFrame:
    """Summarize line counts and amounts before and after repair, grouped by error type."""
    amount = col("sls_sales")
    price = col("sls_price")
    classified = raw_sales.withColumns(
        {
            "amount_fault": when(amount.isNull(), "missing")
            .when(amount <= 0, "not_positive")
            .when(amount != repair_amount(*silver.SALES_MEASURES), "mismatch")
            .otherwise("none"),
            "price_fault": when(price.isNull(), "missing")
            .when(price <= 0, "not_positive")
            .otherwise("none"),
            "raw_amount": amount,
        }
    )
    return (
        silver.clean_sales(classified)
        .groupBy("amount_fault", "price_fault")
        .agg(
            count("*").alias("line_count"),
            total("raw_amount").alias("raw_amount"),
            total("sls_sales").alias("silver_amount"),
            count_if(has_invalid_measures(*silver.SALES_MEASURES)).alias("still_wrong"),
        )
    )


def find_duplicate_order_lines(raw_sales: DataFrame) -> DataFrame:
    """Return duplicate order-product pairs with the excess amount from exact duplicate lines."""
    keyed_lines = raw_sales.filter(
        "sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL"
    )
    distinct_lines = keyed_lines.groupBy(*raw_sales.columns).agg(
        count("*").alias("copies")
    )
    return (
        distinct_lines.groupBy(
            match_key("sls_ord_num").alias("order_number"),
            match_key("sls_prd_key").alias("product_number"),
        )
        .agg(
            F.sum("copies").alias("line_count"),
            count("*").alias("distinct_lines"),
            total(expr("(copies - 1) * sls_sales")).alias("copied_amount"),
        )
        .filter("line_count > 1")
    )
