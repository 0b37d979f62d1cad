"""Reconcile data across source systems and warehouse layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starloom.functions.dates import month_start, parse_int_date
from starloom.functions.measures import total
from starloom.functions.text import coalesce_known, match_key
from starloom.operators.checks import compute_key_coverage
from starloom.operators.joins import lookup, union_all, filter_unmatched
from starloom.operators.versions import filter_current_versions
from starloom.plans.gold import (
    StarSchema,
    get_known_customer_ids,
    get_known_product_numbers,
)
from starloom.sources.warehouse import Layer


def find_orphan_keys(silver: Layer) -> DataFrame:
    """Return product numbers and customer ids in sales that have no matching dimension row.

    Sales are aggregated by key before the join, so a skewed default key is reduced to one row.
    """

    def find_orphans(
        dimension: str, key: Column, dimension_keys: DataFrame
    ) -> DataFrame:
        sales_by_key = silver.sales.groupBy(key.alias("missing_key")).agg(
            count("*").alias("line_count"),
            total("sls_sales").alias("amount"),
            F.max("sls_order_dt").alias("last_order_date"),
        )
        return filter_unmatched(sales_by_key, "missing_key", dimension_keys).selectExpr(
            f"'{dimension}' AS dimension",
            "string(missing_key) AS missing_key",
            "* EXCEPT (missing_key)",
        )

    products = find_orphans(
        "product", match_key("sls_prd_key"), get_known_product_numbers(silver)
    )
    return products.unionByName(
        find_orphans("customer", col("sls_cust_id"), get_known_customer_ids(silver))
    )


def reconcile_customer_numbers(silver: Layer) -> DataFrame:
    """Return customer numbers that are missing or duplicated in the CRM or an ERP table."""
    sources = {
        "crm_rows": (silver.customers, "cst_key"),
        "demographic_rows": (silver.demographics, "cid"),
        "location_rows": (silver.locations, "cid"),
    }
    is_missing_or_duplicated = " OR ".join(f"{source} != 1" for source in sources)
    return compute_key_coverage("customer_number", sources).filter(
        is_missing_or_duplicated
    )


def category_coverage(silver: Layer) -> DataFrame:
    """Return the match status of each category id in current products or the ERP category table."""
    sources = {
        "current_products": (
            filter_current_versions(silver.products, "prd_end_dt"),
            "cat_id",
        ),
        "category_rows": (silver.categories, "id"),
    }
    status = expr("""
        CASE WHEN category_rows = 0 THEN 'unlisted'
             WHEN category_rows > 1 THEN 'repeated'
             WHEN current_products = 0 THEN 'unused'
             ELSE 'ok'
        END""")
    return compute_key_coverage("category_id", sources).withColumn("status", status)


def compare_gender_sources(silver: Layer) -> DataFrame:
    """Count customers by CRM and ERP gender, with the resolved value used in the dimension."""
    crm = silver.customers.select(match_key("cst_key"), "cst_gndr").toDF(
        "number", "crm_gender"
    )
    erp = silver.demographics.select(match_key("cid"), "gen").toDF(
        "number", "erp_gender"
    )
    resolved_gender = coalesce_known("crm_gender", "erp_gender")
    has_conflict = resolved_gender != coalesce_known("erp_gender", "crm_gender")
    return (
        lookup(crm, erp.distinct(), "number")
        .groupBy("crm_gender", "erp_gender")
        .agg(count("*").alias("customers"))
        .withColumns({"gender": resolved_gender, "conflict": has_conflict})
    )


def reconcile_monthly_totals(
    bronze: Layer, silver: Layer, star: StarSchema
) -> DataFrame:
    """Compare line counts and revenue by order month, aggregated independently in each layer.

    Differences show the effect of repairs, join fan-out and lines with no matching customer or
    product.
    """

    def aggregate_by_month(
        df: DataFrame, date_col: Column | str, *agg_exprs: str
    ) -> DataFrame:
        return df.groupBy(month_start(date_col).alias("order_month")).agg(
            *map(expr, agg_exprs)
        )

    layer_totals = union_all(
        [
            aggregate_by_month(
                bronze.sales,
                parse_int_date("sls_order_dt"),
                "count(*) AS raw_lines",
                "sum(sls_sales) AS raw_amount",
            ),
            aggregate_by_month(
                silver.sales, "sls_order_dt", "sum(sls_sales) AS silver_amount"
            ),
            aggregate_by_month(
                star.sales("order_date", "sale_amt", "customer_id", "product_number"),
                "order_date",
                "count(*) AS fact_rows",
                "sum(sale_amt) AS fact_amount",
                """sum(sale_amt) FILTER (WHERE customer_id IS NOT NULL
                                           AND product_number IS NOT NULL) AS matched_amount""",
            ),
        ]
    )
    totals = [total(name).alias(name) for name in layer_totals.columns[1:]]
    return layer_totals.groupBy("order_month").agg(*totals)
