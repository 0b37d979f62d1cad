"""Cleansing rules that transform each bronze table into its silver counterpart."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date, trim, zeroifnull

from starloom import schemas
from starloom.functions import text
from starloom.functions.dates import (
    null_if_future,
    parse_int_date,
    timestamp_ntz_literal,
)
from starloom.functions.measures import repair_amount, repair_price
from starloom.operators.versions import latest_per_key, build_validity_intervals
from starloom.sources.warehouse import Layer

# Mappings between source system codes or spellings and the labels used in reports.
# "Mountian" is the established label of that product line; existing reports filter on it.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
PRODUCT_LINES = {"M": "Mountian", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDERS = {"Female": ("F", "Female"), "Male": ("M", "Male")}
COUNTRY_ALIASES = {"Germany": ("DE",), "United States": ("US", "USA")}
LEGACY_CUSTOMER_PREFIX = "NAS"
CATEGORY_PREFIX_LENGTH = 5

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")


def customer_cleaning_rules() -> dict[str, Column]:
    """Return the customer cleansing expressions, keyed by raw column name."""
    return {
        "cst_firstname": trim("cst_firstname"),
        "cst_lastname": trim("cst_lastname"),
        "cst_material_status": text.decode_codes(
            "cst_material_status", MARITAL_STATUSES
        ),
        "cst_gender": text.decode_codes("cst_gender", CRM_GENDERS),
    }


def product_line() -> Column:
    return text.decode_codes("prd_line", PRODUCT_LINES)


def erp_gender() -> Column:
    return text.normalize_synonyms("gen", ERP_GENDERS)


def country() -> Column:
    return text.normalize_aliases("cntry", COUNTRY_ALIASES)


def standardize_customer_records(df: DataFrame) -> DataFrame:
    """Trim names and map codes to labels, without deduplicating. Other columns pass through."""
    return df.withColumns(customer_cleaning_rules()).withColumnsRenamed(
        {"cst_material_status": "cst_marital_status", "cst_gender": "cst_gndr"}
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per customer ID and standardize it."""
    return standardize_customer_records(
        latest_per_key(raw, ["cst_id"], "cst_create_date")
    )


def rebuild_product_validity(raw: DataFrame, end: str = "prd_end_dt") -> DataFrame:
    """Derive each version's end date from the next version, as source end dates are unreliable.

    Versions are partitioned by the full raw key, so a product number that appears in two
    categories has two separate histories.
    """
    return build_validity_intervals(
        raw, [text.match_key("prd_key")], "prd_start_dt", end
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Split the composite key and rebuild the validity interval of every product version.

    Columns outside the bronze schema pass through.
    """
    category_id, product_number = text.split_composite_key(
        "prd_key", CATEGORY_PREFIX_LENGTH
    )
    return rebuild_product_validity(raw).select(
        "prd_id",
        category_id.alias("cat_id"),
        product_number.alias("prd_key"),
        "prd_nm",
        zeroifnull("prd_cost").alias("prd_cost"),
        product_line().alias("prd_line"),
        to_date("prd_start_dt").alias("prd_start_dt"),
        to_date("prd_end_dt").alias("prd_end_dt"),
        *(
            name
            for name in raw.columns
            if name not in schemas.BRONZE[schemas.PRODUCTS].names
        ),
    )


def sales_cleaning_rules(strict: bool = False) -> dict[str, Column]:
    """Return the sales cleansing expressions, keyed by column name. All use the raw values."""
    return {
        **{column: parse_int_date(column, strict) for column in SALES_DATES},
        "sls_sales": repair_amount(*SALES_MEASURES),
        "sls_price": repair_price(*SALES_MEASURES),
    }


def clean_sales(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse dates and repair measures on every sales line. Other columns pass through.

    With ``strict``, an invalid calendar date raises an error instead of becoming null.
    """
    return raw.withColumns(sales_cleaning_rules(strict))


def clean_demographics(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Clean ERP birth dates and genders, and convert customer numbers to the CRM format."""
    return raw.withColumns(
        {
            "cid": text.strip_prefix("cid", LEGACY_CUSTOMER_PREFIX),
            "bdate": null_if_future("bdate", as_of),
            "gen": erp_gender(),
        }
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Normalize ERP country names and convert customer numbers to the CRM format."""
    return raw.withColumns({"cid": text.remove_hyphens("cid"), "cntry": country()})


def clean_layer(bronze: Layer, as_of: datetime, strict: bool = False) -> Layer:
    """Return a layer of all six cleaned tables, computed lazily from ``bronze``."""
    cleaners = {
        schemas.CUSTOMERS: clean_customers,
        schemas.PRODUCTS: clean_products,
        schemas.SALES: lambda raw: clean_sales(raw, strict),
        schemas.DEMOGRAPHICS: lambda raw: clean_demographics(raw, as_of),
        schemas.LOCATIONS: clean_locations,
        schemas.CATEGORIES: lambda raw: raw,
    }
    return Layer(lambda table: cleaners[table](bronze[table]))


def add_load_timestamp(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the load timestamp column, set to the run's ``as_of`` time."""
    return df.withColumn(schemas.LOAD_TIMESTAMP_COLUMN, timestamp_ntz_literal(as_of))
