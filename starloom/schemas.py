"""Explicit warehouse schemas. Schemas are never inferred, and all columns are nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

MAX_TEXT_LENGTH = 50
LOAD_TIMESTAMP_COLUMN = "dwh_create_date"

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

# The source tables in load order: CRM, then ERP.
TABLES = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

CUSTOMER_FEED = "crm_cust_updates"
PRODUCT_FEED = "crm_prd_updates"
SALES_FEED = "crm_sales_updates"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BRONZE = {
    CUSTOMERS: build_schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_material_status=TEXT,
        cst_gender=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: build_schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: build_schema(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: build_schema(cid=TEXT, cntry=TEXT),
    CATEGORIES: build_schema(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

SILVER = {
    CUSTOMERS: build_schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
        dwh_create_date=TIMESTAMP,
    ),
    PRODUCTS: build_schema(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
        dwh_create_date=TIMESTAMP,
    ),
    SALES: build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=INT,
        sls_price=BIGINT,
        dwh_create_date=TIMESTAMP,
    ),
    DEMOGRAPHICS: build_schema(
        cid=TEXT, bdate=DATE, gen=TEXT, dwh_create_date=TIMESTAMP
    ),
    LOCATIONS: build_schema(cid=TEXT, cntry=TEXT, dwh_create_date=TIMESTAMP),
    CATEGORIES: build_schema(
        id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT, dwh_create_date=TIMESTAMP
    ),
}

GOLD = {
    "dim_customers": build_schema(
        customer_key=BIGINT,
        customer_id=BIGINT,
        customer_number=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        country=TEXT,
        marital_status=TEXT,
        gender=TEXT,
        birthdate=DATE,
        create_date=DATE,
    ),
    "dim_product": build_schema(
        product_key=BIGINT,
        product_id=BIGINT,
        product_number=TEXT,
        product_name=TEXT,
        category_id=TEXT,
        category_name=TEXT,
        subcategory=TEXT,
        maintenance=TEXT,
        cost=INT,
        product_line=TEXT,
        start_date=DATE,
    ),
    "fact_sales": build_schema(
        sales_order_number=TEXT,
        product_key=BIGINT,
        customer_key=BIGINT,
        order_date=DATE,
        shipping_date=DATE,
        due_date=DATE,
        sale_amt=BIGINT,
        quantity=INT,
        price=BIGINT,
    ),
}

# Ingestion metadata that precedes the bronze table's columns in every update feed record.
RECEIPT_SCHEMA = build_schema(update_id=BIGINT, received_at=TIMESTAMP)
# SQL expressions that set those columns to null for rows from a full load.
NULL_RECEIPT_EXPRS = tuple(
    f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in RECEIPT_SCHEMA
)
# Internal columns that merges store in silver tables. They are hidden from readers.
MERGE_STATE_COLUMNS = (*RECEIPT_SCHEMA.names, "action", "source")

FEEDS = {
    CUSTOMER_FEED: StructType([*RECEIPT_SCHEMA, *BRONZE[CUSTOMERS]]),
    PRODUCT_FEED: StructType([*RECEIPT_SCHEMA, *BRONZE[PRODUCTS]]),
    SALES_FEED: StructType([*RECEIPT_SCHEMA, *BRONZE[SALES]]),
}

# An archived delivery of extract files, one row per line of text.
EXTRACT_LINES_SCHEMA = build_schema(
    file_name=TEXT, line_no=BIGINT, source_table=TEXT, line_text=TEXT
)
