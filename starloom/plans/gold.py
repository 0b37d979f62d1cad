"""Gold-layer star schema: the customer dimension, product dimension and sales fact table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame

from starloom import schemas
from starloom.functions.text import coalesce_known, match_key
from starloom.operators.joins import lookup, lookup_all
from starloom.operators.ordering import add_row_numbers
from starloom.operators.sizing import fits_broadcast
from starloom.operators.versions import filter_current_versions
from starloom.session import run_in_parallel, memoize
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Layer, Warehouse

CUSTOMER_COLUMNS = schemas.GOLD["dim_customers"].names
PRODUCT_COLUMNS = schemas.GOLD["dim_product"].names
FACT_COLUMNS = schemas.GOLD["fact_sales"].names

# Map source system column names to the business names used in the star schema.
CUSTOMER_COLUMN_MAPPING = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "bdate": "birthdate",
    "cst_create_date": "create_date",
}
PRODUCT_COLUMN_MAPPING = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category_name",
    "subcat": "subcategory",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
SALES_COLUMN_MAPPING = {
    "sls_ord_num": "sales_order_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sale_amt",
    "sls_quantity": "quantity",
    "sls_price": "price",
}


def get_known_customer_ids(silver: Layer) -> DataFrame:
    """Return the unique ``customer_id`` values that sales can join to in the dimension."""
    return silver.customers.selectExpr("cst_id AS customer_id")


def get_known_product_numbers(silver: Layer) -> DataFrame:
    """Return the dimension's distinct ``product_number`` values as normalized join keys."""
    current_df = filter_current_versions(silver.products, "prd_end_dt")
    return current_df.select(match_key("prd_key").alias("product_number")).distinct()


def join_customers_to_erp(silver: Layer) -> DataFrame:
    """Join CRM customers to both ERP tables. Duplicate ERP keys fan out into multiple rows."""
    erp_sources = [
        (df.withColumn("cid", match_key("cid")), "cid")
        for df in (silver.demographics, silver.locations)
    ]
    customers_df = silver.customers.withColumn("cid", match_key("cst_key"))
    return lookup_all(customers_df, erp_sources).drop("cid")


def join_products_to_categories(silver: Layer) -> DataFrame:
    """Left join the current version of each product to its ERP category."""
    current_df = filter_current_versions(silver.products, "prd_end_dt").withColumn(
        "id", match_key("cat_id")
    )
    return lookup(
        current_df, silver.categories.withColumn("id", match_key("id")), "id"
    ).drop("id")


def integrate_customers(silver: Layer) -> DataFrame:
    """Build customer dimension rows without surrogate keys. CRM gender takes precedence."""
    customers_df = join_customers_to_erp(silver).withColumn(
        "gender", coalesce_known("cst_gndr", "gen")
    )
    return customers_df.withColumnsRenamed(CUSTOMER_COLUMN_MAPPING).select(
        *CUSTOMER_COLUMNS[1:]
    )


def integrate_products(silver: Layer) -> DataFrame:
    """Build product dimension rows without surrogate keys."""
    return (
        join_products_to_categories(silver)
        .withColumnsRenamed(PRODUCT_COLUMN_MAPPING)
        .select(*PRODUCT_COLUMNS[1:])
    )


def build_customer_dimension(silver: Layer) -> DataFrame:
    """Build the customer dimension with surrogate keys 1..N, ordered by customer ID."""
    sort_columns = ["customer_id", "country", "gender", "birthdate"]
    return add_row_numbers(integrate_customers(silver), sort_columns, "customer_key")


def build_product_dimension(silver: Layer) -> DataFrame:
    """Build the product dimension with surrogate keys 1..N, ordered by start date."""
    products_df = integrate_products(silver).withColumn(
        "_number", match_key("product_number")
    )
    sort_columns = ["start_date", "_number", *PRODUCT_COLUMNS[1:-1]]
    return add_row_numbers(products_df, sort_columns, "product_key").drop("_number")


def join_dimensions(
    sales_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Left join cleaned sales to both dimensions and rename columns to their business names.

    Sales match the current product version regardless of date. An unmatched customer or product
    leaves that dimension's columns null. Other columns of ``sales_df`` pass through.
    """
    keyed_sales_df = sales_df.withColumn("sls_prd_key", match_key("sls_prd_key"))
    dimensions = [
        (
            products_df.withColumn("sls_prd_key", match_key("product_number")),
            "sls_prd_key",
        ),
        (customers_df.selectExpr("*", "customer_id AS sls_cust_id"), "sls_cust_id"),
    ]
    # Join order matters: the product surrogate key is narrower than the product number, but
    # product attributes would increase the shuffle size of the customer join.
    attributes = set(products_df.columns) - {"product_key", "product_number"}
    if attributes and fits_broadcast(products_df) and not fits_broadcast(customers_df):
        dimensions.reverse()
    columns = [*keyed_sales_df.columns, *products_df.columns, *customers_df.columns]
    joined_df = (
        lookup_all(keyed_sales_df, dimensions)
        .select(*columns)
        .drop("sls_prd_key", "sls_cust_id")
    )
    return joined_df.withColumnsRenamed(SALES_COLUMN_MAPPING)


class StarSchema(ABC):
    """Reporting interface for both dimensions and for facts with optional dimension attributes."""

    @property
    @abstractmethod
    def customers(self) -> DataFrame:
        """The customer dimension."""

    @property
    @abstractmethod
    def products(self) -> DataFrame:
        """The product dimension."""

    @abstractmethod
    def sales(self, *columns: str) -> DataFrame:
        """Return the requested fact and dimension columns at the grain of the fact table."""

    @property
    def fact(self) -> DataFrame:
        return self.sales(*FACT_COLUMNS)


class DerivedStarSchema(StarSchema):
    """A star schema computed directly from silver tables.

    Attributes are joined on the natural keys, and a dimension is only sorted and numbered if its
    surrogate key is requested.
    """

    def __init__(self, silver: Layer):
        self._silver = silver
        self._customers = memoize(lambda: build_customer_dimension(silver))
        self._products = memoize(lambda: build_product_dimension(silver))

    @property
    def customers(self) -> DataFrame:
        return self._customers()

    @property
    def products(self) -> DataFrame:
        return self._products()

    def sales(self, *columns: str) -> DataFrame:
        def select_customers() -> DataFrame:
            required_columns = _intersect_columns(
                CUSTOMER_COLUMNS, ["customer_id", *columns]
            )
            if "customer_key" in required_columns:
                return self.customers.select(*required_columns)
            return materialize(
                integrate_customers(self._silver).select(*required_columns)
            )

        def select_products() -> DataFrame:
            required_columns = _intersect_columns(
                PRODUCT_COLUMNS, ["product_number", *columns]
            )
            if "product_key" in required_columns:
                return self.products.select(*required_columns)
            return materialize(
                integrate_products(self._silver).select(*required_columns)
            )

        sales_df = self._silver.sales
        dimensions = run_in_parallel(
            sales_df.sparkSession, select_customers, select_products
        )
        return join_dimensions(sales_df, *dimensions).select(*columns)


class PublishedStarSchema(StarSchema):
    """A star schema backed by published gold tables, with versions pinned on first read.

    A dimension is only joined if one of its attributes is requested.
    """

    def __init__(self, warehouse: Warehouse):
        get_versions = memoize(warehouse.star_versions)

        def read_table(name: str) -> DataFrame:
            return warehouse.table("gold", name).read(version=get_versions()[name])

        self._read = cache(read_table)

    @property
    def customers(self) -> DataFrame:
        return self._read("dim_customers")

    @property
    def products(self) -> DataFrame:
        return self._read("dim_product")

    def sales(self, *columns: str) -> DataFrame:
        lookups = []
        for dimension_df in (self.products, self.customers):
            join_key, *attributes = dimension_df.columns
            if required_columns := _intersect_columns(attributes, columns):
                lookups.append(
                    (dimension_df.select(join_key, *required_columns), join_key)
                )
        return lookup_all(self._read("fact_sales"), lookups).select(*columns)


def _intersect_columns(available: Sequence[str], requested: Sequence[str]) -> list[str]:
    return [name for name in available if name in requested]
