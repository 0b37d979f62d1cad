"""Export the star schema as a denormalized table for reporting tools without join support."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from starloom.operators.sizing import with_concurrent_writers
from starloom.plans.gold import FACT_COLUMNS, StarSchema
from starloom.sources.filesystem import COMPRESSION

CUSTOMER_ATTRIBUTES = (
    "customer_id",
    "country",
    "marital_status",
    "gender",
    "birthdate",
)
PRODUCT_ATTRIBUTES = (
    "product_number",
    "product_name",
    "category_name",
    "subcategory",
    "product_line",
    "cost",
)


def wide_sales(star: StarSchema) -> DataFrame:
    """Return all fact rows with the order year and the main customer and product attributes."""
    attributes = (*CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES)
    sales = star.sales(*FACT_COLUMNS, *attributes)
    return sales.select(
        *FACT_COLUMNS, year("order_date").alias("order_year"), *attributes
    )


def export_wide_sales(star: StarSchema, output_dir: str) -> DataFrame:
    """Write the denormalized table to a new ``output_dir`` as Parquet and read it back.

    Output is partitioned by order year, with a separate partition for null dates. There are few
    years, so each task writes its own file per year, which avoids shuffling or sorting wide rows.
    """
    wide_df = wide_sales(star)
    writer = with_concurrent_writers(wide_df).write.partitionBy("order_year")
    writer.parquet(output_dir, compression=COMPRESSION)
    return (
        wide_df.sparkSession.read.schema(wide_df.schema)
        .parquet(output_dir)
        .select(*wide_df.columns)
    )
