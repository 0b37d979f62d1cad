"""Inspection queries for the individual transformation steps on the customer sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnotnull, isnull, trim, upper

from starloom.functions import text
from starloom.functions.dates import null_if_future, timestamp_ntz_literal
from starloom.operators.ordering import add_row_numbers
from starloom.operators.profiling import value_counts
from starloom.operators.versions import latest_per_key
from starloom.plans import gold, silver
from starloom.plans.snapshot import Snapshot


def records_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records per customer ID, treating null IDs as one group."""
    return value_counts(Snapshot(spark, data_dir).bronze.customers, "cst_id")


def shared_customer_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer numbers that are null or map to multiple IDs in the raw records."""
    customers = Snapshot(spark, data_dir).bronze.customers
    grouped = customers.groupBy(text.match_key("cst_key").alias("customer_number"))
    counts = grouped.agg(count_distinct("cst_id").alias("ids"))
    return counts.filter("ids > 1 OR customer_number IS NULL")


def most_repeated_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records for the most frequent customer ID."""
    customers = Snapshot(spark, data_dir).bronze.customers
    counts = value_counts(customers.filter("cst_id IS NOT NULL"), "cst_id")
    (customer_id,) = counts.selectExpr("min_by(cst_id, (-row_count, cst_id))").first()
    return customers.filter(col("cst_id") == customer_id)


def latest_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record per customer ID, as selected by the load before cleaning."""
    return latest_per_key(
        Snapshot(spark, data_dir).bronze.customers, ["cst_id"], "cst_create_date"
    )


def customers_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records the load drops for a null ID that are still traceable by customer number."""
    customers = Snapshot(spark, data_dir).bronze.customers
    return customers.filter(isnull("cst_id") & isnotnull("cst_key"))


def trimmed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and trimmed customer names."""
    rules = silver.customer_cleaning_rules()
    return Snapshot(spark, data_dir).bronze.customers.select(
        "cst_id",
        "cst_firstname",
        "cst_lastname",
        rules["cst_firstname"].alias("first_name"),
        rules["cst_lastname"].alias("last_name"),
    )


def decoded_customer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw marital status and gender codes with their labels."""
    rules = silver.customer_cleaning_rules()
    return Snapshot(spark, data_dir).bronze.customers.select(
        "cst_id",
        "cst_material_status",
        "cst_gender",
        rules["cst_material_status"].alias("marital_status"),
        rules["cst_gender"].alias("gender"),
    )


def customer_code_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of raw marital status and gender codes."""
    customers = Snapshot(spark, data_dir).bronze.customers
    return customers.select("cst_material_status", "cst_gender").distinct()


def customer_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customer numbers with their uppercase join keys."""
    customers = Snapshot(spark, data_dir).bronze.customers
    return customers.select(
        "cst_id", "cst_key", text.match_key("cst_key").alias("match_key")
    )


def numbered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected customer surrogate keys, assuming no fan-out in the ERP joins."""
    ids = gold.get_known_customer_ids(Snapshot(spark, data_dir).silver)
    return add_row_numbers(ids, ["customer_id"], "customer_key")


def legacy_keyed_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP rows whose customer number still has the legacy prefix."""
    demographics = Snapshot(spark, data_dir).bronze.demographics
    return demographics.filter(col("cid").ilike(f"{silver.LEGACY_CUSTOMER_PREFIX}%"))


def unprefixed_demographic_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP customer numbers before and after stripping the legacy prefix."""
    customer_number = text.strip_prefix("cid", silver.LEGACY_CUSTOMER_PREFIX).alias(
        "customer_number"
    )
    return Snapshot(spark, data_dir).bronze.demographics.select("cid", customer_number)


def unhyphenated_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP location keys before and after removing hyphens."""
    customer_number = text.remove_hyphens("cid").alias("customer_number")
    return Snapshot(spark, data_dir).bronze.locations.select("cid", customer_number)


def future_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return birth dates later than the run timestamp, along with that timestamp."""
    snapshot = Snapshot(spark, data_dir)
    checked_at = timestamp_ntz_literal(snapshot.as_of).alias("checked_at")
    birthdates = snapshot.bronze.demographics.select("cid", "bdate", checked_at)
    return birthdates.filter("bdate > checked_at")


def plausible_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return birth dates before and after setting future dates to null."""
    snapshot = Snapshot(spark, data_dir)
    birthdate = null_if_future("bdate", snapshot.as_of).alias("birthdate")
    return snapshot.bronze.demographics.select("cid", "bdate", birthdate)


def standard_erp_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw ERP gender values with their standardized labels."""
    demographics = Snapshot(spark, data_dir).bronze.demographics
    return demographics.select("cid", "gen", silver.erp_gender().alias("gender"))


def standard_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw ERP country values with their standardized names."""
    locations = Snapshot(spark, data_dir).bronze.locations
    return locations.select("cid", "cntry", silver.country().alias("country"))


def locations_with_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP locations that use a known country code instead of a country name."""
    codes = [code for aliases in silver.COUNTRY_ALIASES.values() for code in aliases]
    return Snapshot(spark, data_dir).bronze.locations.filter(
        upper(trim("cntry")).isin(codes)
    )


def customers_with_erp_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned customers to both ERP tables, keeping the source column names."""
    return gold.join_customers_to_erp(Snapshot(spark, data_dir).silver)


def mastered_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's CRM, ERP and resolved gender values."""
    gender = text.coalesce_known("cst_gndr", "gen").alias("gender")
    return customers_with_erp_rows(spark, data_dir).select(
        "cst_id", "cst_gndr", "gen", gender
    )
