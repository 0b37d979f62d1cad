"""Predefined data quality, profiling and reconciliation queries over a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.operators.profiling import profile_tables
from starloom.plans.snapshot import Snapshot
from starloom.quality import anomalies, profiles, quarantine, reconciliation, suite
from starloom.sources.warehouse import Warehouse


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine standard quality checks, store their violations and report which pass."""
    snapshot = Snapshot(spark, data_dir)
    return suite.run_checks(Warehouse.scratch(spark), snapshot.bronze, snapshot.silver)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate or null raw customer ids."""
    return suite.bad_customer_ids(Snapshot(spark, data_dir).bronze)


def check_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw first names with leading spaces."""
    return suite.padded_first_names(Snapshot(spark, data_dir).bronze)


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product versions with a negative or null cost."""
    return suite.bad_costs(Snapshot(spark, data_dir).bronze)


def check_inverted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product versions whose end date precedes their start date."""
    return suite.inverted_validity(Snapshot(spark, data_dir).bronze)


def check_int_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid integer-encoded dates in raw sales, with the failure reason."""
    return suite.bad_date_numbers(Snapshot(spark, data_dir).bronze)


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver sales lines whose order date is after their shipping or due date."""
    return suite.misordered_dates(Snapshot(spark, data_dir).silver)


def check_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return combinations of amount, quantity and price that remain invalid after repair."""
    return suite.unrepaired_measures(Snapshot(spark, data_dir).silver)


def check_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that ERP join fan-out would duplicate in the dimension."""
    return suite.multiplied_customers(Snapshot(spark, data_dir).silver)


def check_current_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product numbers with multiple current dimension rows, which would duplicate sales."""
    return suite.multiplied_products(Snapshot(spark, data_dir).silver)


def inspect_repeated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records with a duplicate customer id, ranked in deduplication order."""
    return profiles.find_duplicate_customer_records(
        Snapshot(spark, data_dir).bronze.customers
    )


def profile_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw value in the coded columns with its row count and cleaned value."""
    return profiles.profile_coded_values(Snapshot(spark, data_dir).bronze)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, range, length and padding for every raw column."""
    bronze = Snapshot(spark, data_dir).bronze
    return profile_tables({table: bronze[table] for table in schemas.TABLES})


def preview_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw product version's end date with the one derived from the next version."""
    return profiles.compare_product_end_dates(Snapshot(spark, data_dir).bronze.products)


def sales_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the impact of amount and price repairs by error type."""
    return profiles.summarize_repair_impact(Snapshot(spark, data_dir).bronze.sales)


def repeated_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order-product pairs in raw sales."""
    return profiles.find_duplicate_order_lines(Snapshot(spark, data_dir).bronze.sales)


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product and customer keys in sales with no dimension row, and the affected revenue."""
    return reconciliation.find_orphan_keys(Snapshot(spark, data_dir).silver)


def customer_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer numbers that are missing or duplicated in the CRM or an ERP table."""
    return reconciliation.reconcile_customer_numbers(Snapshot(spark, data_dir).silver)


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify current product and ERP category ids as unlisted, repeated, unused or ok."""
    return reconciliation.category_coverage(Snapshot(spark, data_dir).silver)


def gender_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often CRM and ERP gender values match, along with the resolved value."""
    return reconciliation.compare_gender_sources(Snapshot(spark, data_dir).silver)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly line counts and revenue across bronze, silver and gold."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.reconcile_monthly_totals(
        snapshot.bronze, snapshot.silver, snapshot.star
    )


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate silver sales and return the stored quarantined lines with their failure reasons."""
    warehouse = Warehouse.scratch(spark)
    quarantine.validate_and_quarantine_sales(
        warehouse, Snapshot(spark, data_dir).silver
    )
    return warehouse.read("quality", quarantine.QUARANTINED)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines whose price is an outlier relative to the product's yearly median."""
    return anomalies.price_outliers(Snapshot(spark, data_dir).silver.sales)


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales line counts, flagging unusually low or high volumes."""
    return anomalies.detect_volume_anomalies(Snapshot(spark, data_dir).silver.sales)
