"""Entry points that run the data quality checks and audits against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.facts import product_facts, rep_facts
from tallyhouse.operators.records import (
    flatten_reps,
    flatten_txns,
    cast_reps,
    cast_txns,
)
from tallyhouse.plans.queries import copy_with_facts
from tallyhouse.quality import feeds, keys, sales
from tallyhouse.sources.lake import Lake
from tallyhouse.tables import PRODUCT_FACTS, REP_FACTS


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate IDs in each rep file."""
    return keys.find_invalid_rep_ids(
        cast_reps(flatten_reps(Lake(spark, data_dir).rep_records))
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sales whose rep, customer or product doesn't exist."""
    lake = Lake(spark, data_dir)
    return keys.find_foreign_key_violations(
        lake.sales, lake.reps, lake.products, lake.customers
    )


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the next batch's missing, unparseable and padded values per file and field."""
    return feeds.profile_fields(flatten_txns(Lake(spark, data_dir).txn_records))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in the next batch that duplicate another file under a new name."""
    return feeds.find_redelivered_files(flatten_txns(Lake(spark, data_dir).txn_records))


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries in the next batch that conflict with the stored customers."""
    lake = Lake(spark, data_dir)
    return feeds.find_country_conflicts(flatten_txns(lake.txn_records), lake.customers)


def late_sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late-arriving sales in the next batch restate closed quarters."""
    return feeds.summarize_late_sales(
        cast_txns(flatten_txns(Lake(spark, data_dir).txn_records))
    )


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored sales that are likely duplicates from data entry or loading."""
    return sales.find_duplicate_sales(Lake(spark, data_dir).sales)


def price_outliers(spark: SparkSession, data_dir: str, factor: float = 3) -> DataFrame:
    """List stored sales whose unit price is a likely data entry error."""
    lake = Lake(spark, data_dir)
    return sales.find_price_outliers(lake.sales, lake.products, factor)


def audit_sample(
    spark: SparkSession, data_dir: str, n: int = 25, salt: str = "audit"
) -> DataFrame:
    """Draw a reproducible sample of the stored sales, stratified by region and year."""
    lake = Lake(spark, data_dir)
    return sales.draw_audit_sample(lake.sales, lake.reps, n, salt)


def sales_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by region, quarter and currency."""
    lake = Lake(spark, data_dir)
    return sales.sales_by_currency(lake.sales, lake.reps)


def check_fact_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact values from the stored sales that would overflow the reporting database's types."""
    lake = Lake(spark, data_dir)
    by_product = product_facts(lake.sales, lake.products, lake.reps)
    return sales.find_oversized_facts(by_product, rep_facts(lake.sales, lake.reps))


def reconcile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both fact tables and reconcile them against the stored sales."""
    lake = Lake(spark, data_dir)
    snapshot = copy_with_facts(lake).latest()
    return sales.reconcile_facts(
        lake.sales,
        lake.products,
        lake.reps,
        snapshot.read(PRODUCT_FACTS),
        snapshot.read(REP_FACTS),
    )
