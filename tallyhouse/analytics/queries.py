"""Analytics queries over the tables stored in a data directory.

The directory has no fact tables, so queries that need them derive them on the fly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.analytics import baskets, customers, products, reps, sketches
from tallyhouse.functions.periods import in_year, sale_year
from tallyhouse.operators.facts import product_facts, rep_facts
from tallyhouse.operators.star import filter_known_products, with_product, with_rep
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse


def _read_product_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return product_facts(lake.sales, lake.products, lake.reps)


def _read_rep_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return rep_facts(lake.sales, lake.reps)


def _get_product_year_facts(lake: Lake, product: str, year: int) -> DataFrame:
    """Return the facts for one product and year, with both filters pushed down to the scan."""
    selected_products = lake.products.filter(col("product") == product)
    sales = filter_known_products(
        lake.sales.filter(in_year("sale_date", year)), selected_products
    )
    return product_facts(sales, selected_products, lake.reps)


def units_by_product_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, sales and buyers per product and customer country."""
    lake = Lake(spark, data_dir)
    return products.units_by_country(lake.sales, lake.products, lake.customers)


def product_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year growth of each product's quarterly sales."""
    return products.compute_yoy_growth(_read_product_facts(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and units for every drill-down by product, region and time."""
    return products.sales_cube(_read_product_facts(spark, data_dir))


def product_quarter_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per product, region and year, with a column for each quarter."""
    return products.pivot_quarterly_sales(_read_product_facts(spark, data_dir))


def top_products_by_region(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the best-selling products per region and year."""
    return products.top_products_by_region(_read_product_facts(spark, data_dir), n)


def product_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's demand profile by calendar month."""
    lake = Lake(spark, data_dir)
    return products.seasonality(lake.sales, lake.products)


def product_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily demand with a 28-day rolling sum."""
    lake = Lake(spark, data_dir)
    return products.rolling_demand(lake.sales, lake.products)


def reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between repeat orders of each product."""
    lake = Lake(spark, data_dir)
    return products.reorder_intervals(lake.sales, lake.products, lake.customers)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs ordered by the same customer in the same month."""
    lake = Lake(spark, data_dir)
    return baskets.count_product_pairs(lake.sales, lake.products, lake.customers)


def rep_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reps by year-to-date sales within each region and quarter."""
    lake = Lake(spark, data_dir)
    return reps.compute_ytd_sales(lake.sales, lake.reps)


def rep_commission_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly commission per rep and currency."""
    lake = Lake(spark, data_dir)
    return reps.compute_commissions(lake.sales, lake.reps)


def idle_reps_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reps with no sales, by year."""
    lake = Lake(spark, data_dir)
    return reps.find_idle_reps(lake.sales, lake.reps)


def rep_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of reps that share customers."""
    lake = Lake(spark, data_dir)
    return reps.group_reps_by_shared_customers(lake.sales, lake.reps, lake.customers)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per customer."""
    lake = Lake(spark, data_dir)
    return customers.summarize_customers(lake.sales, lake.customers)


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue, with the cumulative revenue share."""
    lake = Lake(spark, data_dir)
    return customers.compute_revenue_concentration(lake.sales, lake.customers)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by quarter of first purchase."""
    lake = Lake(spark, data_dir)
    return customers.compute_cohort_retention(lake.sales, lake.customers)


def customer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer records by fuzzy name matching."""
    return customers.cluster_names(Lake(spark, data_dir).customers)


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store quarterly buyer sketches, and estimate each product's distinct buyers from them."""
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.edit() as transaction:
        transaction.replace(
            sketches.BUYER_SKETCHES,
            sketches.build_buyer_sketches(Lake(spark, data_dir).sales),
        )
    return sketches.estimate_customer_reach(warehouse.read(sketches.BUYER_SKETCHES))


def approx_deal_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deal size percentiles per region and year."""
    lake = Lake(spark, data_dir)
    return sketches.estimate_deal_size_quantiles(lake.sales, lake.reps)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customers (heavy hitters) in the incoming batch."""
    return sketches.find_frequent_customers(Lake(spark, data_dir).txn_records)
