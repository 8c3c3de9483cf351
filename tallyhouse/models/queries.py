"""Entry points that train the models on a data directory's sales, holding out the latest period."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import customers, demand, missing_totals, price_effects
from tallyhouse.sources.lake import Lake


def forecast_product_demand(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Forecast each product's quarterly unit sales for ``year``, training on earlier years."""
    lake = Lake(spark, data_dir)
    return demand.forecast_demand(lake.sales, lake.products, year)


def rep_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rep's effect on price, controlling for product and year."""
    lake = Lake(spark, data_dir)
    return price_effects.estimate_rep_price_effects(
        lake.sales, lake.products, lake.reps
    )


def estimate_missing_totals(
    spark: SparkSession, data_dir: str, test_year: int = 2022
) -> DataFrame:
    """Impute totals lost during the load, and predict ``test_year``'s known ones for evaluation."""
    lake = Lake(spark, data_dir)
    return missing_totals.estimate_totals(lake.sales, lake.products, test_year)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by frequency, deal size and recency."""
    lake = Lake(spark, data_dir)
    return customers.segment_customers(lake.sales, lake.customers)


def predict_customer_lapse(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime.date = datetime.date(2022, 7, 1),
) -> DataFrame:
    """Score each customer's churn risk: no purchases in the six months from ``cut_off``."""
    lake = Lake(spark, data_dir)
    return customers.score_churn_risk(lake.sales, lake.customers, cut_off)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    before: datetime.date = datetime.date(2022, 1, 1),
) -> DataFrame:
    """Recommend five new products to each customer, based on purchases before the given date."""
    lake = Lake(spark, data_dir)
    return customers.recommend_products(
        lake.sales, lake.products, lake.customers, before
    )
