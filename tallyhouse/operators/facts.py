"""Quarterly product and rep facts. Undated sales are grouped under a null year and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.money import exact_mean, money_sum
from tallyhouse.functions.periods import sale_period
from tallyhouse.operators.star import with_product, with_rep
from tallyhouse.tables import MONEY, PRODUCT_FACTS, REP_FACTS, union_by_name


def aggregate_regional_totals(
    sales: DataFrame, reps: DataFrame, product_col: str
) -> DataFrame:
    """Sum sales and units by ``product_col``, year, quarter and rep territory."""
    grouped = with_rep(sales, reps, detail=True).groupBy(
        product_col, *sale_period(), "region"
    )
    return grouped.agg(
        money_sum("total").alias("total_sales"), F.sum("quantity").alias("total_units")
    )


def product_facts(sales: DataFrame, products: DataFrame, reps: DataFrame) -> DataFrame:
    """Aggregate sales and units by product, year, quarter and region.

    The region is the rep's territory, not the customer's country. Amounts are summed without
    currency conversion, and sales without a known rep or product are excluded.
    """
    totals = aggregate_regional_totals(sales, reps, "pdt_id")
    return with_product(totals, products).select(*PRODUCT_FACTS.columns)


def rep_facts(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Compute the count, sum and mean of non-null sale totals per known rep, year and quarter."""
    totals = sales.groupBy("rep_id", *sale_period()).agg(
        count("total").alias("total_transactions"),
        money_sum("total").alias("total_sold_amount"),
    )
    return with_average(with_rep(totals, reps)).select(*REP_FACTS.columns)


def with_average(totals: DataFrame) -> DataFrame:
    """Derive a rep fact's mean from its sum and count, which are additive while means are not."""
    mean = exact_mean(col("total_sold_amount"), col("total_transactions"), places=2)
    return totals.withColumn("average_sold_amount", mean.cast(MONEY))


def union_facts(by_product: DataFrame, by_rep: DataFrame) -> DataFrame:
    """Union product facts and rep facts under a common schema."""
    by_product = by_product.selectExpr(
        f"'{PRODUCT_FACTS.name}' AS fact_table",
        "pdt_id AS member_id",
        "product_name AS member_name",
        "year",
        "quarter",
        "region",
        "total_sales AS amount",
        "total_units",
    )
    by_rep = by_rep.selectExpr(
        f"'{REP_FACTS.name}' AS fact_table",
        "rep_id AS member_id",
        "rep_name AS member_name",
        "year",
        "quarter",
        "total_sold_amount AS amount",
        "total_transactions",
        "average_sold_amount",
    )
    return union_by_name(by_product, by_rep)
