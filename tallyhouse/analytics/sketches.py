"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    spark_partition_id,
)

from tallyhouse.functions.periods import sale_period, sale_year
from tallyhouse.operators.star import with_rep
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import Table

BUYER_SKETCHES = Table(
    "buyer_sketches",
    {
        "pdt_id": "bigint",
        "year": "int",
        "quarter": "string",
        "sales": "bigint",
        "buyers": "binary",
    },
)

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the sales count and a HyperLogLog sketch of buyers per product and quarter."""
    valid_sales = sales.filter(
        "pdt_id IS NOT NULL AND cus_id IS NOT NULL AND sale_date IS NOT NULL"
    )
    return valid_sales.groupBy("pdt_id", *sale_period()).agg(
        count("*").alias("sales"),
        hll_sketch_agg("cus_id", _HLL_LG_CONFIG_K).alias("buyers"),
    )


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each product's distinct buyers per year, plus an all-time row with a null year."""
    grouped = sketches.groupingSets([["pdt_id", "year"], ["pdt_id"]], "pdt_id", "year")
    return grouped.agg(
        F.sum("sales").alias("sales"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
    )


def estimate_deal_size_quantiles(
    sales: DataFrame, reps: DataFrame, sketch_size: int = 16_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale totals per region and year.

    KLL sketches store integers exactly, so each estimate is an actual total from its group. The
    normalized rank error is about ``2 / sketch_size``.
    """
    deals = with_rep(sales.filter("total IS NOT NULL"), reps, detail=True)
    sketch_expr = f"kll_sketch_agg_bigint(total, {sketch_size})"
    quantiles = deals.groupBy("region", sale_year()).agg(
        expr("count(*) AS sales"),
        expr(
            f"kll_sketch_get_quantile_bigint({sketch_expr}, array(0.5D, 0.9D, 0.99D)) AS p"
        ),
    )
    return quantiles.selectExpr(
        "region", "year", "sales", "p[0] p50", "p[1] p90", "p[2] p99"
    )


def find_frequent_customers(raw_txns: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find customers that appear in at least ``min_share`` of the records with a customer name.

    Customers below half that share are never returned. Each partition builds a fixed-size
    frequent-items sketch and emits its top k. The count error per name is at most
    ``min_share / 10`` of a partition's rows, so the same relative bound holds for the summed counts.
    """
    top_k = math.ceil(10 / min_share)
    partition_stats = materialize(
        raw_txns.filter("customer != ''")
        .groupBy(spark_partition_id().alias("task"))
        .agg(
            expr("count(*) AS seen"),
            expr(f"approx_top_k(customer, {top_k}, {3 * top_k}) AS leaders"),
        )
    )
    return (
        partition_stats.selectExpr("inline(leaders) AS (customer, records)")
        .groupBy("customer")
        .agg(F.sum("records").alias("records"))
        .withColumn("batch_records", partition_stats.select(F.sum("seen")).scalar())
        .filter(f"records >= {0.75 * min_share} * batch_records")
    )
