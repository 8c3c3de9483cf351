"""Sales rep analytics: performance, commissions and shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    year,
)

from tallyhouse.functions.names import full_name
from tallyhouse.functions.periods import QUARTERS, sale_period, sale_year
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.ordering import rank_within
from tallyhouse.operators.star import (
    filter_known_customers,
    filter_known_reps,
    with_rep,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import MONEY

_BILLED_FILTER = "sale_date IS NOT NULL AND total IS NOT NULL"


def compute_ytd_sales(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Compute each rep's quarterly sales, year-to-date (YTD) sales and YTD rank in the region."""
    quarter_structs = (
        f"""struct('{label}' AS quarter,
                   sum(if(quarter(sale_date) = {n}, total, 0)) AS quarter_amount,
                   sum(if(quarter(sale_date) <= {n}, total, 0)) AS ytd_amount)"""
        for n, label in enumerate(QUARTERS, start=1)
    )
    grouped = sales.filter(_BILLED_FILTER).groupBy("rep_id", sale_year())
    yearly_sales = grouped.agg(expr(f"array({', '.join(quarter_structs)}) AS quarters"))
    quarterly_sales = with_rep(yearly_sales, reps).select(
        "rep_id", "year", "region", inline("quarters")
    )
    ranked = rank_within(
        quarterly_sales, ["region", "year", "quarter"], "ytd_amount", "rep_id", "rank"
    )
    return ranked.selectExpr(
        "rep_id",
        "year",
        "quarter",
        "region",
        f"CAST(quarter_amount AS {MONEY}) AS quarter_amount",
        f"CAST(ytd_amount AS {MONEY}) AS ytd_amount",
        "int(rank) AS region_rank",
    )


def compute_commissions(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Compute net sales and payout per rep, quarter and currency. The rate is a percentage."""
    grouped = sales.filter(_BILLED_FILTER).groupBy("rep_id", *sale_period(), "currency")
    return (
        grouped.agg(F.sum("total").alias("net_amount"))
        .join(reps, "rep_id")
        .select(
            "rep_id",
            full_name().alias("rep_name"),
            "year",
            "quarter",
            "currency",
            "net_amount",
            expr("net_amount * commission / 100 AS payout"),
        )
    )


def find_idle_reps(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """For each year with sales, return the reps who had none and their last prior sale date.

    Each rep has one date per active year, so array sizes are bounded by the number of years.
    """
    dated_sales = sales.filter("sale_date IS NOT NULL")
    rep_years = dated_sales.groupBy("rep_id", sale_year()).agg(
        F.max("sale_date").alias("last_sale")
    )
    all_years = rep_years.select(collect_set(year("last_sale"))).scalar()
    rep_activity = rep_years.groupBy("rep_id").agg(
        collect_list("year").alias("years"),
        collect_list("last_sale").alias("last_sales"),
    )
    idle_years = array_except(all_years, coalesce("years", array()))
    return (
        reps.join(rep_activity, "rep_id", "left")
        .withColumn("idle_years", idle_years)
        .withColumn("year", explode("idle_years"))
        .select(
            "rep_id",
            "year",
            full_name().alias("rep_name"),
            expr("territory AS region"),
            expr(
                "array_max(filter(last_sales, day -> year(day) < year)) AS last_sale_before"
            ),
        )
    )


def group_reps_by_shared_customers(
    sales: DataFrame, reps: DataFrame, customers: DataFrame
) -> DataFrame:
    """Group reps into connected components based on shared customers.

    Each rep is linked only to the minimum rep id of each of their customers. This gives the same
    components as linking a customer's reps pairwise, with just one edge per customer-rep pair.
    """
    pairs = sales.select("cus_id", "rep_id").distinct()
    valid_pairs = materialize(
        filter_known_customers(filter_known_reps(pairs, reps), customers)
    )
    min_reps = valid_pairs.groupBy("cus_id").agg(F.min("rep_id").alias("anchor"))
    edges = join_summary(valid_pairs, min_reps, ["cus_id"]).selectExpr(
        "rep_id AS a", "anchor AS b"
    )
    members = (
        reps.join(
            connected_components(edges).toDF("rep_id", "component"), "rep_id", "left"
        )
        .join(min_reps.groupBy(expr("anchor AS rep_id")).count(), "rep_id", "left")
        .selectExpr(
            "rep_id",
            "coalesce(component, rep_id) group_id",
            "zeroifnull(count) anchored",
        )
    )
    group_counts = members.groupBy("group_id").agg(
        count("*").alias("group_reps"), F.sum("anchored").alias("group_customers")
    )
    return join_summary(members, group_counts, ["group_id"]).drop("anchored")
