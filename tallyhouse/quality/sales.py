"""Audits of the stored sales and the fact tables built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, sha2

from tallyhouse.functions.periods import sale_period, sale_year
from tallyhouse.operators.joins import join_summary, attach_salted, look_up
from tallyhouse.operators.medians import lower_medians
from tallyhouse.operators.picking import top_per_group
from tallyhouse.operators.star import PURCHASE_FILTER, filter_known_products, with_rep
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import MONEY, PRODUCT_FACTS, REP_FACTS, SALES, Table

# Limits of the reporting database's VARCHAR(50), DECIMAL(10,2), INT and YEAR columns.
_TYPE_LIMIT_CHECKS = {
    "string": "length({}) <= 50",
    MONEY: "abs({}) <= 99999999.99",
    "bigint": "{} BETWEEN -2147483648 AND 2147483647",
    "int": "{} BETWEEN 1901 AND 2155",
}


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Find sales that match an earlier sale on every column except ``txn_id``."""
    non_key_columns = [name for name in SALES.columns if name != SALES.key]
    groups = sales.groupBy(*non_key_columns).agg(
        F.min("txn_id").alias("first_txn_id"), count("*").alias("copies")
    )
    duplicate_groups = materialize(groups.filter("copies > 1"))
    return (
        attach_salted(
            sales, duplicate_groups, non_key_columns, size="copies", spread="txn_id"
        )
        .filter("txn_id > first_txn_id")
        .select("txn_id", "first_txn_id", "copies", "total")
    )


def find_price_outliers(
    sales: DataFrame, products: DataFrame, factor: float = 3
) -> DataFrame:
    """Find unit prices more than ``factor`` times above or below their product's yearly median."""
    unit_prices = sales.filter(f"{PURCHASE_FILTER} AND total > 0").select(
        "txn_id", "pdt_id", sale_year(), expr("total / quantity AS unit_price")
    )
    medians = lower_medians(
        unit_prices, ["pdt_id", "year"], "unit_price", "median_price"
    )
    direction = expr(f"""CASE WHEN unit_price > {factor} * median_price THEN 'high'
                 WHEN {factor} * unit_price < median_price THEN 'low' END""")
    with_medians = join_summary(
        unit_prices, filter_known_products(medians, products), ["pdt_id", "year"]
    )
    return with_medians.withColumn("direction", direction).filter(
        "direction IS NOT NULL"
    )


def draw_audit_sample(
    sales: DataFrame, reps: DataFrame, n: int = 25, salt: str = "audit"
) -> DataFrame:
    """Sample the ``n`` sales per region and year with the lowest SHA-256 of ``salt:txn_id``.

    The same salt reproduces the sample. ``weight`` is the number of sales each row represents.
    """
    stratum_keys = ["region", "year"]
    population = with_rep(sales, reps, detail=True).select(
        "txn_id", "region", sale_year(), "total"
    )
    sample_hash = sha2(concat(lit(f"{salt}:"), col("txn_id").cast("string")), 256)
    sample = top_per_group(
        population.withColumn("ticket", sample_hash), stratum_keys, col("ticket"), n
    )
    rep_counts = with_rep(sales.groupBy("rep_id", sale_year()).count(), reps)
    stratum_sizes = rep_counts.groupBy(*stratum_keys).agg(
        F.sum("count").alias("stratum_sales")
    )
    return join_summary(sample, stratum_sizes, stratum_keys).selectExpr(
        *population.columns,
        "stratum_sales",
        f"stratum_sales / least(stratum_sales, {n}) AS weight",
    )


def sales_by_currency(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Aggregate sales by region, quarter and currency; ``mixed`` flags multi-currency facts."""
    totals = (
        with_rep(sales, reps, detail=True)
        .groupBy("region", *sale_period(), "currency")
        .agg(count("*").alias("sales"), F.sum("total").alias("total_amount"))
    )
    currency_count = count("currency").over(
        Window.partitionBy("region", "year", "quarter")
    )
    return totals.withColumn("mixed", currency_count > 1)


def find_oversized_facts(product_facts: DataFrame, rep_facts: DataFrame) -> DataFrame:
    """Find fact values that are out of range for the reporting database's column types."""

    def find_violations(
        facts: DataFrame, table: Table, id_column: str, region_expr: str
    ) -> DataFrame:
        checks = (
            f"CASE WHEN NOT {_TYPE_LIMIT_CHECKS[data_type].format(name)} THEN '{name}' END"
            for name, data_type in table.columns.items()
        )
        return facts.selectExpr(
            f"'{table.name}' AS fact_table",
            f"{id_column} AS member_id",
            "year",
            "quarter",
            f"string({region_expr}) AS region",
            f"explode(array({', '.join(checks)})) AS column_name",
        ).filter("column_name IS NOT NULL")

    product_violations = find_violations(
        product_facts, PRODUCT_FACTS, "pdt_id", "region"
    )
    return product_violations.unionByName(
        find_violations(rep_facts, REP_FACTS, "rep_id", "NULL")
    )


def reconcile_facts(
    sales: DataFrame,
    products: DataFrame,
    reps: DataFrame,
    product_facts: DataFrame,
    rep_facts: DataFrame,
) -> DataFrame:
    """Reconcile quarterly sales against the fact table totals and the amounts they exclude.

    If the facts are up to date, ``sales_amount - without_rep`` equals ``rep_facts_amount``, and
    ``rep_facts_amount - without_product`` equals ``product_facts_amount``.
    """
    sales_totals = (
        look_up(sales, reps.selectExpr("rep_id", "true AS has_rep"), "rep_id", "left")
        .transform(
            look_up,
            products.selectExpr("pdt_id", "true AS has_product"),
            "pdt_id",
            "left",
        )
        .groupBy(*sale_period())
        .agg(
            expr("count(*) AS sales"),
            expr("sum(total) AS sales_amount"),
            expr("sum(total) FILTER (WHERE has_rep IS NULL) AS without_rep"),
            expr(
                "sum(total) FILTER (WHERE has_rep AND has_product IS NULL) AS without_product"
            ),
        )
    )
    by_rep = rep_facts.selectExpr(
        "year", "quarter", "total_sold_amount AS rep_facts_amount"
    )
    by_product = product_facts.selectExpr(
        "year", "quarter", "total_sales AS product_facts_amount"
    )
    combined = sales_totals.unionByName(by_rep, allowMissingColumns=True).unionByName(
        by_product, allowMissingColumns=True
    )
    amount_columns = [
        name for name in combined.columns if name not in ("year", "quarter", "sales")
    ]
    return combined.groupBy("year", "quarter").agg(
        expr("zeroifnull(sum(sales)) AS sales"),
        *(
            expr(f"CAST(zeroifnull(sum({name})) AS {MONEY}) AS {name}")
            for name in amount_columns
        ),
    )
