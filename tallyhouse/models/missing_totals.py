"""Impute sale totals that were lost during ingestion."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from tallyhouse.functions.periods import in_year
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.star import filter_known_products
from tallyhouse.sources.scratch import materialize, materialize_with_totals

_LOG_PRICE = "ln(total / quantity)"
# Drift saturates over about this many years, so a mistyped century can't produce an extreme price.
_HORIZON = 20


def _estimate_price_levels(training_sales: DataFrame) -> DataFrame:
    """Estimate each product's log price ``level`` at its mean ``time`` from its yearly medians.

    ``moved / spread`` is the weighted least-squares slope of those medians.
    """
    # Round log prices to three decimals to limit cardinality and keep the median's buffer small.
    median_price = expr(f"median(rint(1000 * {_LOG_PRICE})) / 1000 AS price")
    yearly = training_sales.groupBy("pdt_id", "time").agg(
        median_price, expr("count(*) AS n")
    )
    return yearly.groupBy("pdt_id").agg(
        expr("sum(n * price) / sum(n) AS level"),
        expr("sum(n * time) / sum(n) AS level_time"),
        expr(
            "sum(n * time * price) - sum(n * time) / sum(n) * sum(n * price) AS moved"
        ),
        expr("sum(n * time * time) - sum(n * time) / sum(n) * sum(n * time) AS spread"),
    )


def estimate_totals(sales: DataFrame, products: DataFrame, test_year: int) -> DataFrame:
    """Impute missing totals, and predict the known totals of ``test_year`` for evaluation.

    Log price is the product's level, adjusted by a global yearly drift and a rep effect. All three
    are fitted on sales before ``test_year``, using medians and clipped residuals for robustness to
    data entry errors. Unseen products fall back to the mean level.
    """
    valid_sales = sales.filter("quantity > 0").selectExpr(
        "*",
        f"{_HORIZON} * tanh(coalesce(year(sale_date) - {test_year}, -1) / {_HORIZON}) AS time",
    )
    training_sales = valid_sales.filter("total > 0").filter(
        col("sale_date") < datetime.date(test_year, 1, 1)
    )

    levels, (drift, mean_level) = materialize_with_totals(
        filter_known_products(_estimate_price_levels(training_sales), products),
        drift="least(greatest(zeroifnull(sum(moved) / (sum(spread) + 1)), -1), 1)",
        usual="zeroifnull(avg(level))",
    )
    base_log_price = f"coalesce(level + {drift}D * (time - level_time), {mean_level}D)"

    residual = f"least(greatest({_LOG_PRICE} - {base_log_price}, -0.25), 0.25)"
    rep_effect = expr(f"sum({residual}) / (count(*) + 1) AS habit")
    rep_effects = materialize(
        look_up(training_sales, levels, "pdt_id").groupBy("rep_id").agg(rep_effect)
    )

    is_holdout = in_year("sale_date", test_year) & expr("total > 0")
    product_levels = materialize(products.join(levels, "pdt_id", "left"))
    return (
        look_up(
            valid_sales.filter(isnull("total") | is_holdout), product_levels, "pdt_id"
        )
        .transform(look_up, rep_effects, "rep_id", "left")
        .selectExpr(
            "txn_id",
            "if(total IS NULL, 'missing', 'test') AS role",
            "total",
            f"quantity * exp({base_log_price} + zeroifnull(habit)) AS estimated_total",
        )
    )
