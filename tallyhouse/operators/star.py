"""Star schema inner joins from sales, or sales aggregates, to the dimensions.

No join uses a broadcast hint. Callers aggregate before joining wherever the result's grain allows.
Callers that join individual sales set ``detail``, which salts hot keys when the dimension is too
large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.names import full_name
from tallyhouse.operators.joins import look_up

PURCHASE_FILTER = "sale_date IS NOT NULL AND quantity > 0"


def with_rep(df: DataFrame, reps: DataFrame, detail: bool = False) -> DataFrame:
    """Inner join to ``reps``, adding ``rep_name`` and ``region`` (the rep's territory)."""
    rep_dim = reps.select(
        "rep_id", full_name().alias("rep_name"), expr("territory AS region")
    )
    return look_up(df, rep_dim, "rep_id") if detail else df.join(rep_dim, "rep_id")


def with_product(df: DataFrame, products: DataFrame, detail: bool = False) -> DataFrame:
    """Inner join to ``products``, adding ``product_name``."""
    product_dim = products.selectExpr("pdt_id", "product AS product_name")
    return (
        look_up(df, product_dim, "pdt_id") if detail else df.join(product_dim, "pdt_id")
    )


def filter_known_reps(df: DataFrame, reps: DataFrame) -> DataFrame:
    """Keep rows whose rep exists."""
    return df.join(reps, "rep_id", "semi")


def filter_known_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Keep rows whose product exists."""
    return df.join(products, "pdt_id", "semi")


def filter_known_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep rows whose customer exists."""
    return df.join(customers, "cus_id", "semi")
