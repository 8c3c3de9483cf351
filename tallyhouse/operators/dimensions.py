"""Insert-only product and customer dimensions. Names are matched exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import join_summary, look_up
from tallyhouse.operators.ordering import number_rows
from tallyhouse.tables import LINEAGE_COLUMNS


def _find_first_occurrences(
    txns: DataFrame, dimension: DataFrame, name_col: str, *extra_cols: str
) -> DataFrame:
    """Find the first occurrence per name and ``extra_cols``, for names not in the dimension."""
    grouped = txns.filter(f"{name_col} IS NOT NULL").groupBy(name_col, *extra_cols)
    first_seen = grouped.agg(expr("min(struct(file_name, pos)) AS first"))
    return first_seen.join(dimension.select(name_col), name_col, "anti").select(
        name_col, *extra_cols, "first.*"
    )


def build_new_products(txns: DataFrame, products: DataFrame, max_key: int) -> DataFrame:
    """Assign surrogate keys above ``max_key`` to new products, in order of first occurrence."""
    new_products = _find_first_occurrences(txns, products, "product")
    return number_rows(new_products, list(LINEAGE_COLUMNS), "pdt_id", max_key).select(
        "pdt_id", "product"
    )


def build_new_customers(
    txns: DataFrame, customers: DataFrame, max_key: int
) -> DataFrame:
    """Assign surrogate keys above ``max_key`` to new customers, in order of first occurrence.

    Each new name gets one row per country in the first file that contains it. Later files add no
    rows for that name, which matches the result of loading the files one at a time.
    """
    first_seen = _find_first_occurrences(txns, customers, "customer", "country")
    first_file_expr = "min(file_name) OVER (PARTITION BY customer) AS first_file"
    new_customers = first_seen.selectExpr("*", first_file_expr).filter(
        "file_name = first_file"
    )
    keyed = number_rows(new_customers, list(LINEAGE_COLUMNS), "cus_id", max_key)
    return keyed.select("cus_id", "customer", "country")


def build_key_lookup(dimension: DataFrame, name_col: str, key_col: str) -> DataFrame:
    """Map each name to its lowest surrogate key, which is the key assigned to its sales."""
    return (
        dimension.filter(f"{name_col} IS NOT NULL")
        .groupBy(name_col)
        .agg(F.min(key_col).alias(key_col))
    )


def with_dimension_keys(
    txns: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Look up ``pdt_id`` and ``cus_id`` by name, without fan-out. Null names get null keys."""
    for dimension, name_col, key_col in [
        (products, "product", "pdt_id"),
        (customers, "customer", "cus_id"),
    ]:
        txns = look_up(
            txns, build_key_lookup(dimension, name_col, key_col), name_col, "left"
        )
    return txns


def lookup_customers(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the customers named in ``txns``; ``takes_sales`` flags each name's lowest key."""
    min_keys = build_key_lookup(customers, "customer", "cus_id").withColumnRenamed(
        "cus_id", "lowest"
    )
    referenced = min_keys.join(txns.select("customer").distinct(), "customer")
    return join_summary(customers, referenced, ["customer"]).selectExpr(
        "cus_id", "customer", "country", "cus_id = lowest AS takes_sales"
    )
