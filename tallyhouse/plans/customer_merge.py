"""Deduplicate customers whose names differ only in case or whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from tallyhouse.functions.names import normalize_name
from tallyhouse.operators.joins import attach_salted, look_up
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Edition, Warehouse
from tallyhouse.tables import CUSTOMER_KEY_MAP, CUSTOMERS, SALES


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Map each duplicate to the lowest key with the same normalized name and exact country."""
    normalized = customers.filter("customer IS NOT NULL").withColumn(
        "name", normalize_name("customer")
    )
    groups = normalized.groupBy("name", "country").agg(
        F.min("cus_id").alias("survivor_id"), count("*").alias("members")
    )
    duplicate_groups = materialize(groups.filter("members > 1"))
    members = attach_salted(
        normalized,
        duplicate_groups,
        ["name", "country"],
        size="members",
        spread="cus_id",
    )
    return members.filter("cus_id != survivor_id").select(*CUSTOMER_KEY_MAP.columns)


def merge_duplicate_customers(warehouse: Warehouse) -> Edition:
    """Drop duplicate customers and remap their sales to the surviving keys in a single commit.

    Dropped keys are never reused, and later sales under a duplicate's name map to its survivor.
    """
    with warehouse.edit() as draft:
        customers = draft.require(CUSTOMERS, SALES).read(CUSTOMERS)
        key_map = draft.append(CUSTOMER_KEY_MAP, find_duplicate_customers(customers))
        if not key_map.isEmpty():
            sales = draft.read(SALES, lineage=True)
            sales = look_up(sales, key_map.drop("customer"), "cus_id", "left")
            remapped_sales = sales.withColumn(
                "cus_id", coalesce("survivor_id", "cus_id")
            )
            run_concurrently(
                draft.spark,
                lambda: draft.revise(
                    CUSTOMERS, customers.join(key_map, "cus_id", "anti")
                ),
                lambda: draft.revise(SALES, remapped_sales),
            )
    return warehouse.latest()


def summarize_merged_customers(snapshot: Edition) -> DataFrame:
    """Return each customer with its merged row count and its current sales count and total."""
    duplicate_counts = (
        snapshot.read(CUSTOMER_KEY_MAP).groupBy(expr("survivor_id AS cus_id")).count()
    )
    sales_by_customer = snapshot.read(SALES).groupBy("cus_id")
    totals = sales_by_customer.agg(
        count("*").alias("sales"), F.sum("total").alias("total_amount")
    )
    return (
        snapshot.read(CUSTOMERS)
        .join(duplicate_counts, "cus_id", "left")
        .join(totals, "cus_id", "left")
        .selectExpr(
            *CUSTOMERS.columns,
            "1 + zeroifnull(count) AS merged_rows",
            "zeroifnull(sales) AS sales",
            "total_amount",
        )
    )
