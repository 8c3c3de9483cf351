"""Checks for primary and foreign key constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.operators.joins import look_up


class KeyViolation(ValueError):
    """Raised when rows about to be published violate a key constraint."""


def require_no_violations(violations: DataFrame, constraint: str) -> None:
    """Raise ``KeyViolation`` with a few sample rows if ``violations`` is not empty."""
    if violation_count := violations.count():
        raise KeyViolation(
            f"{constraint}: {violation_count} found, such as {violations.take(3)}"
        )


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Find null and duplicate values in a primary key column."""
    return df.groupBy(key).count().filter(f"{key} IS NULL OR count > 1")


def find_invalid_rep_ids(reps: DataFrame) -> DataFrame:
    """Find null and duplicate IDs within each file of typed rep records."""
    id_counts = reps.groupBy("file_name", "rep_id").agg(
        count("*").alias("records"), F.min("pos").alias("first_pos")
    )
    return id_counts.filter("rep_id IS NULL OR records > 1").selectExpr(
        "file_name",
        "rep_id",
        "if(rep_id IS NULL, 'null_id', 'repeated') AS problem",
        "records",
        "first_pos",
    )


def find_foreign_key_violations(
    sales: DataFrame, reps: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find each sale's non-null foreign keys that have no match in their dimension table.

    Each key is checked separately, so joining a large dimension shuffles only two columns.
    """
    dimensions = {"rep_id": reps, "cus_id": customers, "pdt_id": products}
    violations = (
        sales.filter(f"{key} IS NOT NULL")
        .transform(look_up, dimension, key, "anti")
        .selectExpr("txn_id", f"'{key}' AS column_name", f"{key} AS missing_id")
        for key, dimension in dimensions.items()
    )
    return reduce(DataFrame.unionByName, violations)


def find_missing_dimension_keys(
    sales: DataFrame, reps: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find the distinct foreign keys missing from their dimensions, in one scan of ``sales``."""
    dimensions = {"rep_id": reps, "cus_id": customers, "pdt_id": products}
    stack_args = ", ".join(f"'{key}', {key}" for key in dimensions)
    all_keys = sales.selectExpr(
        f"stack(3, {stack_args}) AS (column_name, missing_id)", "false AS held"
    )
    for key, dimension in dimensions.items():
        all_keys = all_keys.union(dimension.selectExpr(f"'{key}'", key, "true"))
    distinct_keys = all_keys.groupBy("column_name", "missing_id").agg(
        F.max("held").alias("held")
    )
    return distinct_keys.filter("missing_id IS NOT NULL AND NOT held").drop("held")
