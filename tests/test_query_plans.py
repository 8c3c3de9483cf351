"""Tests for physical plan properties that determine whether a job scales on a cluster."""

import re

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tallyhouse.analytics import queries
from tallyhouse.catalog import QUERIES
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dimensions import with_dimension_keys
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.star import with_rep
from tallyhouse.quality.queries import audit_sample
from tallyhouse.session import overridden_settings
from tests.plan_guard import UNSCALABLE_PLAN_PATTERN, explain_plan
from tests.support import assert_same_rows

READ_ONLY_PATTERN = "analytics|quality"

# Simulate cluster-scale inputs, where no table is small enough to broadcast.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.enabled": False,
}


def final_plan(df):
    df.collect()
    return explain_plan(df, "formatted")


def test_pattern_detects_unscalable_plans(lake):
    assert UNSCALABLE_PLAN_PATTERN.search(explain_plan(lake.reps.join(lake.products)))
    assert UNSCALABLE_PLAN_PATTERN.search(
        explain_plan(lake.reps.selectExpr("rank() OVER (ORDER BY rep_id)"))
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if re.search(READ_ONLY_PATTERN, query.__module__)
    ],
)
def test_no_cross_join_row_udf_or_unpartitioned_window(spark, awkward_dir, name):
    assert not UNSCALABLE_PLAN_PATTERN.search(
        explain_plan(QUERIES[name](spark, awkward_dir))
    )


@pytest.mark.parametrize("query", [queries.top_products_by_region, audit_sample])
def test_top_n_applies_partial_window_group_limit_before_shuffle(
    spark, typical_dir, query
):
    assert re.search(r"rank\(.*\), \d+, Partial", final_plan(query(spark, typical_dir)))


def rows_per_task(spark, build_join):
    """Run a join with automatic broadcasts and AQE disabled, and return the row count per partition."""
    with overridden_settings(spark, LARGE_INPUT_SETTINGS):
        return [
            count
            for _, count in build_join().groupBy(spark_partition_id()).count().collect()
        ]


def test_dimension_lookup_spreads_hot_and_null_customer_keys_across_tasks(spark):
    customer_expr = "string(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END) AS customer"
    txns_df = spark.range(90_000, numPartitions=32).selectExpr(
        "string(id) AS product", customer_expr
    )
    products_df = spark.range(1000).selectExpr("id AS pdt_id", "string(id) AS product")
    customers_df = products_df.toDF("cus_id", "customer")
    row_counts = rows_per_task(
        spark, lambda: with_dimension_keys(txns_df, products_df, customers_df)
    )
    assert sum(row_counts) == 90_000 and max(row_counts) < 10_000


def test_rep_join_spreads_hot_key_across_tasks(spark, lake):
    sales_df = spark.range(90_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 887, -id) AS rep_id"
    )
    row_counts = rows_per_task(
        spark, lambda: with_rep(sales_df, lake.reps, detail=True)
    )
    assert sum(row_counts) == 30_000 and max(row_counts) < 10_000


def rows_per_file(spark, job):
    """Like ``rows_per_task``, but count rows per output file for a job that materializes its last join."""
    with overridden_settings(
        spark, {**LARGE_INPUT_SETTINGS, "spark.sql.shuffle.partitions": 16}
    ):
        return [
            count for _, count in job().groupBy(input_file_name()).count().collect()
        ]


def test_connected_components_spreads_large_component_across_tasks(spark):
    skewed_edges_df = spark.range(1, 30_000).selectExpr(
        "if(id = 2, 1L, 0L) AS a", "id AS b"
    )
    row_counts = rows_per_file(spark, lambda: connected_components(skewed_edges_df))
    assert sum(row_counts) == 30_000 and max(row_counts) < 20_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, lake, how):
    sales_df = lake.sales.selectExpr(
        "*", "explode(sequence(1, if(rep_id = 887, 20, 1)))"
    )
    with overridden_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        salted_df = look_up(sales_df, lake.reps, "rep_id", how)
    assert "_salt" in explain_plan(salted_df)
    assert_same_rows(salted_df, sales_df.join(lake.reps, "rep_id", how))
