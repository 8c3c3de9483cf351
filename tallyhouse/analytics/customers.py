"""Customer analytics: summaries, revenue concentration, cohort retention and name clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    year,
)

from tallyhouse.functions.names import normalize_name_without_spaces
from tallyhouse.functions.periods import quarter_index, quarter_label
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import attach_salted
from tallyhouse.operators.ordering import running_totals
from tallyhouse.operators.star import PURCHASE_FILTER, filter_known_customers
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import CUSTOMERS


def summarize_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency, monetary value, product count and main rep."""
    per_rep = sales.groupBy("cus_id", "rep_id").agg(
        expr("count(*) AS sales"),
        expr("sum(total) AS total_amount"),
        expr("min(sale_date) AS first_sale"),
        expr("max(sale_date) AS last_sale"),
    )
    totals = per_rep.groupBy("cus_id").agg(
        expr("sum(sales) AS sales"),
        expr("sum(total_amount) AS total_amount"),
        expr("min(first_sale) AS first_sale"),
        expr("max(last_sale) AS last_sale"),
        expr(
            "min(struct(-sales, rep_id)) FILTER (WHERE rep_id IS NOT NULL) AS busiest"
        ),
    )
    product_counts = sales.groupBy("cus_id").agg(
        count_distinct("pdt_id").alias("products")
    )
    return (
        customers.join(totals, "cus_id", "left")
        .join(product_counts, "cus_id", "left")
        .withColumn("today", sales.select(F.max("sale_date")).scalar())
        .selectExpr(
            *CUSTOMERS.columns,
            "zeroifnull(sales) AS sales",
            "zeroifnull(products) AS products",
            "total_amount",
            "first_sale",
            "last_sale",
            "datediff(today, last_sale) AS days_since_last",
            "busiest.rep_id AS main_rep_id",
        )
    )


def compute_revenue_concentration(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank customers with positive revenue and compute the cumulative share at each rank."""
    totals = sales.groupBy("cus_id").agg(F.sum("total").alias("total_amount"))
    ranked = running_totals(
        filter_known_customers(totals, customers).filter("total_amount > 0"),
        [desc("total_amount"), "cus_id"],
        place="1",
        cumulative_amount="total_amount",
    )
    total_revenue = ranked.select(F.sum("total_amount")).scalar()
    return ranked.withColumn(
        "cumulative_share", col("cumulative_amount") / total_revenue
    )


def compute_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute quarterly retention for customer cohorts defined by quarter of first purchase."""
    purchases = sales.filter(PURCHASE_FILTER).selectExpr(
        "cus_id", "trunc(sale_date, 'QUARTER') AS quarter"
    )
    active_quarters = purchases.groupBy("cus_id").agg(
        collect_set("quarter").alias("quarters")
    )
    active_counts = (
        filter_known_customers(active_quarters, customers)
        .selectExpr("array_min(quarters) AS cohort", "explode(quarters) AS quarter")
        .groupBy("cohort", "quarter")
        .agg(count("*").alias("active_customers"))
    )
    # Every customer is active in the cohort's first quarter, so the max count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return active_counts.select(
        year("cohort").alias("cohort_year"),
        quarter_label("cohort").alias("cohort_quarter"),
        (quarter_index("quarter") - quarter_index("cohort")).alias("quarters_since"),
        "active_customers",
        cohort_size.alias("cohort_size"),
    ).selectExpr("*", "active_customers / cohort_size AS retention")


def _split_hash_exprs(seed: int) -> tuple[str, str]:
    """Build SQL that hashes a name split before a character, and split with it removed.

    Prefix characters are hashed with their offset from the start, and suffix characters with their
    offset from the end. Cumulative XORs then hash all splits in time linear in the name's length.
    """
    prefix_hash = f"xxhash64({seed}, at, letter)"
    suffix_hash = f"xxhash64({seed}, at - size, letter)"
    running_window = "OVER (PARTITION BY owner ORDER BY at ROWS UNBOUNDED PRECEDING)"
    full_window = """OVER (PARTITION BY owner ORDER BY at
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    split_after = f"bit_xor({prefix_hash} ^ {suffix_hash}) {running_window} ^ bit_xor({suffix_hash}) {full_window}"
    split_around = f"{split_after} ^ {prefix_hash}"
    return (
        f"{split_around} ^ {suffix_hash} AS before{seed}",
        f"{split_around} AS around{seed}",
    )


def _find_single_edit_edges(distinct_names: DataFrame) -> DataFrame:
    """Build edges connecting distinct names that differ by one insertion, deletion or substitution.

    Two names have edit distance 1 if and only if both can be split into the same prefix and suffix,
    either between two characters or by removing one. Splits are compared by 128-bit hash. The
    number of names sharing a split is bounded by the alphabet size, and each is linked to the
    group's minimum id instead of pairwise.
    """
    num_partitions = get_shuffle_partitions(distinct_names.sparkSession)
    return (
        distinct_names.repartition(num_partitions, "owner")
        # Append a sentinel space so that the split after the last character is included.
        .selectExpr("owner", "name || ' ' AS closed", "length(name) + 1 AS size")
        .selectExpr("owner", "size", "posexplode(split(closed, '')) AS (at, letter)")
        .selectExpr("owner", *_split_hash_exprs(1), *_split_hash_exprs(2))
        .selectExpr(
            "owner", "stack(2, before1, before2, around1, around2) AS (hash1, hash2)"
        )
        .selectExpr("owner AS a", "min(owner) OVER (PARTITION BY hash1, hash2) AS b")
    )


def cluster_names(customers: DataFrame) -> DataFrame:
    """Cluster customers transitively by names within edit distance 1, ignoring case and spaces."""
    normalized = customers.select(
        "cus_id", normalize_name_without_spaces("customer").alias("name")
    ).filter("name != ''")
    agg_exprs = F.min("cus_id").alias("owner"), count("*").alias("count")
    distinct_names = materialize(normalized.groupBy("name").agg(*agg_exprs))
    with_canonical_id = attach_salted(
        normalized, distinct_names, ["name"], size="count", spread="cus_id"
    )
    same_name_edges = with_canonical_id.selectExpr("cus_id AS a", "owner AS b")
    components = connected_components(
        same_name_edges.unionByName(_find_single_edit_edges(distinct_names))
    )
    clusters = components.toDF("cus_id", "cluster_id")
    cluster_sizes = materialize(clusters.groupBy("cluster_id").count())
    with_cluster_size = attach_salted(
        clusters, cluster_sizes, ["cluster_id"], size="count", spread="cus_id"
    )
    return customers.join(with_cluster_size, "cus_id", "left").selectExpr(
        "cus_id",
        "coalesce(cluster_id, cus_id) AS cluster_id",
        "coalesce(count, 1) AS cluster_size",
    )
