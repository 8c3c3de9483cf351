"""Customer models. Sales are aggregated to one row per customer before being passed to MLlib."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, expr, inline, lit

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.picking import top_per_group
from tallyhouse.operators.star import (
    PURCHASE_FILTER,
    filter_known_customers,
    filter_known_products,
)
from tallyhouse.sources.scratch import checkpoint, materialize, release

_SEED = 7
_CUSTOMERS_PER_TASK = 100_000
# Training raises an error if it has not converged after this many iterations.
_MAX_ITERATIONS = 500
# Pseudo-count that smooths each cluster's purchase rates toward the global rates.
_PRIOR_CUSTOMERS = 10


def _repartition_deterministically(customers: DataFrame) -> DataFrame:
    """Repartition and sort by key, so seeded training is independent of the input partitioning."""
    materialized = materialize(customers)
    num_partitions = materialized.count() // _CUSTOMERS_PER_TASK + 1
    partitioned = checkpoint(
        materialized.repartition(num_partitions, "cus_id").sortWithinPartitions(
            "cus_id"
        )
    )
    release(materialized)
    return partitioned


def _require_convergence(iterations: int, model_name: str) -> None:
    if iterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the {model_name} model did not converge in {_MAX_ITERATIONS} passes"
        )


def _cluster_points(
    points: DataFrame, num_clusters: int, prediction_col: str, **overrides: object
) -> DataFrame:
    """Assign clusters with k-means, iterating until no centroid moves by more than the tolerance."""
    # The default block solver fails when there are fewer distinct points than clusters.
    params = {"seed": _SEED, "solver": "row", "maxIter": _MAX_ITERATIONS, **overrides}
    model = KMeans(k=num_clusters, predictionCol=prediction_col, **params).fit(points)
    _require_convergence(model.summary.numIter, prediction_col)
    return model.transform(points)


def segment_customers(
    sales: DataFrame, customers: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Cluster customers by k-means on standardized log recency, frequency and mean order value."""
    sales_by_customer = sales.filter("sale_date IS NOT NULL AND total > 0").groupBy(
        "cus_id"
    )
    totals = sales_by_customer.agg(
        expr("count(*) AS sales"),
        expr("avg(total) AS mean_total"),
        expr("max(sale_date) AS last_sale"),
    )
    totals = _repartition_deterministically(filter_known_customers(totals, customers))
    [(latest_date,)] = totals.select(F.max("last_sale")).collect()
    recency = datediff(lit(latest_date).cast("date"), "last_sale").alias(
        "days_since_last"
    )
    rfm = totals.select("cus_id", "sales", "mean_total", recency)
    if latest_date is None:
        return rfm.withColumn("segment", lit(0))

    features = ["ln(sales)", "ln(mean_total)", "log1p(days_since_last)"]
    [moments] = rfm.selectExpr(
        *(f"array(avg({x}), stddev_pop({x}))" for x in features)
    ).collect()
    scaled = (
        f"({x} - {mean}D) / {stddev or 1}D"
        for x, (mean, stddev) in zip(features, moments)
    )
    points = rfm.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled)})"))
    )
    return _cluster_points(points, num_segments, "segment", tol=0.01).drop("features")


def _churn_snapshot(as_of: str, until: str) -> Column:
    """Aggregate a customer's features at ``as_of`` and the churn label for ``[as_of, until)``."""
    orders = f"count_if(sale_date < {as_of})"
    recent_orders = (
        f"{orders} - count_if(sale_date < add_months({as_of}, -{n}))" for n in (6, 12)
    )
    recency = f"datediff({as_of}, max(sale_date) FILTER (WHERE sale_date < {as_of}))"
    tenure = f"datediff({as_of}, min(sale_date))"
    missed_orders = f"{recency} * {orders} / ({tenure} - {recency} + 90)"
    features = (
        f"log1p({feature})"
        for feature in (orders, *recent_orders, recency, tenure, missed_orders)
    )
    churned = f"NOT any(sale_date >= {as_of} AND sale_date < {until})"
    snapshot = f"struct({churned} AS lapsed, array({', '.join(features)}) AS signals)"
    return expr(f"CASE WHEN {orders} > 0 THEN {snapshot} END")


def _build_churn_examples(snapshots: DataFrame, snapshot_col: str) -> DataFrame:
    examples = snapshots.filter(f"{snapshot_col} IS NOT NULL").select(
        "cus_id", f"{snapshot_col}.*"
    )
    labelled = examples.selectExpr("*", "int(lapsed) AS label")
    return labelled.withColumn("features", array_to_vector("signals"))


def score_churn_risk(
    sales: DataFrame, customers: DataFrame, cutoff_date: datetime.date, months: int = 6
) -> DataFrame:
    """Score each customer's ``risk`` of making no purchase for ``months`` months from ``cutoff_date``.

    A logistic regression is trained on a snapshot taken ``months`` earlier, whose labels are fully
    observed by the cutoff. ``lapsed`` is the actual outcome, included for evaluation.
    """
    cutoff = f"DATE '{cutoff_date.isoformat()}'"
    purchases_by_customer = sales.filter(PURCHASE_FILTER).groupBy("cus_id")
    snapshots = purchases_by_customer.agg(
        _churn_snapshot(f"add_months({cutoff}, -{months})", until=cutoff).alias("past"),
        _churn_snapshot(cutoff, until=f"add_months({cutoff}, {months})").alias(
            "present"
        ),
    )
    snapshots = _repartition_deterministically(
        filter_known_customers(snapshots, customers)
    )
    training_set = _build_churn_examples(snapshots, "past")
    scoring_set = _build_churn_examples(snapshots, "present")

    [(num_examples, num_churned)] = training_set.selectExpr(
        "count(*)", "count_if(lapsed)"
    ).collect()
    if num_churned in (0, num_examples):
        base_rate = (num_churned + 1) / (num_examples + 2)
        return scoring_set.select("cus_id", "lapsed", lit(base_rate).alias("risk"))
    model = LogisticRegression(regParam=1e-3, maxIter=_MAX_ITERATIONS, tol=1e-6).fit(
        training_set
    )
    _require_convergence(model.summary.totalIterations, "lapse")
    terms = (
        f"{weight}D * signals[{i}]"
        for i, weight in enumerate(model.coefficients.toArray())
    )
    log_odds = " + ".join([f"{model.intercept}D", *terms])
    return scoring_set.selectExpr(
        "cus_id", "lapsed", f"1 / (1 + exp(-({log_odds}))) AS risk"
    )


def _cluster_by_purchases(order_counts: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster customers by their L2-normalized TF-IDF purchase vectors.

    Every purchased product is a separate feature, and order counts are log-scaled.
    """
    tokens = "array_repeat(string(pdt_id), int(log2(orders)) + 1)"
    bag = expr(f"sort_array(flatten(collect_list({tokens}))) AS bag")
    bags = _repartition_deterministically(order_counts.groupBy("cus_id").agg(bag))
    stages = [
        CountVectorizer(vocabSize=2**31 - 1, inputCol="bag", outputCol="counts"),
        IDF(inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    vectors = Pipeline(stages=stages).fit(bags).transform(bags)
    assignments = _cluster_points(
        vectors, num_clusters, "taste", initMode="random", tol=0.01
    )
    return assignments.select("cus_id", "taste")


def _rank_products_by_cluster(
    order_counts: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Rank products by smoothed purchase rate in each cluster. ``line`` is the zero-based rank."""
    cluster_sizes = dict(assignments.groupBy("taste").count().collect())
    prior = f"{_PRIOR_CUSTOMERS} * count(*) / {sum(cluster_sizes.values())}"
    scores = (
        f"""struct({cluster_id} AS taste,
                   (count_if(taste = {cluster_id}) + {prior}) / {size + _PRIOR_CUSTOMERS} AS score)"""
        for cluster_id, size in cluster_sizes.items()
    )
    by_product = order_counts.join(assignments, "cus_id").groupBy("pdt_id")
    scored = checkpoint(by_product.agg(expr(f"array({', '.join(scores)}) AS scores")))
    exploded = scored.select("pdt_id", inline("scores"))
    numbered = number_rows(
        exploded, ["taste", desc("score"), "pdt_id"], "line", after=-1
    )
    num_products = scored.count()
    rankings = numbered.withColumn("line", col("line") % num_products)
    return broadcast_if_small(rankings, rows=num_products * len(cluster_sizes))


def recommend_products(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    cutoff_date: datetime.date,
    n: int = 5,
    num_clusters: int = 16,
) -> DataFrame:
    """Recommend to each customer ``n`` products they had not purchased before ``cutoff_date``.

    Customers are clustered by purchase history, and ``score`` is the smoothed share of the cluster
    that purchased the product. Products are ranked once per cluster. For a customer with k
    purchased products, the top n unseen ones lie within the top k + n, so the cost scales with
    purchases rather than with customers times products, without missing any candidate.
    """
    purchases = sales.filter(PURCHASE_FILTER).filter(col("sale_date") < cutoff_date)
    order_counts = purchases.groupBy("cus_id", "pdt_id").agg(count("*").alias("orders"))
    order_counts = materialize(
        filter_known_customers(filter_known_products(order_counts, products), customers)
    )
    if order_counts.isEmpty():
        return order_counts.selectExpr("cus_id", "0 AS place", "pdt_id", "0D AS score")

    product_counts = order_counts.groupBy("cus_id").agg(count("*").alias("owned"))
    assignments = materialize(
        _cluster_by_purchases(order_counts, num_clusters).join(product_counts, "cus_id")
    )
    rankings = _rank_products_by_cluster(order_counts, assignments)
    candidate_ranks = assignments.selectExpr(
        "*", f"explode(sequence(0, owned + {n - 1})) AS line"
    )
    unseen = candidate_ranks.join(rankings, ["taste", "line"]).join(
        order_counts, ["cus_id", "pdt_id"], "anti"
    )
    recommendations = top_per_group(unseen, ["cus_id"], col("line"), n, rank="place")
    return recommendations.select("cus_id", "place", "pdt_id", "score")
