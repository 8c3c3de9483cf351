"""Evaluate models on held-out sales and check that those sales do not leak into training."""

import datetime
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.models import queries
from tallyhouse.models.price_effects import fit_rep_effects
from tallyhouse.sql_specs import expand
from tests.support import SCHEMAS, assert_same_rows, rows, sql, write_lake


@pytest.fixture(params=["typical", "large"])
def ample_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def copy_lake_with_sales(data_dir, target_dir, sales_sql):
    """Copy the stored tables in ``data_dir``, replacing the sales with the result of ``sales_sql``."""
    stored_tables = {
        name: sql(data_dir, f"FROM {name}")
        for name in SCHEMAS
        if name.startswith("stored")
    }
    return write_lake(
        target_dir, **{**stored_tables, "stored_sales": sql(data_dir, sales_sql)}
    )


def test_forecasts_cover_all_products_with_sales_history(spark, data_dir):
    result = rows(queries.forecast_product_demand(spark, data_dir))
    expected = sql(
        data_dir,
        """SELECT pdt_id, 'Q' || q,
                  sum(if(year(sale_date) = 2022 AND quarter(sale_date) = q, quantity, 0)),
                  sum(if(year(sale_date) = 2021 AND quarter(sale_date) = q, quantity, 0))
           FROM (SELECT *, unnest([1, 2, 3, 4]) AS q FROM stored_sales WHERE quantity IS NOT NULL)
           JOIN stored_products USING (pdt_id)
           GROUP BY pdt_id, q HAVING min(year(sale_date)) < 2022""",
    )
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row[4] < math.inf for row in result)


@pytest.mark.parametrize("year", [2021, 2022])
def test_forecasts_outperform_seasonal_naive_baseline(spark, ample_dir, year):
    result = rows(queries.forecast_product_demand(spark, ample_dir, year))
    forecast_error = sum(abs(actual - forecast) for _, _, actual, _, forecast in result)
    assert forecast_error < sum(
        abs(actual - prior) for _, _, actual, prior, _ in result
    )


def test_estimates_cover_missing_and_held_out_totals(spark, data_dir):
    result = rows(queries.estimate_missing_totals(spark, data_dir))
    expected = sql(
        data_dir,
        """SELECT txn_id, if(total IS NULL, 'missing', 'test'), total
           FROM stored_sales JOIN stored_products USING (pdt_id)
           WHERE quantity > 0 AND (total IS NULL OR total > 0 AND year(sale_date) = 2022)""",
    )
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 < row[3] < math.inf for row in result)


def test_estimated_totals_have_low_median_relative_error(spark, typical_dir):
    result = rows(queries.estimate_missing_totals(spark, typical_dir))
    relative_errors = [
        abs(estimate - total) / total
        for _, role, total, estimate in result
        if role == "test"
    ]
    assert statistics.median(relative_errors) < 0.03


def reference_price_indexes(data_dir):
    sales = sql(
        data_dir,
        expand("""SELECT rep_id, (pdt_id, year), ln(total / quantity)
               FROM {{sales_of_reps_and_products}}
               WHERE year IS NOT NULL AND quantity > 0 AND total > 0"""),
    )
    rep_counts = Counter(rep for rep, _, _ in sales)
    index = {
        feature: n
        for n, feature in enumerate(
            [*rep_counts, *{product_year for _, product_year, _ in sales}]
        )
    }
    matrix = np.diag([float(feature in rep_counts) for feature in index])
    rhs = np.zeros(len(index))
    for rep, product_year, log_price in sales:
        feature_indices = [index[rep], index[product_year]]
        matrix[np.ix_(feature_indices, feature_indices)] += 1
        rhs[feature_indices] += log_price
    effects = np.linalg.solve(matrix, rhs)
    return {
        rep: (count, math.exp(effects[index[rep]])) for rep, count in rep_counts.items()
    }


def assert_exact_price_indexes(spark, data_dir):
    result = {
        row[0]: row[1:] for row in rows(queries.rep_price_effects(spark, data_dir))
    }
    expected = reference_price_indexes(data_dir)
    assert result == {
        rep: pytest.approx(pair, rel=2e-8) for rep, pair in expected.items()
    }


def test_price_effects_match_closed_form_solution(spark, data_dir):
    assert_exact_price_indexes(spark, data_dir)


def test_price_effects_converge_when_reps_share_few_products(spark, tmp_path):
    sale_date = datetime.date(2021, 1, 1)
    rep_product_pairs = [
        (rep, product) for rep in range(8) for product in (rep, rep + 1)
    ] * 30 + [(9, 20)]
    lake_dir = write_lake(
        tmp_path,
        stored_sales=[
            (txn_id, rep, None, product, sale_date, 1, None, 100 + 9 * rep + product**2)
            for txn_id, (rep, product) in enumerate(rep_product_pairs)
        ],
        stored_reps=[(rep,) for rep in range(10)],
        stored_products=[(product,) for product in range(21)],
    )
    assert_exact_price_indexes(spark, lake_dir)


def test_price_effects_converge_despite_rounding_errors_from_large_sale_counts(spark):
    effects = {rep: 0.01 * (rep - 3) for rep in range(7)}
    aggregated_sales = [
        (
            rep,
            product,
            2021,
            10**11 // (1 + rep * product) ** 2,
            effect + math.log(3 + product),
        )
        for rep, effect in effects.items()
        for product in range(9)
    ]
    df = spark.createDataFrame(
        aggregated_sales, ["rep_id", "pdt_id", "year", "sales", "value"]
    )
    result = dict(rows(fit_rep_effects(df, max_steps=25).drop("sales")))
    assert result == pytest.approx(effects, abs=1e-9)


def test_segments_report_rfm_features_for_each_paying_customer(spark, data_dir):
    result = rows(queries.customer_segments(spark, data_dir))
    expected = sql(
        data_dir,
        """SELECT cus_id, count(*), avg(total), max(max(sale_date)) OVER () - max(sale_date)
           FROM stored_sales JOIN stored_customers USING (cus_id)
           WHERE sale_date IS NOT NULL AND total > 0 GROUP BY cus_id""",
    )
    assert_same_rows([row[:4] for row in result], expected)
    assert {row[4] for row in result} <= set(range(5))


def test_segments_converge_with_low_within_cluster_variance(spark, ample_dir):
    result = np.array(rows(queries.customer_segments(spark, ample_dir)))
    features, segments = np.log(result[:, 1:4] + [0, 0, 1]), result[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_lapse_risks_cover_all_customers_with_purchases_before_cutoff(spark, data_dir):
    result = rows(queries.predict_customer_lapse(spark, data_dir))
    expected = sql(
        data_dir,
        expand(
            """SELECT cus_id, NOT bool_or(sale_date BETWEEN '2022-07-01' AND '2022-12-31')
               FROM {{purchases}} GROUP BY cus_id HAVING min(sale_date) < '2022-07-01'"""
        ),
    )
    assert_same_rows([row[:2] for row in result], expected)
    assert all(0 <= risk <= 1 for _, _, risk in result)


def test_lapse_risks_have_high_auc_and_are_calibrated(spark, typical_dir):
    result = rows(queries.predict_customer_lapse(spark, typical_dir))
    lapsed, risks = (np.array([row[column] for row in result]) for column in (1, 2))
    assert (np.sign(risks[lapsed][:, None] - risks[~lapsed]).mean() + 1) / 2 >= 0.9
    assert risks.mean() == pytest.approx(lapsed.mean(), abs=0.05)


def baskets(data_dir, condition):
    statement = (
        "SELECT cus_id, pdt_id FROM {{purchases}} JOIN stored_products USING (pdt_id)"
    )
    products_by_customer = defaultdict(set)
    for customer, product in sql(data_dir, f"{expand(statement)} WHERE {condition}"):
        products_by_customer[customer].add(product)
    return products_by_customer


def test_recommends_up_to_five_unpurchased_products_per_customer(spark, data_dir):
    train_baskets = baskets(data_dir, "year(sale_date) < 2022")
    catalogue = set().union(*train_baskets.values())
    recs_by_customer = defaultdict(list)
    for customer, *recommendation in sorted(
        rows(queries.recommend_products(spark, data_dir))
    ):
        recs_by_customer[customer].append(recommendation)
    assert set(recs_by_customer) == {
        customer for customer in train_baskets if train_baskets[customer] != catalogue
    }
    for customer, recommendations in recs_by_customer.items():
        ranks, products, scores = zip(*recommendations)
        candidates = catalogue - train_baskets[customer]
        assert ranks == (1, 2, 3, 4, 5)[: len(candidates)]
        assert len(candidates.intersection(products)) == len(ranks)
        assert (
            list(scores) == sorted(scores, reverse=True)
            and 0 < scores[-1] <= scores[0] <= 1
        )


def test_recommendations_outperform_popularity_baseline(spark, typical_dir):
    train_baskets = baskets(typical_dir, "year(sale_date) < 2022")
    test_baskets = baskets(typical_dir, "year(sale_date) = 2022")
    buyer_counts = Counter(
        product for products in train_baskets.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            test_baskets[customer].intersection(
                [p for p in popularity_ranking if p not in products][:5]
            )
        )
        for customer, products in train_baskets.items()
    )
    result = rows(queries.recommend_products(spark, typical_dir))
    assert (
        sum(product in test_baskets[customer] for customer, _, product, _ in result)
        >= 1.25 * baseline_hits
    )


@pytest.mark.parametrize(
    ("query", "cut_off", "outcome"),
    [
        (queries.forecast_product_demand, "2022-01-01", "actual_units"),
        (queries.predict_customer_lapse, "2022-07-01", "lapsed"),
        (queries.recommend_products, "2022-01-01", "none"),
    ],
)
def test_held_out_sales_do_not_leak_into_training(
    spark, typical_dir, tmp_path, query, cut_off, outcome
):
    train_sales_sql = (
        f"FROM stored_sales WHERE sale_date < '{cut_off}' ORDER BY hash(txn_id)"
    )
    train_only_dir = copy_lake_with_sales(typical_dir, tmp_path, train_sales_sql)
    assert_same_rows(
        query(spark, train_only_dir).drop(outcome),
        query(spark, typical_dir).drop(outcome),
    )


def test_estimated_totals_have_no_target_leakage(spark, typical_dir, tmp_path):
    perturbed_sales_sql = """SELECT * REPLACE (if(year(sale_date) = 2022, 5, 1) * total AS total)
                 FROM stored_sales"""
    lake_dirs = typical_dir, copy_lake_with_sales(
        typical_dir, tmp_path, perturbed_sales_sql
    )
    assert_same_rows(
        *(
            queries.estimate_missing_totals(spark, lake_dir).drop("total")
            for lake_dir in lake_dirs
        )
    )


@pytest.mark.parametrize(
    ("query", "expected_rows"),
    [
        (queries.forecast_product_demand, 4),
        (queries.rep_price_effects, 1),
        (queries.estimate_missing_totals, 0),
        (queries.customer_segments, 1),
        (queries.predict_customer_lapse, 1),
        (queries.recommend_products, 0),
    ],
)
def test_model_handles_single_sale(spark, tmp_path, query, expected_rows):
    sale = (1, 1, 1, 1, datetime.date(2019, 5, 1), 2, "USD", 6)
    dimension_tables = dict.fromkeys(
        ["stored_reps", "stored_customers", "stored_products"], [(1,)]
    )
    result = rows(
        query(spark, write_lake(tmp_path, stored_sales=[sale], **dimension_tables))
    )
    assert len(result) == expected_rows
    assert all(math.isfinite(row[-1]) for row in result)
