from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.analytics import queries, sketches
from tallyhouse.sql_specs import expand
from tests.support import rows, sql


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request):
    """Return a dataset directory. Only the large dataset has enough rows to make the sketches lossy."""
    return request.getfixturevalue(f"{request.param}_dir")


def test_customer_reach_is_within_five_percent(spark, data_dir):
    exact_counts = sql(
        data_dir,
        """SELECT pdt_id, year(sale_date) AS year, count(*), count(DISTINCT cus_id)
           FROM stored_sales WHERE COLUMNS('pdt_id|cus_id|sale_date') IS NOT NULL
           GROUP BY pdt_id, ROLLUP (year)""",
    )
    result = {
        row[:2]: row[2:] for row in rows(queries.approx_customer_reach(spark, data_dir))
    }
    assert len(result) == len(exact_counts)
    for product, year, sale_count, customer_count in exact_counts:
        assert result[product, year] == (
            sale_count,
            pytest.approx(customer_count, rel=0.05, abs=2),
        )


def test_quantiles_are_observed_totals_within_rank_error_tolerance(spark, data_dir):
    groups = sql(
        data_dir,
        expand("""SELECT region, year, list(total ORDER BY total) FROM {{sales_of_reps}}
               WHERE total IS NOT NULL GROUP BY ALL"""),
    )
    result = {
        row[:2]: row[2:]
        for row in rows(queries.approx_deal_size_quantiles(spark, data_dir))
    }
    assert len(result) == len(groups)
    for region, year, totals in groups:
        n, *quantiles = result[region, year]
        assert n == len(totals) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            tolerance = 0.001 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def assert_heavy_hitters(result, exact_counts):
    total = sum(exact_counts.values())
    assert {name for name, n in exact_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in result
    }
    for name, estimated_count, batch_size in result:
        assert batch_size == total and exact_counts[name] >= 0.0025 * total
        assert abs(estimated_count - exact_counts[name]) <= 0.001 * total


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    counts_sql = "SELECT customer, count(*) FROM txn_records WHERE customer != '' GROUP BY customer"
    assert_heavy_hitters(
        rows(queries.approx_heavy_customers(spark, data_dir)),
        dict(sql(data_dir, counts_sql)),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    batch_df = spark.range(400_000, numPartitions=4).selectExpr(
        """CASE WHEN id % 200 = 0 THEN 'spread thin' WHEN id % 401 = 0 THEN 'just too light'
                WHEN id < 2100 THEN 'all at once' ELSE string(id) END AS customer"""
    )
    result = rows(sketches.find_frequent_customers(batch_df))
    assert {row[0] for row in result} == {"spread thin", "all at once"}
    assert_heavy_hitters(result, dict(rows(batch_df.groupBy("customer").count())))
