import random
import statistics
from itertools import accumulate, pairwise

import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.medians import lower_medians
from tallyhouse.operators.ordering import (
    compute_block_offsets,
    number_in_load_order,
    number_rows,
    rank_within,
    running_totals,
)
from tallyhouse.session import overridden_settings
from tests.support import assert_same_rows, rows


@pytest.fixture(params=[1, 13])
def any_partitioning(request, spark):
    overrides = {
        "spark.sql.shuffle.partitions": request.param,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overridden_settings(spark, overrides):
        yield


@pytest.mark.usefixtures("any_partitioning")
def test_rows_are_numbered_without_gaps(spark):
    values = random.Random(1).sample(range(-10_000, 10_000), 500)
    df = spark.createDataFrame([(value,) for value in [*values, None]], "x int")
    expected = [(x, n) for n, x in enumerate([None, *sorted(values)], start=2**40 + 1)]
    assert_same_rows(number_rows(df, ["x"], "n", after=2**40), expected)
    assert rows(number_rows(df.filter("x > 10000"), ["x"], "n")) == []


@pytest.mark.usefixtures("any_partitioning")
def test_load_order_is_preserved_across_blocks_with_sparse_positions(spark):
    positions = sorted(random.Random(1).sample(range(-20_000, 90_000), 300)) + [2**62]
    records = [(name, pos) for name in ("a-10", "a-9") for pos in positions]
    df = spark.createDataFrame(records[::-1], "file_name string, pos bigint")
    expected = [(*record, n) for n, record in enumerate(records, start=-4)]
    assert_same_rows(
        number_in_load_order(df, compute_block_offsets(df, after=-5), "n"), expected
    )


@pytest.mark.usefixtures("any_partitioning")
def test_running_totals_accumulate_across_range_partitions(spark):
    amounts = random.Random(2).choices([5, -3, 0, None, 10**12], k=300)
    df = spark.createDataFrame(list(enumerate(amounts)), "i int, amount bigint")
    expected_totals = accumulate(amount or 0 for amount in amounts)
    result_df = running_totals(df, ["i"], total="amount")
    assert_same_rows(result_df, zip(range(300), amounts, expected_totals))


@pytest.mark.usefixtures("any_partitioning")
def test_ties_get_same_rank_across_range_partitions(spark):
    choice = random.Random(3).choice
    data = [
        (i, choice(["a", "a", "b", None]), choice([0, 0, 0, 1, 7, -2]))
        for i in range(300)
    ]
    df = spark.createDataFrame(data, "i int, team string, points int")
    expected = [
        (*row, 1 + sum(other[1] == row[1] and other[2] > row[2] for other in data))
        for row in data
    ]
    assert_same_rows(rank_within(df, ["team"], "points", "i", "rank"), expected)


def test_join_summary_matches_null_keys(spark):
    df = spark.createDataFrame([(None,), (None,), (0,)], "k int")
    result_df = join_summary(df, df.groupBy("k").count(), ["k"])
    assert_same_rows(result_df, [(None, 2), (None, 2), (0, 1)])


@pytest.mark.parametrize("sortable", [3, 1_000_000])
def test_lower_medians_are_exact(spark, sortable):
    rng = random.Random(4)
    groups = {
        "single": [2.5],
        "even": [1.0, 2.0, 3.0, 4.0],
        "equal": [7.0] * 50,
        "wide": [2.0 ** rng.uniform(-60, 60) for _ in range(301)],
        "crowded": [1 + rng.random() * 1e-12 for _ in range(400)] + [1.001],
        None: [rng.choice([1.0, 1.0 + 2e-16, 3.0]) for _ in range(100)],
    }
    data = [(group, value) for group, values in groups.items() for value in values]
    df = spark.createDataFrame(data, "g string, x double")
    result_df = lower_medians(df, ["g"], "x", "median", sortable)
    assert dict(rows(result_df)) == {
        group: statistics.median_low(values) for group, values in groups.items()
    }


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(5).sample(range(1000), 1000)
    edges = [*pairwise(path_nodes), *((9999, n) for n in range(2000, 3000))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -3), (5000, 5000)]
    expected = [(n, 0) for n in path_nodes] + [
        (n, 2000) for n in [*range(2000, 3000), 9999]
    ]
    expected += [(n, -3) for n in (-1, -2, -3)]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
