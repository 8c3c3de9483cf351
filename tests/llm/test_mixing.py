import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    expr,
    spark_partition_id,
    std,
)

from tallyhouse.llm.mixing import MixConfig, mix_sources
from tallyhouse.llm.splitting_tree import (
    hypergeometric,
    multivariate_hypergeometric,
    split_quotas,
)
from tests.llm.support import DOCS_SCHEMA, make_df
from tests.support import assert_same_rows, rows

SCHEMA = f"{DOCS_SCHEMA}, source string"
RECIPE = MixConfig((3, 1, 2), budget=1.5, max_repeats=2, block_words=40, least_shards=5)


def make_corpus():
    """Build a corpus whose sources have 1000, 6000, 2000 and 3000 words, in code point order."""
    rng, docs = random.Random(0), []
    for source, remaining_words in {
        "Z": 1000,
        "a": 6000,
        "é": 2000,
        None: 3000,
    }.items():
        while size := min(rng.randint(1, 30), remaining_words):
            docs.append((len(docs), " w\t" * size, source))
            remaining_words -= size
    return docs


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        make_df(spark, make_corpus(), SCHEMA).selectExpr("*", "1 AS shard"), RECIPE
    )


def test_redistributes_excess_from_capped_sources_until_targets_are_feasible(mix):
    totals = (
        mix.report().groupBy("source", "source_size", "target").sum("taken").collect()
    )
    targets = [
        ("Z", 1000, 2000.0),
        ("a", 6000, 6000.0),
        ("é", 2000, 4000.0),
        (None, 3000, 6000.0),
    ]
    assert_same_rows([row[:3] for row in totals], targets)
    assert all(
        abs(sampled_words - target) <= 15 for _, _, target, sampled_words in totals
    )


def test_shards_are_balanced_interleaved_and_match_report(mix):
    mixed_rows = mix.documents().withColumn("part", spark_partition_id()).collect()
    repeat_counts = {row.id: row.taken // row.size for row in mix.report().collect()}
    assert Counter(row.doc_id for row in mixed_rows) == +Counter(repeat_counts)
    for shard in range(mix.shards):
        shard_rows = [row for row in mixed_rows if row.part == shard]
        assert sum(len(row.text.split()) for row in shard_rows) == pytest.approx(
            18_000 / 5, rel=0.1
        )
        assert (
            sum(a.source != b.source for a, b in zip(shard_rows, shard_rows[1:]))
            > len(shard_rows) / 2
        )


def test_named_weights_are_met_with_whole_documents_regardless_of_partitioning(spark):
    config = MixConfig({"a": 3, None: 1}, budget=0.5, block_words=40, least_shards=2)
    docs_df = make_df(spark, make_corpus(), SCHEMA)
    first, second = (
        mix_sources(df, config) for df in (docs_df, docs_df.repartition(3, "text"))
    )
    assert rows(first.documents()) == rows(second.documents())
    assert first.report().filter("taken NOT IN (0, size)").isEmpty()
    sampled_words = dict(rows(first.report().groupBy("source").sum("taken")))
    assert sampled_words == pytest.approx(
        {"a": 4500, None: 1500, "Z": 0, "é": 0}, abs=15
    )


def test_reports_edge_case_rows_and_never_samples_empty_documents(spark):
    docs = [
        (1, None, "a"),
        (2, " ", "b"),
        *[(None, "x\xa0y z", "b")] * 2,
        (3, "w " * 10**5, "c"),
    ]
    result = mix_sources(
        make_df(spark, docs, SCHEMA), MixConfig([1], budget=9, max_repeats=2)
    )
    expected = [(1, 0, 0), (2, 0, 0), (None, 2, 4), (None, 2, 4), (3, 10**5, 2 * 10**5)]
    assert_same_rows(result.report().select("id", "size", "taken"), expected)
    assert_same_rows(result.documents(), docs[2:] * 2)


def test_samples_every_copy_of_heavily_duplicated_row(spark):
    docs = [
        *[(7, "the same row", "a")] * 900,
        *((key, f"row {key}", "a") for key in range(50)),
    ]
    result = mix_sources(
        make_df(spark, docs, SCHEMA), MixConfig([1], budget=2, max_repeats=2)
    )
    assert Counter(rows(result.documents())) == Counter(docs * 2)


def test_empty_input_returns_empty_mix(spark):
    result = mix_sources(make_df(spark, [], SCHEMA), RECIPE)
    assert rows(result.report()) == rows(result.documents()) == []


def test_split_quotas_assigns_each_block_once_and_balances_shards(spark):
    quotas = [(0, 700), (1, 0), (2, 1), (3, 500)]
    assignments = rows(
        split_quotas(
            make_df(spark, quotas, "source_number int, quota bigint"), 300, seed=0
        )
    )
    expected_blocks = [
        (source, block) for source, quota in quotas for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == expected_blocks
    assert Counter(Counter(row[2] for row in assignments).values()) == {4: 299, 5: 1}


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts = expr("array(3L, 5L, 2L)")
    sample_size = expr("4L")
    samples_df = spark.range(20_000).select(
        multivariate_hypergeometric(counts, sample_size, col("id"))
    )
    for sample, frequency in Counter(
        tuple(row[0]) for row in samples_df.collect()
    ).items():
        probability = math.prod(map(math.comb, (3, 5, 2), sample)) / math.comb(10, 4)
        assert sum(sample) == 4 and frequency / 20_000 == pytest.approx(
            probability, abs=0.01
        )


def test_hypergeometric_mean_and_stddev_for_large_population(spark):
    sample = hypergeometric(*map(expr, ("4000000L", "1000000L", "2000000L")), col("id"))
    mean, stddev = (
        spark.range(200).select(sample.alias("n")).agg(avg("n"), std("n")).first()
    )
    assert (mean, stddev) == (
        pytest.approx(500_000, abs=100),
        pytest.approx(433, rel=0.15),
    )


def test_meets_targets_with_high_source_cardinality(spark):
    docs_df = spark.range(21_000).selectExpr(
        "id AS doc_id", "'a b c' AS text", "10000 + id AS source"
    )
    result = mix_sources(
        docs_df, MixConfig((1, 2), budget=1.5, max_repeats=2, least_shards=2)
    )
    sampled_words = dict(rows(result.report().select("id", "taken")))
    assert sampled_words == {key: 3 * (1 + key % 2) for key in range(21_000)}
    # Each source has one row and fills one block.
    block_counts_df = result.places.groupBy("shard").agg(count_distinct("row"))
    assert dict(rows(block_counts_df)) == {0: 10_500, 1: 10_500}


def test_multilevel_split_assigns_each_block_once_and_balances_shards(spark):
    quotas = list(enumerate([900, 1, 0, 0, 600, 300]))
    quotas_df = make_df(spark, quotas, "source_number int, quota bigint")
    assignments = rows(split_quotas(quotas_df, 3, seed=0, width=2))
    expected_blocks = [
        (source, block) for source, quota in quotas for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == expected_blocks
    assert sorted(Counter(row[2] for row in assignments).values()) == [600, 600, 601]
    block_counts = Counter((source, shard) for source, _, shard in assignments)
    assert all(
        abs(block_counts[source, shard] - quota / 3) < 40
        for source, quota in quotas
        for shard in range(3)
    )
