"""Random allocation of exact block quotas to shards, using only Spark SQL functions.

Each tree node holds a range of shards and a block count per source. It assigns a multivariate
hypergeometric sample of the blocks to its lower half and the rest to its upper half (Sanders et
al., "Efficient Parallel Random Sampling", ACM TOMS 2018). This gives the same distribution as a
global shuffle of the blocks while processing only counts.

Each node covers one range of sources. If there are several ranges, each is treated as a single
source in the parent tier, whose sample sets how many of the range's blocks go to the lower half.
This hierarchical sampling has the same distribution as sampling from all sources at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import index_range, let, uniform_hash
from tallyhouse.sources.scratch import materialize

# Values more than this many standard deviations from the mean have probability below 1e-20.
_MAX_STD_DEVIATIONS = 10
_LEVELS_PER_STAGE = 8
_SOURCES_PER_NODE = 256


def hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    The population has ``total`` items, of which ``successes`` are successes. Uses one pass of
    weighted reservoir sampling over the possible values: each weight is derived from the previous
    one, and its value is selected with probability weight / cumulative weight.
    """
    p = successes / greatest(total, lit(1))
    margin = _MAX_STD_DEVIATIONS * (sqrt(draws * p * (1 - p)) + 2)
    lower_bound = greatest(floor(draws * p - margin), draws + successes - total, lit(0))
    upper_bound = least(ceil(draws * p + margin), draws, successes)

    def make_state(weight: Column, weight_sum: Column, choice: Column) -> Column:
        return struct(
            weight.alias("weight"), weight_sum.alias("seen"), choice.alias("choice")
        )

    def update_state(acc: Column, value: Column) -> Column:
        weight_sum = acc.seen + acc.weight
        selected = uniform_hash(seed, value) * weight_sum < acc.weight
        remaining_failures = total - successes - draws + value + 1
        ratio = (
            (successes - value) / (value + 1) * ((draws - value) / remaining_failures)
        )
        return make_state(
            acc.weight * ratio, weight_sum, when(selected, value).otherwise(acc.choice)
        )

    initial = make_state(lit(1.0), lit(0.0), lower_bound)
    return aggregate(sequence(lower_bound, upper_bound), initial, update_state).choice


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample ``draws`` items from an array of per-category ``counts``, one category at a time."""

    def make_state(total: Column, remaining_draws: Column, sampled: Column) -> Column:
        return struct(
            total.alias("total"),
            remaining_draws.alias("wanted"),
            sampled.alias("taken"),
        )

    def sample_category(acc: Column, category: Column) -> Column:
        sample = hypergeometric(
            acc.total, counts[category], acc.wanted, xxhash64(seed, category)
        )
        remaining = acc.total - counts[category]
        return let(
            sample,
            lambda n: make_state(remaining, acc.wanted - n, array_append(acc.taken, n)),
        )

    initial = make_state(_sum_counts(counts), draws, array().cast("array<bigint>"))
    return aggregate(index_range(size(counts)), initial, sample_category).taken


def _sum_counts(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)


def _build_root_nodes(quotas: DataFrame, n_shards: int, width: int) -> list[DataFrame]:
    """Return each tier's root nodes, one per range of ``width`` sources, single-node tier first."""
    [max_source_number] = quotas.agg(F.max("source_number")).first()
    ranges = quotas.groupBy(expr(f"source_number div {width} AS source_range"))
    counts = "sort_array(collect_list(struct(source_number, quota))).quota AS counts"
    nodes = ranges.agg(expr(counts)).selectExpr(
        "*",
        "0L AS shard",
        f"{n_shards}L AS shards",
        "array_repeat(0L, size(counts)) AS firsts",
    )
    if (max_source_number or 0) < width:
        return [nodes]
    nodes = materialize(nodes)
    totals = nodes.select("source_range", _sum_counts(col("counts"))).toDF(
        "source_number", "quota"
    )
    return [*_build_root_nodes(totals, n_shards, width), nodes]


def _with_lower_counts(
    nodes: DataFrame, allocations: DataFrame | None, seed: int, tier: int
) -> DataFrame:
    """Sample the counts for each node's ``lower`` half.

    Sample sizes come from the parent tier's ``allocations``, if given.
    """
    nodes = nodes.withColumns(
        {"half": expr("shards div 2"), "total": _sum_counts(col("counts"))}
    )
    draws = expr("total * half div shards")
    node_seed = xxhash64(lit(seed), "shard", "shards")
    if allocations is not None:
        nodes = nodes.filter("total > 0").join(allocations, ["source_range", "shard"])
        draws = col("share")
        node_seed = xxhash64(node_seed, lit(tier), "source_range")
    return nodes.withColumn(
        "lower", multivariate_hypergeometric(col("counts"), draws, node_seed)
    )


def _split_nodes(nodes: DataFrame) -> DataFrame:
    """Split each node into two halves. A single-shard node is kept as its own upper half."""
    halves = """inline(array(
        named_struct('shard', shard, 'shards', half, 'counts', lower, 'firsts', firsts),
        named_struct('shard', shard + half, 'shards', shards - half,
                     'counts', zip_with(counts, lower, (all, gone) -> all - gone),
                     'firsts', zip_with(firsts, lower, (first, gone) -> first + gone))))"""
    return nodes.selectExpr("source_range", halves).filter("shards > 0")


def split_quotas(
    quotas: DataFrame, n_shards: int, seed: int, width: int = _SOURCES_PER_NODE
) -> DataFrame:
    """Distribute each source's ``quota`` across shards so that shard totals differ by at most one.

    Sources must be numbered consecutively from 0. There may be any number of them, and each node
    holds at most ``width``, which must be at least 2. Returns one row per draw, with columns
    ``source_number``, ``draw`` (numbered from 0 within each source) and ``shard``.
    """
    tiers = _build_root_nodes(quotas, n_shards, width)
    index_expr = f"source_range * {width} + place"
    for level in range((n_shards - 1).bit_length()):
        allocations = None
        for tier, nodes in enumerate(tiers):
            if level and level % _LEVELS_PER_STAGE == 0:
                nodes = materialize(nodes).repartition(1 << min(level, 12))
            nodes = _with_lower_counts(nodes, allocations, seed, tier)
            if len(tiers) > 1:
                nodes = materialize(nodes)
                allocations = nodes.drop("share").selectExpr(
                    "*", "posexplode(lower) AS (place, share)"
                )
                allocations = allocations.selectExpr(
                    f"{index_expr} AS source_range", "shard", "share"
                )
            tiers[tier] = _split_nodes(nodes)

    leaves = materialize(tiers[-1]).repartition("source_range", "shard")
    return (
        leaves.selectExpr("*", "posexplode(counts) AS (place, count)")
        .filter("count > 0")
        .withColumns(
            {
                "first": expr("firsts[place]"),
                "source_number": expr(f"int({index_expr})"),
            }
        )
        .selectExpr(
            "source_number",
            "explode(sequence(first, first + count - 1)) AS draw",
            "shard",
        )
    )
