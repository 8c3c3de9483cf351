"""Weighted sampling of sources into a training mix, using only Spark SQL functions.

1. Compute a target word count for each source, proportional to its weight and capped by a limit
   on repetition.
2. Order each source's documents randomly and repeat the sequence until the target is reached.
   Split it into blocks with equal word counts. The number of blocks is the source's quota.
3. Distribute the quotas across shards with a splitting tree. Each shard takes a disjoint range
   from a permutation of every source's blocks, and is then shuffled independently.

Documents are never split: each is assigned by its midpoint, so a source misses its target by at
most half a document. Planning uses only sizes; texts are shuffled only in ``MixPlan.documents``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.expressions import column_named, index_range, text_or_empty
from tallyhouse.llm.splitting_tree import split_quotas
from tallyhouse.operators.joins import attach_salted
from tallyhouse.operators.ordering import running_totals
from tallyhouse.sources.scratch import materialize, short_lived_scratch

# A prime larger than any quota, so multiplying by it permutes the integers modulo the quota.
_STRIDE = 2**61 - 1


@dataclass(frozen=True)
class MixConfig:
    """Source weights and shard layout for a mix.

    ``weights`` maps sources to weights, and unlisted sources get weight 0. If it is a sequence, it
    is cycled over the sources in code point order, nulls last. The sources share ``budget`` times
    the total word count. Each target is capped at ``max_repeats`` times its source's word count,
    and the excess is redistributed by weight until no source exceeds its cap.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 1
    block_words: int = 4096
    shard_words: int = 1 << 22
    least_shards: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "give weights and a budget of 0 or more, and max_repeats of 1 or more"
            )

    def weight_of(self, source: Column, index: Column) -> Column:
        if not isinstance(self.weights, Mapping):
            return lit([float(w) for w in self.weights])[
                (index % len(self.weights)).cast("int")
            ]
        named = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        lookup = map_from_arrays(lit(list(named)), lit(list(named.values())))
        weight = try_element_at(lookup.cast("map<string, double>"), source)
        return when(source.isNull(), self.weights.get(None, 0)).otherwise(
            zeroifnull(weight)
        )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target``, increasing the words per unit of weight until no more sources hit their cap.

    Tasks only sum integers, grouped by weight, so the result doesn't depend on task order.
    """
    cap = col("source_size") * float(config.max_repeats)
    weight = col("weight")
    scale = 0.0
    while True:
        groups = sources.groupBy("weight", (cap <= weight * scale).alias("full"))
        groups = groups.agg(
            count("*").alias("n"), F.sum("source_size").alias("words")
        ).collect()
        remaining = sum(group.words for group in groups) * config.budget
        remaining -= (
            sum(group.words for group in groups if group.full) * config.max_repeats
        )
        uncapped_weight = math.fsum(
            group.weight * group.n for group in groups if not group.full
        )
        if not uncapped_weight or (
            new_scale := remaining / uncapped_weight
        ) <= scale * (1 + 1e-12):
            return sources.withColumn("target", least(cap, weight * scale))
        scale = new_scale


def _compute_source_quotas(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Materialize each source's index, row count, size, target, quota and starting word offset."""
    totals = (count("*").alias("source_rows"), F.sum("size").alias("source_size"))
    totals = materialize(sizes.groupBy("source").agg(*totals))
    numbered = running_totals(
        totals, [asc_nulls_last("source")], place="1", end="source_size"
    )
    weighted = numbered.selectExpr(
        *totals.columns,
        "int(place - 1) AS source_number",
        "end - source_size AS before",
    ).withColumn("weight", config.weight_of(col("source"), col("source_number")))
    targets = _with_targets(materialize(weighted), config)
    return materialize(
        targets.withColumn("quota", ceil(col("target") / config.block_words))
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``places`` has one row per sampled copy of a document, with its shard."""

    docs: DataFrame
    identity: Column
    sizes: DataFrame
    places: DataFrame
    shards: int

    def report(self) -> DataFrame:
        """List each row's ``id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.

        ``taken`` is the number of words the row contributes to the mix, including repeats.
        """
        sample_counts = self.places.groupBy("row").count()
        joined = self.sizes.join(sample_counts, "row", "left")
        taken = "size * zeroifnull(count) AS taken"
        return joined.selectExpr(
            "identity.id", "source", "size", "source_size", "target", taken
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all columns, in one randomly ordered partition per shard.

        Only duplicate rows are grouped, and the join to their shard assignments is salted.
        """
        row = struct(*map(column_named, self.docs.columns)).alias("document")
        rows = self.docs.select(self.identity.alias("identity"), row)
        assignments = self.places.drop("row")
        salted_join = partial(
            attach_salted, keys=["identity"], size="count", spread="order"
        )

        duplicate_keys = materialize(
            self.sizes.groupBy("identity").count().filter("count > 1")
        )
        sampled = rows.join(
            materialize(salted_join(assignments, duplicate_keys, how="left_anti")),
            "identity",
        )
        if not duplicate_keys.isEmpty():
            duplicates = salted_join(
                rows, duplicate_keys, spread="spark_partition_id()"
            )
            deduplicated = materialize(duplicates.dropDuplicates(["identity"]))
            sampled = sampled.unionByName(
                salted_join(assignments, deduplicated).drop("count")
            )
        sharded = sampled.repartitionById(self.shards, col("shard").cast("int"))
        return sharded.sortWithinPartitions("order").select("document.*")


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Plan a mix. The result depends only on the rows and the config, not on partitioning.

    A document's size is its word count, where words are separated by ASCII whitespace. A document
    with null text or no words has size 0 and is never sampled. A null source is treated as its own
    source, and keys may be null. Rows with the same key, source and text are all counted, and one
    of them represents the rest in the output. Empty input produces an empty mix. There is no limit
    on the number of sources.
    """
    source_name = col(source).cast("string")
    content = text_or_empty(text)
    row_hash = xxhash64(
        lit(config.seed), col(key), source_name.isNull(), source_name, content
    )
    identity = struct(row_hash.alias("lot"), col(key).alias("id"))
    size = regexp_count(content, lit(r"\S+")).cast("long")
    doc_sizes = docs.select(
        identity.alias("identity"), source_name.alias("source"), size.alias("size")
    )

    with short_lived_scratch() as retain:
        doc_sizes = materialize(doc_sizes)
        sources = _compute_source_quotas(doc_sizes, config)
        offsets = running_totals(
            doc_sizes, [asc_nulls_last("source"), "identity"], row="1", end="size"
        )
        sizes = retain(
            attach_salted(
                offsets, sources, ["source"], size="source_rows", spread="row"
            )
        )

        [total_words] = sources.agg(F.sum(col("target").cast("decimal(28, 6)"))).first()
        n_shards = max(
            config.least_shards, math.ceil((total_words or 0) / config.shard_words), 1
        )
        assignments = _replicate_rows(sizes, config).join(
            _assign_blocks_to_shards(sources, n_shards, config.seed),
            ["source_number", "block"],
        )
        sort_key = xxhash64("identity", "row", "repeat").alias("order")
        assignments = retain(assignments.select("row", "identity", "shard", sort_key))
    return MixPlan(docs, identity, sizes, assignments, n_shards)


def _replicate_rows(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate rows until their source reaches its target, and add each copy's ``block``."""
    repeats = index_range(ceil(col("target") / col("source_size")).cast("int"))
    return (
        sizes.filter("size > 0")
        .withColumn("repeat", explode(repeats))
        .withColumn(
            "middle", expr("repeat * source_size + end - before - (size + 1) div 2")
        )
        .filter("middle < target")
        .withColumn("block", expr(f"middle div {config.block_words}"))
    )


def _assign_blocks_to_shards(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign every block of every source to a ``shard``."""
    quotas = sources.select("source_number", "quota")
    permuted = (
        f"cast(draw AS decimal(18)) * {_STRIDE} + xxhash64({seed}, source_number)"
    )
    draws = split_quotas(quotas, n_shards, seed)
    draws = attach_salted(draws, quotas, ["source_number"], size="quota", spread="draw")
    return draws.selectExpr(
        "source_number", f"bigint(pmod({permuted}, quota)) AS block", "shard"
    )
