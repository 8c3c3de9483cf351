"""Pairwise matching within buckets of any size, using tiles of bounded size.

A bucket that fits in one block is a single tile. An oversized bucket gets a pivot, and the members
close to the pivot form its core, which is known to be connected. Members can also be flagged
``aloof``, meaning they are known not to match each other. Each category of member is hashed into
blocks, and every pair of blocks forms a tile unless both are core or both are ``aloof``. A large
bucket of either category therefore takes linear time, and no other pair is skipped. A tile returns
one row per matched member rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from tallyhouse.llm.expressions import index_range
from tallyhouse.operators.joins import attach_salted
from tallyhouse.sources.scratch import materialize

# Takes a tile's members and two arrays of row indices; returns a boolean matrix of matching pairs.
Comparison = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

_BLOCK_KEYS = ("low_block", "high_block")
_TILE_KEYS = ("bucket", *_BLOCK_KEYS)
# Blocks are numbered in `kind` order (core, regular, `aloof`, `aloof` core), so each block is
# paired with a contiguous range of kinds.
_FIRST_PAIRED_KIND_EXPR = "array(1, 0, 0, 1)[kind]"
_LAST_PAIRED_KIND_EXPR = "array(2, 3, 1, 1)[kind]"


def _join_bucket_summary(
    members: DataFrame, summary: DataFrame, how: str = "inner"
) -> DataFrame:
    return attach_salted(members, summary, ["bucket"], how, size="n", spread="id").drop(
        "n"
    )


def _with_totals(members: DataFrame, *agg_exprs: str) -> DataFrame:
    summary = members.groupBy("bucket").agg(
        count("*").alias("n"), *map(expr, agg_exprs)
    )
    return _join_bucket_summary(members, materialize(summary))


@dataclass(frozen=True)
class Tiling:
    """Bucket members with their ``in_core`` flag and ``block`` assignment.

    Each block is paired with ``n_met`` consecutive blocks starting at ``first_met``.
    """

    members: DataFrame

    @classmethod
    def of(
        cls,
        members: DataFrame,
        is_close: Callable[[Column, Column], Column],
        block_load: int,
        centrality: str = "0",
        aloof: str = "false",
    ) -> Tiling:
        """Partition ``members`` into blocks with a total ``load`` of about ``block_load`` each.

        Members also need non-null ``bucket`` (the grouping key), ``id`` and ``item`` (the value to
        compare) columns. ``is_close`` compares an item with the pivot's. The pivot is the member
        with the highest ``centrality``, with ties broken at random. ``centrality`` and ``aloof``
        are SQL expressions.
        """
        sizes = members.groupBy("bucket").agg(
            count("*").alias("n"), F.sum("load").alias("total")
        )
        large_buckets = materialize(
            sizes.filter(col("total") > block_load).drop("total")
        )
        single_block = (
            "*",
            "false AS in_core",
            "0 AS block",
            "0 AS first_met",
            "1 AS n_met",
        )
        if large_buckets.isEmpty():
            return cls(members.selectExpr(*single_block))

        pivot = f"max_by(item, struct({centrality}, xxhash64(id))) AS pivot_item"
        large_bucket_rows = _with_totals(
            _join_bucket_summary(members, large_buckets), pivot
        )
        in_core = is_close(col("item"), col("pivot_item"))
        large_bucket_rows = materialize(
            large_bucket_rows.withColumn("in_core", in_core).drop("pivot_item")
        )
        kind = expr(f"if({aloof}, if(in_core, 3, 2), if(in_core, 0, 1))")
        block_counts = (
            f"int(ceil(sum(if(kind = {n}, load, 0)) / {block_load}))" for n in range(4)
        )
        starts = f"array(0, {', '.join(accumulate(block_counts, '{} + {}'.format))}) AS starts"
        assigned = _with_totals(
            large_bucket_rows.withColumn("kind", kind), starts
        ).selectExpr(
            "* EXCEPT (kind, starts)",
            "starts[kind] + pmod(hash(id), starts[kind + 1] - starts[kind]) AS block",
            f"starts[{_FIRST_PAIRED_KIND_EXPR}] AS first_met",
            f"starts[{_LAST_PAIRED_KIND_EXPR} + 1] - starts[{_FIRST_PAIRED_KIND_EXPR}] AS n_met",
        )
        return cls(
            _join_bucket_summary(members, large_buckets, "left_anti")
            .selectExpr(*single_block)
            .unionByName(assigned)
        )

    def core(self, *agg_exprs: str) -> DataFrame:
        """Return all core members, each with the given SQL aggregates over its bucket's core."""
        return _with_totals(self.members.filter("in_core"), *agg_exprs)

    def compare(self, match_fn: Comparison, route: str = "bucket") -> DataFrame:
        """Compare all pairs in each bucket, unless both members are core or both are ``aloof``.

        Returns one row per member and tile in which it has matches, with columns ``id``, ``root``
        (the lowest id in its connected component within the tile) and ``n_links`` (the sum of its
        matches' ``copies``).

        Buckets with the same value in the ``route`` column go to the same tasks, so their number
        must be bounded. A member's rows for those buckets are then adjacent in the shuffle, which
        lets shuffle compression store the item only once.
        """
        tiles = self.members.withColumn(
            "step", explode(index_range(col("n_met")))
        ).selectExpr(
            "* EXCEPT (load, in_core, first_met, n_met, step)",
            "least(block, first_met + step) AS low_block",
            "greatest(block, first_met + step) AS high_block",
        )
        output_schema = tiles.selectExpr(
            "id", "id AS root", "0L AS n_links"
        ).schema.toNullable()

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _find_tile_links(rows, offsets, match_fn)
                for rows, offsets in _rebatch_by_tile(batches)
            )

        sorted_tiles = tiles.repartition(route, *_BLOCK_KEYS).sortWithinPartitions(
            *_TILE_KEYS, "id"
        )
        return sorted_tiles.mapInArrow(compare_tiles, output_schema)

    def spanning_edges(self, match_fn: Comparison) -> DataFrame:
        """Return edges ``(a, b)`` spanning the connected components formed by cores and matches."""
        core_edges = self.core("min(id) AS root").select("id", "root")
        return (
            self.compare(match_fn).select("id", "root").union(core_edges).toDF("a", "b")
        )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows so that no tile spans batches. Yields each batch and its tile offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        changes = [
            np.asarray(pc.not_equal(rows[key][1:], rows[key][:-1]))
            for key in _TILE_KEYS
        ]
        offsets = [0, *(np.flatnonzero(np.any(changes, axis=0)) + 1)]
        yield rows[: offsets[-1]], offsets
        pending = [rows[offsets[-1] :]]
    yield from ((rows, [0, len(rows)]) for rows in pending)


def _find_tile_links(
    rows: pa.RecordBatch, offsets: list[int], match_fn: Comparison
) -> pa.RecordBatch:
    block = rows["block"].to_numpy()
    copies = rows["copies"].to_numpy()
    in_low = block == rows["low_block"].to_numpy()
    in_high = block == rows["high_block"].to_numpy()
    root = np.arange(len(rows))
    n_links = np.zeros(len(rows), np.int64)
    for start, end in pairwise(offsets):
        left = np.flatnonzero(in_low[start:end])
        right = np.flatnonzero(in_high[start:end])
        if end - start < 2 or not len(left) or not len(right):
            continue
        matches = match_fn(rows[start:end], left, right)
        i, j = np.nonzero(
            np.triu(matches, 1) if in_low[start] and in_high[start] else matches
        )
        a, b = left[i], right[j]
        np.add.at(n_links, start + a, copies[start + b])
        np.add.at(n_links, start + b, copies[start + a])
        root[start:end] = start + _find_component_roots(end - start, a, b)
    columns = {"id": rows["id"], "root": rows["id"].take(root), "n_links": n_links}
    return pa.record_batch(columns).filter(n_links > 0)


def _find_component_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parent = np.arange(size)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return parent
