"""Market basket analysis: co-occurrence counts and lift for product pairs.

Product pairs are never enumerated per basket. Each basket is a bitmap with one bit per product, and
pair counts come from multiplying the basket matrix by its transpose. Bitmaps are split into
*blocks* of densely indexed products (the ``shelf`` column), so each task multiplies only small
matrices regardless of basket or catalogue size, and Spark sums the partial results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import look_up
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.star import PURCHASE_FILTER, filter_known_customers
from tallyhouse.session import pickle_module_by_value
from tallyhouse.sources.scratch import materialize, materialize_with_totals

pickle_module_by_value(__name__)

_BASKET_KEYS = ["cus_id", "month"]
_BLOCK_BITS = 8
_BLOCK_WIDTH = 1 << _BLOCK_BITS


def _build_basket_bitmaps(purchases: DataFrame) -> DataFrame:
    """Return one row per basket and block, with a product bitmap of 64-bit words in ``held``."""
    items = purchases.selectExpr(
        "cus_id",
        "trunc(sale_date, 'MM') AS month",
        f"shiftright(number, {_BLOCK_BITS}) AS shelf",
        f"int(pmod(number, {_BLOCK_WIDTH})) AS slot",
    )
    word_exprs = (
        f"bit_or(if(slot div 64 = {word_index}, shiftleft(1L, slot % 64), 0))"
        for word_index in range(_BLOCK_WIDTH // 64)
    )
    return items.groupBy(*_BASKET_KEYS, "shelf").agg(
        expr(f"array({', '.join(word_exprs)}) AS held")
    )


def _unpack_bitmaps(bitmaps: pa.ListArray) -> np.ndarray:
    packed_bytes = bitmaps.flatten().to_numpy().astype("<i8").view(np.uint8)
    return np.unpackbits(packed_bytes, bitorder="little").reshape(-1, _BLOCK_WIDTH)


def _multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute non-zero co-occurrence counts for each run of rows with the same block pair."""
    for batch in batches:
        block_ids = np.column_stack([batch["shelf_a"], batch["shelf_b"]])
        left = _unpack_bitmaps(batch["held_a"]).T * batch["count"].to_numpy().astype(
            float
        )
        right = _unpack_bitmaps(batch["held_b"])
        boundaries = np.flatnonzero(np.diff(block_ids, axis=0).any(axis=1)) + 1
        partial_counts = []
        for start, end in pairwise([0, *boundaries, len(block_ids)]):
            block_counts = (left[:, start:end] @ right[start:end]).astype(np.int64)
            pairs = block_ids[start] * _BLOCK_WIDTH + np.argwhere(block_counts)
            partial_counts.append(
                np.column_stack([pairs, block_counts[block_counts > 0]])
            )
        yield pa.record_batch(
            list(np.concatenate(partial_counts).T), ["a", "b", "baskets"]
        )


def count_product_pairs(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count the monthly customer baskets containing each product pair, and compute its lift."""
    product_index = materialize(
        number_rows(products.select("pdt_id"), ["pdt_id"], "number", after=-1)
    )
    purchases = look_up(sales.filter(PURCHASE_FILTER), product_index, "pdt_id")
    bitmaps, stats = materialize_with_totals(
        filter_known_customers(_build_basket_bitmaps(purchases), customers),
        first="zeroifnull(min(shelf))",
        last="zeroifnull(max(shelf))",
        baskets=f"count(DISTINCT {', '.join(_BASKET_KEYS)})",
    )
    same_block = bitmaps.selectExpr(
        "shelf shelf_a", "held held_a", "shelf shelf_b", "held held_b"
    )
    lower = bitmaps.filter(f"shelf < {stats.last}").toDF(
        *_BASKET_KEYS, "shelf_a", "held_a"
    )
    upper = bitmaps.filter(f"shelf > {stats.first}").toDF(
        *_BASKET_KEYS, "shelf_b", "held_b"
    )
    cross_block = (
        lower.join(upper, _BASKET_KEYS).filter("shelf_a < shelf_b").drop(*_BASKET_KEYS)
    )

    # Multiply identical rows (e.g. baskets of the same single product) once, weighted by count.
    pair_counts = materialize(
        same_block.unionByName(cross_block)
        .groupBy(*same_block.columns)
        .count()
        .sortWithinPartitions("shelf_a", "shelf_b")
        .mapInArrow(_multiply_blocks, "a bigint, b bigint, baskets bigint")
        .filter("a <= b")
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
    )
    product_counts = product_index.join(
        pair_counts.filter("a = b").selectExpr("a AS number", "baskets"), "number"
    )
    return (
        pair_counts.filter("a < b")
        .join(product_counts.toDF("a", "pdt_a", "baskets_a"), "a")
        .join(product_counts.toDF("b", "pdt_b", "baskets_b"), "b")
        .selectExpr(
            "pdt_a",
            "pdt_b",
            "baskets",
            "baskets_a",
            "baskets_b",
            f"double(baskets) * {stats.baskets} / (double(baskets_a) * baskets_b) AS lift",
        )
    )
