"""Global row numbers, running totals and ranks without a single-partition window.

Rows are range-partitioned by sort key, and each partition is processed independently, then offset
by the totals of preceding partitions. Only those per-partition totals are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tallyhouse.operators.joins import join_summary
from tallyhouse.sources.scratch import checkpoint

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1
_BLOCK_EXPR = "pos div 10000 AS _block"


def _partition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], sum_exprs: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Sort rows, add ``_range`` and ``_position``, and checkpoint, since range bounds are sampled.

    Also returns, for each of ``sum_exprs``, a SQL expression for its sum over preceding partitions.
    """
    partitioned = checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_POSITION_MASK} AS _position",
        )
    )
    aggregates = (F.expr(f"zeroifnull(sum({expr}))") for expr in sum_exprs)
    sums = {
        index: row
        for index, *row in partitioned.groupBy("_range").agg(*aggregates).collect()
    }
    ordered_sums = [
        sums.get(index, [0] * len(sum_exprs))
        for index in range(max(sums, default=0) + 1)
    ]
    prefix_sums = (accumulate(column, initial=0) for column in zip(*ordered_sums))
    return partitioned, [
        f"array({', '.join(f'{n}L' for n in offsets)})[_range]"
        for offsets in prefix_sums
    ]


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties."""
    partitioned, [offset_expr] = _partition_by_range(df, order_by, ["1"])
    row_number = F.expr(f"{offset_expr} + _position + {after + 1}")
    return partitioned.withColumn(output_col, row_number).drop("_range", "_position")


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **sum_exprs: str
) -> DataFrame:
    """Add a running sum for each named integer SQL expression. ``order_by`` must have no ties."""
    partitioned, offset_exprs = _partition_by_range(
        df, order_by, list(sum_exprs.values())
    )
    window_clause = "OVER (PARTITION BY _range ORDER BY _position)"
    total_exprs = (
        f"{offset_expr} + sum(zeroifnull({expr})) {window_clause} AS {output_col}"
        for (output_col, expr), offset_expr in zip(sum_exprs.items(), offset_exprs)
    )
    return partitioned.selectExpr("*", *total_exprs).drop("_range", "_position")


def compute_block_offsets(records: DataFrame, after: int = 0) -> DataFrame:
    """Compute each file block's offset: ``after`` plus the number of preceding records.

    Block size is bounded regardless of file size. Only the per-block counts are sorted.
    """
    block_counts = records.groupBy("file_name", F.expr(_BLOCK_EXPR)).count()
    end_offsets = running_totals(block_counts, ["file_name", "_block"], end="count")
    return end_offsets.selectExpr(
        "file_name", "_block", f"end - count + {after} AS _start"
    )


def number_in_load_order(
    records: DataFrame, block_offsets: DataFrame, output_col: str
) -> DataFrame:
    """Number records by ``file_name`` and ``pos``, using offsets from ``compute_block_offsets``.

    Unlike ``number_rows``, this neither samples nor checkpoints the records. The lookup uses a
    sort-merge join so that it shares a single shuffle with the window.
    """
    with_offsets = records.selectExpr("*", _BLOCK_EXPR).join(
        block_offsets.hint("merge"), ["file_name", "_block"]
    )
    row_number = F.expr(
        "_start + row_number() OVER (PARTITION BY file_name, _block ORDER BY pos)"
    )
    return with_offsets.withColumn(output_col, row_number).drop("_block", "_start")


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    measure_col: str,
    id_col: str,
    output_col: str,
) -> DataFrame:
    """Rank rows within each group by descending ``measure_col``, with ties as in SQL ``RANK``.

    ``id_col`` must be unique within a group. Large groups and large ties are spread across tasks.
    """
    numbered = number_rows(df, [*group_cols, desc(measure_col), id_col], "_number")
    tie_starts = numbered.groupBy(*group_cols, measure_col).agg(
        F.min("_number").alias("_tie_start")
    )
    group_starts = numbered.groupBy(*group_cols).agg(
        F.min("_number").alias("_group_start")
    )
    return (
        join_summary(
            join_summary(numbered, tie_starts, [*group_cols, measure_col]),
            group_starts,
            group_cols,
        )
        .withColumn(output_col, F.expr("_tie_start - _group_start + 1"))
        .drop("_number", "_tie_start", "_group_start")
    )
