"""Exact medians for groups of any size, using histogram refinement instead of a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, shiftright

from tallyhouse.operators.joins import join_summary
from tallyhouse.sources.scratch import materialize, materialize_with_totals

_CELLS_PER_DOUBLING = 256
_CELLS_PER_BRACKET = 4096


def _narrow_median_bracket(
    candidates: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    """Find each group's histogram bin containing rank ``_wanted``, or the median rank if null."""
    histogram = candidates.groupBy(*keys, "_wanted", bin_expr.alias("_cell")).agg(
        expr("count(*) AS _size"),
        expr("min(_value) AS _low"),
        expr("max(_value) AS _high"),
    )
    window = Window.partitionBy(*keys)
    median_rank = shiftright(F.sum("_size").over(window) + 1, 1)
    preceding_count = F.sum("_size").over(window.orderBy("_cell")) - col("_size")
    return (
        histogram.withColumn(
            "_wanted", coalesce("_wanted", median_rank) - preceding_count
        )
        .filter("_wanted BETWEEN 1 AND _size")
        .drop("_cell")
    )


def lower_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    max_sort_rows: int = 1_000_000,
) -> DataFrame:
    """Return ``keys`` and, as ``output_col``, the lower median of a column of positive doubles.

    A histogram brackets each median and is refined until every bracket has at most
    ``max_sort_rows`` rows or a single distinct value. Only values inside the brackets are sorted.
    Each pass is a map-side aggregation; two are enough unless a group is very large.
    """
    values = df.selectExpr(*keys, f"{value_col} AS _value")
    bin_expr = expr(f"floor(log2(_value) * {_CELLS_PER_DOUBLING})")
    candidates = values.selectExpr("*", "bigint(NULL) AS _wanted")
    needs_refinement = True
    while needs_refinement:
        brackets, (needs_refinement,) = materialize_with_totals(
            _narrow_median_bracket(candidates, keys, bin_expr),
            crowded=f"any(_size > {max_sort_rows} AND _low < _high)",
        )
        candidates = join_summary(values, brackets, keys).filter(
            "_value BETWEEN _low AND _high"
        )
        bin_expr = expr(
            f"floor(try_divide(_value - _low, _high - _low) * {_CELLS_PER_BRACKET})"
        )
    medians = _narrow_median_bracket(candidates, keys, col("_value"))
    return materialize(medians.selectExpr(*keys, f"_low AS {output_col}"))
