"""Near-duplicate vector detection using an inverted multi-index and exact cosine verification.

Identical vectors are deduplicated before the search and carry a copy count. Each distinct vector
is assigned to its nearest cell (``resident``) and also probes nearby cells with higher IDs, so a
pair is compared at most once and links can be counted without materializing the pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    expr,
    lit,
    size,
    sqrt,
    when,
    zip_with,
)

from tallyhouse.llm.batches import in_slices
from tallyhouse.llm.fitting import bounded_sample
from tallyhouse.llm.multi_index import MultiIndex, l2_normalize
from tallyhouse.llm.tiles import Tiling
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import attach_salted
from tallyhouse.sources.scratch import materialize, short_lived_scratch

_DIMENSION_MISMATCH_CELL = -1


@dataclass(frozen=True)
class VectorDedupConfig:
    """Similarity threshold and search parameters for vector deduplication.

    Vectors are linked if their cosine similarity is at least ``cosine``. The index is fitted on at
    most ``sample_rows`` distinct vectors and tuned to reach ``recall`` for pairs exactly at the
    threshold; recall is higher for more similar pairs. The grid is sized so that the largest label
    has about ``cell_rows`` vectors per cell, as far as the sample size allows. ``block_rows``
    limits how many vectors a task compares at a time and does not affect the result.
    """

    cosine: float = 0.93
    recall: float = 0.97
    sample_rows: int = 8192
    cell_rows: int = 16
    block_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.cosine < 1 and 0 < self.recall <= 1):
            raise ValueError("the cosine and the recall must lie between 0 and 1")


def _fit_index(distinct_df: DataFrame, config: VectorDedupConfig) -> MultiIndex:
    """Fit an index for the vector dimension of the largest (label, dimension) group."""
    group_counts_df = distinct_df.groupBy("label", size("item").alias("length")).count()
    largest_group = group_counts_df.orderBy(desc("count"), "length").first()
    if largest_group is None:
        return MultiIndex((np.zeros((1, 1)), np.zeros((1, 1))), 0.0)
    training_df = distinct_df.filter(size("item") == largest_group["length"])
    sample = (
        bounded_sample(training_df, config.sample_rows, "digest")
        .select("item")
        .toArrow()["item"]
    )
    grid_size = math.sqrt(largest_group["count"] / config.cell_rows)
    matrix = pc.list_flatten(sample).to_numpy().reshape(len(sample), -1)
    return MultiIndex.fit(
        matrix, math.ceil(grid_size), config.cosine, config.recall, config.seed
    )


def _assign_cells(index: MultiIndex, vectors: pa.ListArray) -> pa.Array:
    dimension_mask = pc.list_value_length(vectors).to_numpy() == index.dimensions
    matrix = (
        vectors.filter(dimension_mask)
        .flatten()
        .to_numpy()
        .reshape(-1, index.dimensions)
    )
    assignments = iter(index.cells(matrix))
    cells = [
        next(assignments) if is_match else [_DIMENSION_MISMATCH_CELL]
        for is_match in dimension_mask
    ]
    return pa.array(cells, pa.list_(pa.int64()))


def _build_cell_members(distinct_df: DataFrame, index: MultiIndex) -> DataFrame:
    cells = in_slices(
        lambda: partial(_assign_cells, index), col("item"), "array<bigint>"
    )
    assigned_df = materialize(
        distinct_df.select("id", "label", "item", "copies", cells.alias("cells"))
    )
    probes_df = assigned_df.selectExpr(
        "*", "explode(filter(cells, cell -> cell >= cells[0])) AS cell"
    )
    return probes_df.selectExpr(
        "concat_ws(' ', cell, size(item), label) AS bucket",
        f"hash(cell div {index.width}, size(item), label) AS grid_row",
        "cell = cells[0] AS resident",
        *("id", "item", "copies", "1 AS load"),
    )


def _verify_cosine_pairs(
    cosine: float, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
):
    vectors = l2_normalize(tile["item"].flatten().to_numpy().reshape(len(tile), -1))
    is_primary = np.asarray(tile["resident"])
    return (vectors[left] @ vectors[right].T >= cosine) & (
        is_primary[left, None] | is_primary[right]
    )


def _dot(a: Column, b: Column) -> Column:
    products = zip_with(a, b, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _find_links(members_df: DataFrame, config: VectorDedupConfig) -> DataFrame:
    """Return rows of ``id``, a ``root`` it is connected to, and a partial ``n_links`` count."""
    # Vectors within half the threshold angle of a pivot are all linked to each other.
    core_cosine = math.cos(math.acos(config.cosine) / 2) + 1e-9

    def is_close(vector: Column, pivot: Column) -> Column:
        norm_product = sqrt(_dot(vector, vector)) * sqrt(_dot(pivot, pivot))
        return norm_product.between(1e-150, 1e150) & (
            _dot(vector, pivot) >= core_cosine * norm_product
        )

    tiling = Tiling.of(members_df, is_close, config.block_rows)
    cores_df = tiling.core(
        "min(id) FILTER (WHERE resident) AS root",
        "sum(copies) FILTER (WHERE resident) AS residents",
        "sum(copies) AS present",
    )
    core_links_df = cores_df.filter("root IS NOT NULL").selectExpr(
        "id", "root", "if(resident, present - copies, residents) AS n_links"
    )
    verified_links_df = tiling.compare(
        partial(_verify_cosine_pairs, config.cosine), route="grid_row"
    )
    return verified_links_df.unionByName(core_links_df)


def find_near_duplicate_vectors(
    df: DataFrame,
    config: VectorDedupConfig = VectorDedupConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Only vectors with the same ``label`` and dimension are compared; without a label column, only
    the dimension must match. Vectors whose dimension differs from the index's are compared
    exhaustively.

    Returns one row per input row with ``key``, ``n_links`` (the number of other rows found linked
    to it), ``component_id`` (the lowest key in its component) and ``kept`` (whether that is its own
    key). Other columns are ignored. A row has no links if its key or label is null, or if its
    vector is null, empty, all zeros or contains a null, NaN or infinity. A row with a null key has
    a null component and is kept. Rows with duplicate keys count as copies and share a component.
    Empty input produces an empty result.
    """
    vectors_df = df.select(
        col(key).alias("id"),
        (col(label) if label else lit("")).cast("string").alias("label"),
        col(vector).alias("item"),
    )
    is_valid = expr(
        "id IS NOT NULL AND label IS NOT NULL AND exists(item, x -> x != 0)"
        " AND forall(item, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    digest = when(
        is_valid, expr("struct(xxhash64(1, label, item), xxhash64(2, label, item))")
    )
    vectors_df = vectors_df.withColumn("digest", digest)

    with short_lived_scratch() as persist_result:
        aggregations = (F.min("id").alias("id"), count("*").alias("copies"))
        distinct_df = materialize(
            vectors_df.filter(is_valid)
            .groupBy("digest", "label", "item")
            .agg(*aggregations)
        )
        links_df = materialize(
            _find_links(
                _build_cell_members(distinct_df, _fit_index(distinct_df, config)),
                config,
            )
        )

        link_totals_df = links_df.groupBy("id").agg(F.sum("n_links").alias("found"))
        counts_df = distinct_df.join(link_totals_df, "id", "left").selectExpr(
            "digest",
            "copies",
            "id AS root",
            "zeroifnull(found) + copies - 1 AS n_links",
        )
        digests_df = materialize(vectors_df.select("id", "digest"))
        valid_df = digests_df.dropna(subset="digest")
        invalid_df = digests_df.filter("digest IS NULL")
        row_links_df = materialize(
            attach_salted(
                valid_df, materialize(counts_df), ["digest"], size="copies", spread="id"
            )
            .select(*links_df.columns)
            .union(invalid_df.selectExpr("id", "id AS root", "0L AS n_links"))
        )

        edges_df = links_df.union(row_links_df).selectExpr("id AS a", "root AS b")
        components_df = connected_components(edges_df).toDF("id", "component")
        result_df = row_links_df.join(components_df, "id", "left").selectExpr(
            "id",
            "n_links",
            "coalesce(component, id) AS component_id",
            "coalesce(component = id, true) AS kept",
        )
        return persist_result(result_df.withColumnRenamed("id", key))
