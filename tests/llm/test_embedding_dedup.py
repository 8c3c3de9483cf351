import math

import numpy as np
import pytest

from tallyhouse.llm.embedding_dedup import (
    VectorDedupConfig,
    find_near_duplicate_vectors,
)
from tallyhouse.llm.multi_index import MultiIndex, l2_normalize
from tests.llm.support import make_df, find_connected_components
from tests.support import assert_same_rows, rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vectors_with_similarity(vectors, cosines, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def run_search_and_brute_force(spark, vectors, labels, config):
    records = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    actual = sorted(
        rows(
            find_near_duplicate_vectors(make_df(spark, records, VECTORS_SCHEMA), config)
        )
    )
    unit_vectors = l2_normalize(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= config.cosine) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    cluster_ids = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return actual, [
        (n, adjacency[n].sum(), cluster_ids[n], cluster_ids[n] == n)
        for n in cluster_ids
    ]


def test_finds_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.standard_normal((1500, 64)))
    neighbors = make_vectors_with_similarity(
        originals, rng.uniform(0.92, 0.95, 1500), rng
    )
    vectors = np.vstack([originals, neighbors])
    actual, expected = run_search_and_brute_force(
        spark, vectors, np.arange(3000) % 2, VectorDedupConfig()
    )
    assert all(
        row in (expected_row, (row[0], 0, row[0], True))
        for row, expected_row in zip(actual, expected)
    )
    assert (
        sum(row[1] for row in actual) >= 0.95 * sum(row[1] for row in expected) > 1500
    )


def test_splits_oversized_cells_without_dropping_or_duplicating_pairs(spark):
    rng = np.random.default_rng(1)
    centre = np.repeat(l2_normalize(rng.standard_normal((1, 16))), 400, axis=0)
    cosines = np.concatenate([rng.uniform(0.99, 1, 300), rng.uniform(0.9, 0.99, 100)])
    cluster = make_vectors_with_similarity(centre, cosines, rng)
    vectors = np.vstack(
        [cluster, cluster[280:320], 3 * cluster[:5], rng.standard_normal((150, 16))]
    )
    config = VectorDedupConfig(recall=1, block_rows=40)
    actual, expected = run_search_and_brute_force(
        spark, vectors, np.zeros(len(vectors), int), config
    )
    assert actual == expected


def test_invalid_rows_are_unmatched_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    records = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, start=100)),
        *[
            (1, [1.0, 2.0], 1),
            (2, [1e300, 2e300], 1),
            (2, [1e300, 2e300], 1),
            (3, [-1.0, 2.0], 1),
        ],
        *[
            (4, [1.0, 2.0], 2),
            (5, [1.0, 2.0], None),
            (6, [1.0, 2.0], None),
            (None, [1.0, 2.0], 1),
        ],
        *[(7, [1.0, 2.0, 0.0], 1), (8, [1.0, 2.0, 0.1], 1)],
    ]
    vectors_df = make_df(spark, records, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS item", "0 AS kept"
    )
    expected = [
        *((n, 0, n, True) for n in [*range(100, 112), 3, 4, 5, 6, None]),
        *[
            (1, 2, 1, True),
            (2, 2, 1, False),
            (2, 2, 1, False),
            (7, 1, 7, True),
            (8, 1, 7, False),
        ],
    ]
    assert_same_rows(find_near_duplicate_vectors(vectors_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            find_near_duplicate_vectors(make_df(spark, [], VECTORS_SCHEMA), label=None)
        )
        == []
    )


def test_index_probes_cells_within_search_margin_in_distance_order():
    sample = l2_normalize(np.random.default_rng(2).standard_normal((500, 12)))
    index = MultiIndex.fit(sample, codebook_size=10, cosine=0.9, recall=0.95, seed=0)
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    for vector, cells in zip(sample, index.cells(sample)):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        num_probes = (distances <= distances.min() + index.reach).sum()
        assert (
            cells == np.argsort(distances)[:num_probes].tolist()
            and num_probes < len(centroids) / 2
        )


@pytest.mark.parametrize("near_copies", [0, 3600])
def test_largest_codebooks_maintain_recall_on_held_out_vectors(near_copies):
    rng = np.random.default_rng(3)
    sample, held_out = l2_normalize(rng.standard_normal((8192, 64))).reshape(
        2, 4096, 64
    )
    centre = np.repeat(sample[:1], near_copies, axis=0)
    sample[:near_copies] = make_vectors_with_similarity(
        centre, np.full(near_copies, 0.995), rng
    )
    index = MultiIndex.fit(sample, codebook_size=1024, cosine=0.93, recall=0.97, seed=0)

    neighbors = make_vectors_with_similarity(
        held_out, np.full(len(held_out), 0.93), rng
    )
    pairs = map(sorted, zip(index.cells(held_out), index.cells(neighbors)))
    assert (
        np.mean([higher_cells[0] in lower_cells for lower_cells, higher_cells in pairs])
        >= 0.95
    )
    assert index.width <= (len(sample) - near_copies) / 4
