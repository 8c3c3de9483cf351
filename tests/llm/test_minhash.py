import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_texts,
)
from tallyhouse.llm.tiles import Tiling
from tallyhouse.sql_specs import load_sql_spec
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    find_connected_components,
    make_docs_df,
    generate_text,
    words,
)
from tests.support import assert_same_rows, rows, sql


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def brute_force_dedup(texts, threshold_pct):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = find_connected_components(shingle_sets, edges)
    return [
        (key, len(shingle_sets[key]), component_ids[key], component_ids[key] == key)
        for key in shingle_sets
    ]


def replace_random_words(base_words, num_edits, seed):
    positions = random.Random(seed).sample(range(len(base_words)), num_edits)
    return " ".join(
        f"new{seed}" if i in positions else word for i, word in enumerate(base_words)
    )


def test_clusters_match_brute_force_with_skewed_buckets(spark):
    base_words = words(150, seed=1)
    sequence = words(200, seed=2)
    long_words = words(30_000, seed=3)
    at_threshold = words(104, seed=4)
    below_threshold = words(105, seed=5)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Few WORDS only", "few\twords  only\n", "only few words", "É a", "é a"],
        *(replace_random_words(base_words, 1 + seed % 3, seed) for seed in range(90)),
        *(
            f"{generate_text(80, seed=6)} {generate_text(5 + seed, seed)}"
            for seed in range(10, 50)
        ),
        *(" ".join(sequence[start : start + 100]) for start in range(0, 100, 6)),
        *(
            " ".join(tokens)
            for tokens in (
                at_threshold,
                at_threshold[:89],
                below_threshold,
                below_threshold[:89],
            )
        ),
        *(
            " ".join(long_words),
            replace_random_words(long_words, 50, 0),
            " ".join(long_words[:15_000] + words(15_000, seed=7)),
        ),
        *["one popular text of more than five words"] * 300,
    ]
    random.Random(0).shuffle(texts)
    docs_df = make_docs_df(spark, texts).selectExpr(
        "*", "1 AS id", "2 AS kept", "3 AS signature"
    )
    result_df = find_near_duplicate_texts(
        docs_df, MinHash(similarity=0.85, block_rows=16)
    )
    assert_same_rows(result_df, brute_force_dedup(texts, 85))


def test_query_matches_sql_spec_on_full_corpus(spark, typical_dir):
    expected = sql(typical_dir, load_sql_spec("text_near_duplicates"))
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(queries.text_near_duplicates(spark, typical_dir), expected)


def make_templated_pages(suffix_lengths):
    """Build pages that share 100 shingles, each with a unique suffix of the given word count."""
    return [
        f"{generate_text(104)} {generate_text(count, seed)}"
        for seed, count in enumerate(suffix_lengths, 1)
    ]


def test_finds_all_near_duplicates_among_templated_pages(spark):
    # Two pages match if their suffixes total at most 25 words, or if they share a suffix.
    pages = make_templated_pages([5, *range(10, 45), *range(10, 45)])
    texts = [*pages, *(f"{page} and more" for page in pages[14::9])]
    result_df = find_near_duplicate_texts(
        make_docs_df(spark, texts), MinHash(block_rows=8)
    )
    assert_same_rows(result_df, brute_force_dedup(texts, 80))


@pytest.mark.parametrize("own_words, stay", [(14, True), (30, False)])
def test_dissimilar_templated_pages_are_not_compared(
    spark, monkeypatch, own_words, stay
):
    comparison_counts = []
    original_compare = Tiling.compare

    def compare_spy(tiling, match_fn):
        bucket_stats_df = tiling.members.groupBy("bucket").agg(
            F.count("*").alias("n"), F.max("n_met")
        )
        comparison_counts.extend(
            count for _, size, count in bucket_stats_df.collect() if size > 16
        )
        return original_compare(tiling, match_fn)

    monkeypatch.setattr(Tiling, "compare", compare_spy)
    docs_df = make_docs_df(spark, make_templated_pages([own_words] * 300))
    assert (
        find_near_duplicate_texts(docs_df, MinHash(block_rows=16))
        .filter("kept")
        .count()
        == 300
    )
    assert sum(comparison_counts) == 0 and bool(comparison_counts) == stay


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = MinHash(universe=1024)
    texts = pa.array([generate_text(60)])
    rng = np.random.default_rng(minhash.seed)
    initial_perm = rng.permutation(1024)
    hash_perm = rng.permutation(1024)
    positions = initial_perm[minhash.shingle_sets(texts)[0] % 1024]
    expected = [
        np.roll(hash_perm, -shift)[positions].min()
        for shift in range(minhash.coordinates)
    ]
    assert minhash.signer()(texts)[0]["signature"].as_py() == expected


def test_signature_agreement_approximates_jaccard_similarity():
    tokens = words(1204)
    signatures = MinHash().signer()(
        pa.array([" ".join(tokens[:904]), " ".join(tokens[300:])])
    )
    first, second = np.array(signatures.field("signature").to_pylist())
    assert (first == second).mean() == pytest.approx(0.5, abs=0.1)


def test_rejects_band_config_with_low_recall():
    with pytest.raises(ValueError, match="bands"):
        MinHash(similarity=0.5)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(50)
    expected = [
        (1, text, "a"),
        (None, text, "d"),
        (None, text, "d"),
        (5, None, "e"),
        (6, None, None),
    ]
    docs_df = make_df(
        spark,
        [*expected, expected[0], (2, f"{text} more", "c")],
        f"{DOCS_SCHEMA}, `kept.as` string",
    )
    assert_same_rows(drop_near_duplicates(docs_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_near_duplicates(make_docs_df(spark, []))) == []
