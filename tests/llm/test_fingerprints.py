import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.fingerprints import (
    CHARACTER_PATTERN,
    Syncmers,
    fingerprint,
    likeness,
    matches,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    make_docs_df,
    generate_text,
    words,
)
from tests.support import rows


def evaluate_pairs(spark, compare_fn, *pairs):
    pairs_df = make_df(spark, pairs, "a string, b string")
    fingerprints_df = fingerprint(
        fingerprint(pairs_df, text="a", output="a"), text="b", output="b"
    )
    return [
        value
        for (value,) in rows(fingerprints_df.select(compare_fn(col("a"), col("b"))))
    ]


@pytest.mark.parametrize(
    ("syncmers", "units", "joint"),
    [
        (Syncmers(), words(300) + ["tie"] * 20, " "),
        (
            Syncmers(k=9, s=3, unit=CHARACTER_PATTERN),
            list(generate_text(60) + "é😀\n"),
            "",
        ),
    ],
)
def test_anchors_are_kmers_with_minimum_smer_at_either_end(
    spark, syncmers, units, joint
):
    k, s = syncmers.k, syncmers.s
    padded = [""] * (k - 1) + units + [""] * (k - 1)
    smers = [padded[i : i + s] for i in range(len(padded) - s + 1)]
    smers = make_df(spark, smers, ", ".join(f"unit{n} string" for n in range(s)))
    hashes = [value for (value,) in rows(smers.selectExpr("xxhash64(*)"))]
    windows = [hashes[i : i + k - s + 1] for i in range(len(padded) - k + 1)]
    expected = [
        i - k + 1
        for i, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]

    anchors = (
        fingerprint(make_docs_df(spark, [joint.join(units)]), syncmers).first().anchors
    )
    assert [anchor.position for anchor in anchors] == expected
    assert max(b - a for a, b in zip(expected, expected[1:])) <= k - s


def test_shared_passage_matches_at_constant_offset_regardless_of_context(spark):
    passage = generate_text(13, seed=1)
    pair = (
        f"{generate_text(30, seed=2)} {passage} {generate_text(9, seed=3)}",
        f"{generate_text(71, seed=4)} {passage}",
    )
    [positions] = evaluate_pairs(spark, matches, pair)
    assert positions and all(
        30 <= left <= 35 and right == left + 41 for left, right in positions
    )


def test_similarity_reflects_overlap_between_long_texts(spark):
    first = generate_text(15_000, seed=1)
    second = generate_text(15_000, seed=2)
    original = f"{first} {second}"
    variant = f"{first} {generate_text(15_000, seed=3)}"
    scores = evaluate_pairs(
        spark, likeness, (original, original), (original, variant), (first, second)
    )
    assert scores == [1, pytest.approx(1 / 3, abs=0.02), 0]


def test_edge_case_texts_match_themselves_but_not_unrelated_text(spark):
    assert set(
        evaluate_pairs(
            spark, likeness, *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), (None, " ")
        )
    ) == {1}
    assert set(
        evaluate_pairs(spark, likeness, *((text, "other") for text in EDGE_CASE_TEXTS))
    ) == {0}


def test_fingerprint_preserves_rows_and_only_blank_texts_lack_anchors(spark):
    docs_df = make_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]).selectExpr(
        "*", "1 AS anchors"
    )
    actual = rows(fingerprint(docs_df).selectExpr("text", "size(anchors) > 0"))
    assert actual == [
        (text, bool((text or "").strip())) for text in EDGE_CASE_TEXTS * 2
    ]
    assert rows(fingerprint(docs_df.limit(0))) == []
