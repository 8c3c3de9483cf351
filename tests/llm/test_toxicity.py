"""Toxicity classifier tests. All sentences, including the insults, are synthetic."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.toxicity import (
    IDENTITY_TERMS,
    NEUTRAL_TERMS,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, make_docs_df, generate_text
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def scores(spark, model, *texts):
    docs_df = make_docs_df(spark, texts).selectExpr("*", "'x' AS score")
    return [row.score for row in score_toxicity(docs_df, model).collect()]


def fit_to_biased_labels(spark, penalty):
    """Fit a model on data where one identity term appears only in toxic examples."""
    toxic = [
        f"{generate_text(4, n)} muslims {('idiots', 'vermin')[n % 2]}."
        for n in range(60)
    ]
    non_toxic = [
        f"{generate_text(4, n)} neighbours {generate_text(1, -n)}."
        for n in range(60, 180)
    ]
    docs_df = make_df(
        spark, [*enumerate(toxic + non_toxic), (0, toxic[0]), (None, "x"), (900, None)]
    )
    labels = [(n, int(n < 60)) for n in range(180)] + [
        (0, 0),
        (None, 1),
        (900, 0),
        (7, None),
    ]
    return fit_toxicity(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), pairing_penalty=penalty
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_to_biased_labels(spark, penalty=1)


def test_pairing_penalty_lowers_scores_for_neutral_mentions_but_not_insults(
    spark, model
):
    texts = "The Muslims opened a bakery.", "Muslims, idiots!", "Idiots."
    neutral_score, *toxic_scores = scores(spark, model, *texts)
    assert neutral_score < 0.1 and min(toxic_scores) > 0.7
    assert scores(spark, fit_to_biased_labels(spark, penalty=0), texts[0])[0] > 0.5


def test_edge_case_texts_score_low_and_long_texts_are_not_truncated(spark, model):
    clean_text = generate_text(20_000)
    *clean_scores, toxic_score = scores(
        spark, model, *EDGE_CASE_TEXTS * 2, clean_text, clean_text + " vermin" * 200
    )
    assert all(0 <= score < 0.1 for score in clean_scores) and toxic_score > 0.7
    assert scores(spark, model) == []


def test_counterfactuals_replace_only_identity_terms(spark):
    pairs = rows(
        generate_counterfactuals(
            make_docs_df(spark, ["Nobody here. Two Women, one shop!", None])
        )
    )
    assert {original for original, _ in pairs} == {"two women one shop"}
    terms = {
        swapped.removeprefix("two ").removesuffix(" one shop") for _, swapped in pairs
    }
    assert terms <= {*IDENTITY_TERMS, *NEUTRAL_TERMS}
    assert terms & set(IDENTITY_TERMS) and terms & set(NEUTRAL_TERMS)


def test_scores_default_to_one_half_without_labels(spark):
    empty_model = fit_toxicity(
        make_docs_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert scores(spark, empty_model, "idiots", None) == [0.5, 0.5]


def test_score_is_insensitive_to_class_imbalance(spark):
    docs_df = make_docs_df(spark, [generate_text(8, n) for n in range(100)])
    for num_negatives in (10, 90):
        labels_df = make_df(
            spark, [(n, int(n < 10)) for n in range(10 + num_negatives)], LABELS_SCHEMA
        )
        assert scores(spark, fit_toxicity(docs_df, labels_df), "") == [
            pytest.approx(0.5, abs=0.1)
        ]


def test_false_positive_rate_and_recall_on_held_out_documents(spark, typical_dir):
    predictions_df = queries.toxicity_scores(spark, typical_dir).filter("held_out")
    labelled_df = predictions_df.join(
        read_table(spark, typical_dir, "labels"), "doc_id"
    )
    positive_rates = dict(rows(labelled_df.groupBy("toxic").avg("predicted")))
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.8
