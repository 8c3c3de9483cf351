"""Language identification tests using two synthetic languages with overlapping alphabets."""

from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.chain_crf import forward_backward
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.language import fit_languages, identify_languages, label_words
from tests.llm.support import EDGE_CASE_TEXTS, make_df, make_docs_df, generate_text
from tests.support import rows

LETTERS = {"north": "aeiklmn", "south": "aeorstu"}
LABELLED_SCHEMA = "text string, lang string"


def generate_language_text(lang, num_words, seed=0):
    return generate_text(num_words, seed, LETTERS[lang])


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (f"{generate_language_text(lang, 30, n)} taxi", lang)
        for lang in LETTERS
        for n in range(1, 60)
    ]
    edge_cases = [
        (None, "north"),
        ("", "south"),
        ("123", "west"),
        ("unlabelled", None),
        docs[0],
    ]
    return fit_languages(make_df(spark, docs + edge_cases, LABELLED_SCHEMA))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 6, 7])
    scores = rng.standard_normal((7, 3))
    transitions = rng.standard_normal((3, 3))
    marginals = np.zeros((7, 3))
    transition_counts = np.zeros((3, 3))
    log_partition = 0
    for start, end in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        positions = np.arange(start, end)
        label_pairs = (paths[:, :-1], paths[:, 1:])
        weights = np.exp(
            scores[positions, paths].sum(axis=1) + transitions[label_pairs].sum(axis=1)
        )
        log_partition += np.log(weights.sum())
        np.add.at(marginals, (positions, paths), weights[:, None] / weights.sum())
        np.add.at(transition_counts, label_pairs, weights[:, None] / weights.sum())
    actual = forward_backward(scores, offsets, transitions)
    assert all(map(np.allclose, actual, (marginals, transition_counts, log_partition)))


def test_label_words_handles_code_switching_and_labels_shared_words_by_context(
    spark, model
):
    parts = [
        f"{generate_language_text(lang, 6)} taxi {generate_language_text(lang, 5, 99)}"
        for lang in LETTERS
    ]
    labelled = label_words(
        make_docs_df(spark, [" ".join(parts), None]), model
    ).collect()
    assert [word.lang for word in labelled[0].words] == ["north"] * 12 + ["south"] * 12
    assert labelled[1].words == []


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{generate_language_text('north', 10_000)} {generate_language_text('south', 20_000).upper()}"
    prediction = identify_languages(make_docs_df(spark, [text]), model).first()
    assert (prediction.lang_pred, prediction.score) == (
        "south",
        pytest.approx(2 / 3, abs=0.01),
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "\u0301"]
    docs_df = make_docs_df(spark, texts).selectExpr(
        "text", "1 AS lang_pred", "'x' AS score"
    )
    predictions = rows(identify_languages(docs_df, model))
    assert [row[0] for row in predictions] == texts
    for text, lang, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in LETTERS and 0.5 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)
    assert rows(identify_languages(docs_df.limit(0), model)) == []
    assert rows(identify_languages(docs_df.limit(1), model)) == [(None, "und", 0)]


@pytest.mark.parametrize(
    ("docs", "lang"), [([], "und"), ([("word", "north")], "north")]
)
def test_model_handles_zero_or_one_language(spark, docs, lang):
    fitted_model = fit_languages(make_df(spark, docs, LABELLED_SCHEMA))
    assert (
        identify_languages(make_docs_df(spark, ["text"]), fitted_model)
        .first()
        .lang_pred
        == lang
    )


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    predictions_df = queries.document_languages(spark, data_dir).filter("held_out")
    labelled_df = predictions_df.join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    [(count, accuracy)] = rows(
        labelled_df.selectExpr("count(*)", "avg(int(lang = lang_pred))")
    )
    assert count > 30 and accuracy >= 0.97
