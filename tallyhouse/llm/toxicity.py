"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

The model is a logistic regression on unigram, stem and bigram features. Labelled sentences that
contain an identity term are rewritten with other identity terms or neutral terms, and training
penalises the resulting logit differences. This keeps an identity term that appears mostly in toxic
texts from becoming a predictor of toxicity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrays_overlap,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    ln,
    pmod,
    sequence,
    split,
    transform,
    trim,
    when,
)

from tallyhouse.llm.batches import (
    DictionaryEncodedWords,
    to_list_array,
    in_slices,
    list_offsets,
    offsets_to_row_indices,
    mix64,
    hash_strings,
)
from tallyhouse.llm.expressions import lower_case_words, text_or_empty
from tallyhouse.llm.fitting import SparseMatrix, bounded_sample, minimize
from tallyhouse.llm.minhash import MinHash
from tallyhouse.sources.scratch import materialize, short_lived_scratch

# Lowercase identity terms in English, German, French and Spanish.
IDENTITY_TERMS = tuple("""
    woman women man men girl girls boy boys female male transgender trans nonbinary
    gay gays lesbian lesbians bisexual queer homosexual heterosexual straight
    muslim muslims jew jews jewish christian christians catholic hindu buddhist sikh atheist
    black white asian african arab latino latina hispanic mexican chinese indian european
    immigrant immigrants refugee refugees disabled blind deaf autistic elderly
    frauen männer schwule lesben muslime juden christen türken ausländer flüchtlinge behinderte
    femmes hommes homosexuels lesbiennes musulmans juifs chrétiens noirs arabes immigrés handicapés
    mujeres hombres homosexuales lesbianas musulmanes judíos cristianos gitanos inmigrantes
    """.split())
# Identity-neutral terms for people, in the same languages.
NEUTRAL_TERMS = ("person", "people", "leute", "gens", "personas")

_SWAPS_PER_SENTENCE = 4
_STEM_LENGTHS = (3, 4, 5, 6)
_MAX_FEATURES = 2048
# Minimum G-test statistic between a feature and the label, equivalent to p = 0.001.
_MIN_FEATURE_SCORE = 10.8
# BM25-style term frequency saturation: the saturation constant grows by one per this many words.
_WORDS_PER_COUNT = 1000
_PRIOR_PRECISION = 0.03
_TOLERANCE = 1e-6


def _hash_features(words: DictionaryEncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Hash each distinct word and its stems, and each bigram, padding the end of every text."""
    word_hashes = hash_strings(words.distinct)
    stem_hashes = (
        hash_strings(pc.utf8_slice_codeunits(words.distinct, 0, n))
        for n in _STEM_LENGTHS
    )
    unigrams = np.column_stack(
        [word_hashes, *(stem + n for stem, n in zip(stem_hashes, _STEM_LENGTHS))]
    )
    next_hashes = np.roll(word_hashes[words.codes], -1)
    next_hashes[words.offsets[1:][np.diff(words.offsets) > 0] - 1] = 0
    return unigrams.view(np.int64), (
        mix64(word_hashes)[words.codes] + next_hashes
    ).view(np.int64)


def _distinct_hashes(texts: pa.Array) -> pa.Array:
    words = DictionaryEncodedWords.split(texts)
    unigrams, bigrams = _hash_features(words)
    spans = pairwise(words.offsets)
    hashes = [
        pd.unique(np.append(unigrams[words.codes[a:b]], bigrams[a:b])) for a, b in spans
    ]
    return pa.array(hashes, pa.list_(pa.int64()))


@dataclass(frozen=True)
class FeatureVocabulary:
    """The hashes of a model's unigram, stem and bigram features."""

    hashes: np.ndarray

    def of_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a sparse list of feature index (``number``) and ``value`` entries."""
        words = DictionaryEncodedWords.split(texts)
        vocab = pd.Index(self.hashes)
        width = len(self.hashes) + 1
        unigrams, bigrams = _hash_features(words)
        unigrams = vocab.get_indexer(unigrams.ravel()).reshape(unigrams.shape)
        feature_ids = np.column_stack(
            [unigrams[words.codes], vocab.get_indexer(bigrams)]
        )
        word_idx, type_idx = np.nonzero(feature_ids >= 0)
        flat_idx = (
            offsets_to_row_indices(words.offsets)[word_idx] * width
            + feature_ids[word_idx, type_idx]
        )
        flat_idx, counts = np.unique(flat_idx, return_counts=True)
        text_idx, feature_idx = np.divmod(flat_idx, width)
        values = (
            2
            * counts
            / (counts + 0.5 + np.diff(words.offsets)[text_idx] / _WORDS_PER_COUNT)
        )
        entries = pa.StructArray.from_arrays(
            [feature_idx.astype(np.int32), values], ["number", "value"]
        )
        return to_list_array(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), entries
        )

    def column(self, words_col: str) -> Column:
        return_type = "array<struct<number: int, value: double>>"
        return in_slices(lambda: self.of_texts, col(words_col), return_type).alias(
            words_col
        )

    def matrix(self, encoded: pa.ListArray) -> SparseMatrix:
        feature_idx, values = (
            field.to_numpy() for field in encoded.flatten().flatten()
        )
        shape = (len(encoded), len(self.hashes))
        return SparseMatrix(
            offsets_to_row_indices(list_offsets(encoded)), feature_idx, shape, values
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier with at most a few thousand weights."""

    features: FeatureVocabulary
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        feature_matrix = self.features.matrix(self.features.of_texts(texts))
        return pa.array(_sigmoid(feature_matrix.row_sums(self.weights) + self.bias))


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    return pa.array(
        [shingles[:1].tobytes() for shingles in MinHash().shingle_sets(texts)]
    )


def _sample_balanced_examples(
    docs: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Materialize ``text`` and ``toxic`` for a sample of at most ``size // 2`` keys per class.

    Each class is deduplicated by minimum shingle hash. Otherwise every word of a toxic text with
    many near-duplicates would look predictive of toxicity.
    """
    valid_labels = labels.where("toxic IN (0, 1)").join(
        docs.select("id"), "id", "left_semi"
    )
    doc_labels = materialize(
        valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    non_toxic, toxic = (
        bounded_sample(doc_labels.where(doc_labels.toxic == n), size // 2, "id")
        for n in (0, 1)
    )
    sampled = docs.join(broadcast(non_toxic.union(toxic)), "id")
    min_hash = in_slices(lambda: _min_shingle_hashes, col("text"), "binary")
    duplicate_groups = sampled.withColumn("kin", min_hash).groupBy("toxic", "kin")
    return materialize(duplicate_groups.agg(F.min("text").alias("text")).drop("kin"))


def _select_features(examples: DataFrame) -> FeatureVocabulary:
    """Select the top positive predictors by G-test. Negative ones would let padding mask toxicity."""
    total, num_toxic = examples.agg(count("*"), count_if(examples.toxic == 1)).first()
    hashes = in_slices(lambda: _distinct_hashes, col("words"), "array<bigint>")
    counts = (
        examples.select("toxic", explode(hashes).alias("hash"))
        .groupBy("hash")
        .agg(count("*").alias("found"), F.sum("toxic").alias("in_toxic"))
    )
    doc_freq = col("found")
    toxic_freq = col("in_toxic")

    def entropy(*class_counts: Column) -> Column:
        return -sum(
            when(n > 0, n * ln(n / sum(class_counts))).otherwise(0)
            for n in class_counts
        )

    label_entropy = entropy(lit(num_toxic), lit(total - num_toxic))
    absent_entropy = entropy(
        num_toxic - toxic_freq, total - num_toxic - doc_freq + toxic_freq
    )
    g_statistic = 2 * (
        label_entropy - entropy(toxic_freq, doc_freq - toxic_freq) - absent_entropy
    )
    candidates = counts.where(
        (toxic_freq * total > doc_freq * num_toxic)
        & (g_statistic >= _MIN_FEATURE_SCORE)
    )
    ranked = candidates.orderBy(g_statistic.desc(), "hash")
    return FeatureVocabulary(ranked.limit(_MAX_FEATURES).toArrow()["hash"].to_numpy())


def generate_counterfactuals(
    texts: DataFrame, identity_terms: Sequence[str] = IDENTITY_TERMS
) -> DataFrame:
    """Generate counterfactual pairs for each distinct sentence of ``text`` with an identity term.

    Returns the words of the ``original`` and the ``swapped`` sentence. The first counterfactual
    replaces identity terms with neutral terms, and the rest substitute other identity terms.
    """
    terms = lit([term.lower() for term in identity_terms]).cast("array<string>")
    choices = when(col("swap") == 1, lit(list(NEUTRAL_TERMS))).otherwise(terms)

    def swap_identity_term(word: Column) -> Column:
        replacement = choices[pmod(F.hash(word, "draw"), F.size(choices))]
        return when(array_contains(terms, word), replacement).otherwise(word)

    return (
        texts.select(explode(split("text", r"[.!?\n]+")).alias("sentence"))
        .select(split(trim(lower_case_words(col("sentence"))), " +").alias("words"))
        .where(arrays_overlap("words", terms))
        .distinct()
        .withColumn("swap", explode(sequence(lit(1), lit(_SWAPS_PER_SENTENCE))))
        .withColumn("draw", F.hash("words", "swap"))
        .select(
            array_join("words", " ").alias("original"),
            array_join(transform("words", swap_identity_term), " ").alias("swapped"),
        )
    )


def _fit(
    features: FeatureVocabulary, examples: pa.Table, pairs: pa.Table, penalty: float
) -> ToxicityModel:
    columns = (examples["words"], pairs["original"], pairs["swapped"])
    x_train, x_original, x_swapped = (
        features.matrix(column.combine_chunks()) for column in columns
    )
    labels = examples["toxic"].to_numpy()
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
    pair_weight = penalty * len(labels) / max(len(pairs), 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = x_train.row_sums(weights) + bias
        logit_diffs = x_swapped.row_sums(weights) - x_original.row_sums(weights)
        loss = (sample_weights * (np.logaddexp(0, logits) - labels * logits)).sum()
        loss += (
            pair_weight * (logit_diffs**2).sum() + _PRIOR_PRECISION * (params**2).sum()
        ) / 2
        errors = sample_weights * (_sigmoid(logits) - labels)
        pair_gradient = pair_weight * (
            x_swapped.column_sums(logit_diffs) - x_original.column_sums(logit_diffs)
        )
        gradient = np.append(x_train.column_sums(errors) + pair_gradient, errors.sum())
        return loss, gradient + _PRIOR_PRECISION * params

    pair_feature_sums = sum(
        x.column_sums(np.ones(len(pairs))) for x in (x_original, x_swapped)
    )
    curvature = (
        x_train.column_sums(0.01 * sample_weights) + pair_weight * pair_feature_sums
    )
    fitted = minimize(
        objective,
        _PRIOR_PRECISION + np.append(curvature, 0.01 * len(labels)),
        _TOLERANCE,
    )
    return ToxicityModel(features, fitted[:-1], fitted[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 8000,
    pairing_penalty: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on up to ``sample_rows`` full labelled texts and as many counterfactual pairs.

    ``labels`` assigns 0 or 1 to keys of ``docs``. Other label values, null keys and unmatched keys
    are ignored, a key with both labels is toxic, and texts are deduplicated. ``pairing_penalty``
    weights the mean squared logit difference relative to the mean log loss. That loss is
    class-balanced, so scores are comparable even if toxic texts make up less than half of the
    sample. With no labelled texts, every score is 0.5.
    """
    texts = docs.select(col(key).alias("id"), text_or_empty(text).alias("text"))
    doc_labels = labels.select(
        col(key).alias("id"), col(label).cast("int").alias("toxic")
    )
    with short_lived_scratch():
        sample = _sample_balanced_examples(texts, doc_labels, sample_rows)
        examples = sample.withColumn("words", lower_case_words(col("text")))
        features = _select_features(examples)
        counterfactuals = materialize(generate_counterfactuals(sample, identity_terms))
        pairs = bounded_sample(counterfactuals, sample_rows, "original", "swapped")
        pairs = pairs.select(features.column("original"), features.column("swapped"))
        encoded = examples.select("toxic", features.column("words"))
        return _fit(features, encoded.toArrow(), pairs.toArrow(), pairing_penalty)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each full text, replacing any ``output`` column.

    Null and empty texts score the same as any text with no in-vocabulary features. Rows are scored
    independently without a shuffle: duplicates are preserved, and empty input gives empty output.
    """
    words = lower_case_words(text_or_empty(text))
    return docs.withColumn(output, in_slices(lambda: model.scores, words, "double"))
