"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and membership in each language's
lexicon. Documents have only one label each, so passages in different languages are concatenated
into code-switched sequences to learn the transitions. Prediction requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    regexp_extract_all,
    xxhash64,
)

from tallyhouse.llm.batches import (
    DictionaryEncodedWords,
    to_list_array,
    in_slices,
    flatten_code_points,
    offsets_to_row_indices,
    mix64,
)
from tallyhouse.llm.chain_crf import ChainCrf
from tallyhouse.llm.expressions import lower_case_words, text_or_empty, uniform_hash
from tallyhouse.llm.fitting import SparseMatrix

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NUM_HASHED_FEATURES = 1 << 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_MIN_LEXICON_OCCURRENCES = 3
# A passage has up to 12 words; a run of more than 40 letters counts as multiple words.
_PASSAGE_PATTERN = r"(?:[^ ]{1,40} *){1,12}"
_PASSAGES_PER_SEQUENCE = 3
_SAMPLED_PASSAGES_PER_DOCUMENT = 4


@dataclass(frozen=True)
class Lexicon:
    """Frequent words and a boolean word-by-language membership matrix."""

    words: pa.Array
    listed: np.ndarray

    def features(self, words: pa.Array) -> SparseMatrix:
        """Return the affix, n-gram and lexicon features of each word."""
        code_points, offsets = flatten_code_points(words)
        word_idx = offsets_to_row_indices(offsets)
        positions = np.arange(len(code_points))
        is_word_start = positions == offsets[word_idx]
        chars_remaining = offsets[word_idx + 1] - positions

        lexicon_idx = pc.index_in(words, self.words)
        known_idx, language_idx = np.nonzero(
            self.listed[lexicon_idx.drop_null().to_numpy()]
        )
        rows = [np.flatnonzero(lexicon_idx.is_valid())[known_idx]]
        columns = [_NUM_HASHED_FEATURES + language_idx]

        ngram_hashes = np.zeros(len(code_points), np.uint64)
        for length in range(1, _MAX_AFFIX_LENGTH + 1):
            ngram_hashes = mix64(ngram_hashes + np.roll(code_points, 1 - length))
            in_bounds = chars_remaining >= length
            masks = (
                in_bounds & is_word_start,
                chars_remaining == length,
                in_bounds & (length <= _MAX_NGRAM_LENGTH),
            )
            for feature_type, mask in enumerate(masks):
                rows.append(word_idx[mask])
                columns.append(
                    (ngram_hashes[mask] >> 20 * feature_type).view(np.int64)
                    % _NUM_HASHED_FEATURES
                )
        shape = (len(words), _NUM_HASHED_FEATURES + self.listed.shape[1])
        return SparseMatrix(np.concatenate(rows), np.concatenate(columns), shape)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, about 0.5 MB per language. With no training data it only predicts ``und``."""

    languages: list[str]
    lexicon: Lexicon
    crf: ChainCrf

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Predict each text's language as the one with the largest expected fraction of words."""
        words, marginals = self._chances(texts)
        text_idx = offsets_to_row_indices(words.offsets)
        lengths = np.diff(words.offsets)
        scores = np.array(
            [np.bincount(text_idx, p, len(texts)) for p in marginals.T]
        ) / lengths.clip(1)
        predictions = pa.array(self.languages).take(scores.argmax(axis=0))
        fields = [
            pc.if_else(lengths > 0, predictions, UNDETERMINED),
            scores.max(axis=0).clip(0, 1),
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score"])

    def of_words(self, texts: pa.Array) -> pa.Array:
        """Predict the most likely language for each word in each text."""
        words, marginals = self._chances(texts)
        predictions = pa.array(self.languages).take(marginals.argmax(axis=1))
        fields = [
            words.distinct.take(words.codes),
            predictions,
            marginals.max(axis=1).clip(0, 1),
        ]
        labeled_words = pa.StructArray.from_arrays(fields, ["word", "lang", "score"])
        return to_list_array(words.offsets, labeled_words)

    def _chances(self, texts: pa.Array) -> tuple[DictionaryEncodedWords, np.ndarray]:
        words = DictionaryEncodedWords.split(texts)
        return words, self.crf.marginals(words, self.lexicon.features(words.distinct))


def _sample_passages(examples_df: DataFrame, size: int) -> pa.Table:
    """Sample distinct passages across documents, with an equal quota for each language."""
    doc_counts = examples_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    max_per_language = max(size // max(len(doc_counts), 1), 1)
    sampling_rates = map_from_arrays(
        lit([lang for lang, _ in doc_counts]).cast("array<string>"),
        lit(
            [
                max_per_language / _SAMPLED_PASSAGES_PER_DOCUMENT / count
                for _, count in doc_counts
            ]
        ),
    )
    passages = regexp_extract_all(
        lower_case_words(col("text")), lit(_PASSAGE_PATTERN), 0
    )
    return (
        examples_df.filter(uniform_hash("text") < sampling_rates[col("lang")])
        .select("lang", explode(passages).alias("passage"))
        .distinct()
        .withColumn("draw", xxhash64("lang", "passage"))
        .withColumn(
            "place", expr("row_number() OVER (PARTITION BY lang ORDER BY draw)")
        )
        .filter(col("place") <= max_per_language)
        .select("lang", "passage", xxhash64("draw").alias("order"))
        .toArrow()
        .sort_by("order")
    )


def fit_languages(
    docs_df: DataFrame,
    *,
    sample_passages: int = 8000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``sample_passages`` passages (up to 12 words each) of labeled text.

    Rows with a null language, null text or no letters are ignored, and duplicate passages count
    once. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    examples_df = docs_df.select(
        col(text).alias("text"), col(lang).cast("string").alias("lang")
    )
    sample = _sample_passages(examples_df.dropna(subset="lang"), sample_passages)
    languages = sorted(sample["lang"].unique().to_pylist()) or [UNDETERMINED]
    words = DictionaryEncodedWords.split(sample["passage"].combine_chunks())
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()[
        offsets_to_row_indices(words.offsets)
    ]

    occurrences = np.zeros((len(words.distinct), len(languages)), int)
    np.add.at(occurrences, (words.codes, labels), 1)
    is_frequent = occurrences >= _MIN_LEXICON_OCCURRENCES
    lexicon = Lexicon(
        words.distinct.filter(is_frequent.any(axis=1)),
        is_frequent[is_frequent.any(axis=1)],
    )

    sequence_offsets = np.append(words.offsets[:-1:_PASSAGES_PER_SEQUENCE], len(labels))
    sequences = DictionaryEncodedWords(words.distinct, words.codes, sequence_offsets)
    crf = ChainCrf.fit(
        sequences, lexicon.features(words.distinct), labels, len(languages)
    )
    return LanguageModel(languages, lexicon, crf)


def _normalize_text(text: str) -> Column:
    return lower_case_words(text_or_empty(text))


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add document-level ``lang_pred`` and ``score`` columns, replacing them if they exist.

    The score is the expected fraction of words in the predicted language. Ties go to the language
    that sorts first. Text that is null or has no letters gets ``und`` and 0. Rows are processed
    independently: duplicates are preserved, and empty input produces an empty result.
    """
    prediction = in_slices(
        lambda: model.of_texts,
        _normalize_text(text),
        "struct<lang: string, score: double>",
    )
    return docs_df.withColumns(
        {"lang_pred": prediction.lang, "score": prediction.score}
    )


def label_words(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    output: str = "words",
) -> DataFrame:
    """Add an array of each text's lowercased words with their predicted language and probability.

    Replaces the ``output`` column if it exists. The array is empty if the text has no letters.
    """
    return_type = "array<struct<word: string, lang: string, score: double>>"
    return docs_df.withColumn(
        output, in_slices(lambda: model.of_words, _normalize_text(text), return_type)
    )
