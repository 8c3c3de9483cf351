"""Corpus table readers and the settings shared by the corpus queries and pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.llm import bpe
from tallyhouse.llm.bpe_vocabulary import load_vocabulary
from tallyhouse.llm.language import fit_languages, identify_languages
from tallyhouse.llm.mixing import MixConfig
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity

TOXICITY_THRESHOLD = 0.7
DEFAULT_MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add a toxicity ``score`` from a model trained on the labeled documents in ``data_dir``.

    Also adds ``held_out``, which flags the one-third of ids excluded from training.
    """
    documents_df, labels_df = (
        read_table(docs.sparkSession, data_dir, n) for n in ("documents", "labels")
    )
    held_out = _in_fold(3, 1)
    model = fit_toxicity(documents_df, labels_df.filter(~held_out))
    return score_toxicity(docs, model).withColumn("held_out", held_out)


def with_language(docs: DataFrame) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``held_out`` (the 25% of ids excluded from training)."""
    held_out = _in_fold(4, 2)
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs, model).withColumn("held_out", held_out)


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and digests of the ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return bpe.round_trip(docs, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )
