"""Queries that apply the corpus operators to full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.llm import corpus
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.embedding_dedup import (
    VectorDedupConfig,
    find_near_duplicate_vectors,
)
from tallyhouse.llm.minhash import MinHash, find_near_duplicate_texts
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.token_counts import TokenCounter, count_tokens
from tallyhouse.llm.warc import read_archives, write_archives
from tallyhouse.sources.scratch import new_scratch_path

CONTEXT_TOKENS = 2048


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return corpus.encode_with_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and cluster near-duplicate vectors within each label, at cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), VectorDedupConfig(0.93)
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    If no ``cache`` directory is given, an empty cache is created in scratch space.
    """
    counter = TokenCounter.load(
        corpus.tokenizer_file("word_bpe_49k.json"), ignores_spacing=True
    )
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, counter, cache or new_scratch_path(spark, "token-counts")
    )
    return counts.drop("cached").withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, at Jaccard similarity >= 0.85 on five-word shingles."""
    return find_near_duplicate_texts(
        read_table(spark, data_dir, "documents"), MinHash(similarity=0.85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Held-out documents are excluded from training."""
    predicted = corpus.with_language(read_table(spark, data_dir, "documents"))
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in scratch space and read their records back."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of held-out documents are excluded from training."""
    scored = corpus.with_toxicity(read_table(spark, data_dir, "documents"), data_dir)
    predicted = (
        (col("score") >= corpus.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select("doc_id", "held_out", "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the default mix, and its source's target."""
    report = mix_sources(
        read_table(spark, data_dir, "documents"), corpus.DEFAULT_MIX_CONFIG
    ).report()
    return report.selectExpr(
        "id AS doc_id", "size", "source_size", "target", "taken", "source"
    )
