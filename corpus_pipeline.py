"""Pipeline that turns raw documents into shuffled, tokenized training data.

Each stage consumes the previous stage's output. All but the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallyhouse.llm import corpus
from tallyhouse.llm.expressions import column_named
from tallyhouse.llm.minhash import MinHash, drop_near_duplicates
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.sources.scratch import materialize, release

# A text that switches between two languages still has about half of its words in one of them.
MIN_LANGUAGE_SHARE = 0.4


def _nest_documents(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Nest each row in a ``document`` struct so that operators cannot overwrite its columns."""
    return docs.select(
        *input_cols, struct(*map(column_named, docs.columns)).alias("document")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts score as non-toxic. Without usable labels, all documents are kept.
    """
    scored = corpus.with_toxicity(_nest_documents(docs, "doc_id", "text"), sf_dir)
    return scored.filter(col("score") < corpus.TOXICITY_THRESHOLD).select("document.*")


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant language, including those that contain no letters.

    Languages are learned from ``lang``. If it is all null, every text containing a letter is kept.
    """
    identified = corpus.with_language(_nest_documents(docs, "doc_id", "text", "lang"))
    return identified.filter(col("score") >= MIN_LANGUAGE_SHARE).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate group.

    Rows with a null id are kept, as is one row per id for documents with no words.
    """
    return drop_near_duplicates(docs, MinHash(similarity=0.8, shingle_words=5))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, in shuffled shards.

    Documents with no words are dropped. A null source is treated as a separate source.
    """
    return mix_sources(docs, corpus.DEFAULT_MIX_CONFIG).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's token ids and a digest of the decoded text. Null text has no tokens."""
    return corpus.encode_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("minhash_near_dedup", drop_copies),
    ("mix_sources", mix),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs
