"""Token counting with a cache keyed by content digest and tokenizer digest.

Digests are joined to the cached counts, one text is tokenized per missing digest, and the new
counts are appended. Texts are shuffled only if there are too many cache misses to broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    ArrayFunction,
    DictionaryEncodedWords,
    in_slices,
    lengths_to_offsets,
)
from tallyhouse.llm.expressions import text_or_empty
from tallyhouse.operators.joins import attach_salted
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.scratch import materialize, short_lived_scratch

_CACHE_SCHEMA = "content_digest binary, n_tokens bigint"
_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 64
_SPACING_PROBE = " It's  1,200\tkg\r\n\nof <b>Crème</b> ."


@dataclass(frozen=True)
class TokenCounter:
    """A serialized tokenizer and the settings for counting tokens with it.

    Set ``ignores_spacing`` if the tokenizer splits on whitespace and discards it. Texts that differ
    only in whitespace then share a cache entry, and each task encodes a distinct word only once.
    """

    model: bytes
    library: str
    ignores_spacing: bool

    @classmethod
    def load(cls, path: str | Path, *, ignores_spacing: bool = False) -> TokenCounter:
        """Load a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file."""
        library = "sentencepiece" if Path(path).suffix == ".model" else "tokenizers"
        counter = cls(Path(path).read_bytes(), library, ignores_spacing)
        if ignores_spacing:
            count = counter._one_text()
            if count(_SPACING_PROBE) != sum(map(count, _SPACING_PROBE.split())):
                raise ValueError(f"the tokenizer in {path} doesn't ignore spacing")
        return counter

    @property
    def digest(self) -> str:
        """A hash of everything other than the text that affects a token count."""
        header = f"{self.library} {version(self.library)} {self.ignores_spacing}\n"
        return hashlib.sha256(header.encode() + self.model).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace if it cannot affect the token count."""
        if not self.ignores_spacing:
            return text
        return trim(regexp_replace(text, r"\s{2,}|[\t-\r]", " "))

    def for_arrays(self) -> ArrayFunction:
        """Build the per-task function that maps an Arrow array of texts to token counts."""
        count = self._one_text()
        cached_count = lru_cache(_WORD_CACHE_SIZE)(count)

        def count_by_text(texts: pa.Array) -> pa.Array:
            return pa.array(map(count, texts.to_pylist()), pa.int64())

        def count_by_word(texts: pa.Array) -> pa.Array:
            words = DictionaryEncodedWords.split(texts)
            counts = [
                (
                    cached_count(word)
                    if len(word) <= _MAX_CACHED_WORD_LENGTH
                    else count(word)
                )
                for word in words.distinct.to_numpy(zero_copy_only=False)
            ]
            token_offsets = lengths_to_offsets(np.array(counts, np.int64)[words.codes])
            return pa.array(np.diff(token_offsets[words.offsets]))

        return count_by_word if self.ignores_spacing else count_by_text

    def _one_text(self) -> Callable[[str], int]:
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.model)
            return lambda text: len(processor.encode(text))
        tokenizer = Tokenizer.from_buffer(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    cache_dir: str,
    *,
    text: str = "text",
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Count each text's tokens, without truncation or added special tokens, and update the cache.

    Returns one row per input row with ``passthrough_cols``, ``n_bytes``, ``n_tokens`` and
    ``cached`` (whether the count was cached before this call). Other columns are ignored. Null text
    is treated as empty and has no tokens. Duplicate rows and null passthrough values are allowed.
    Empty input produces an empty result and adds nothing to the cache.

    The cache is stored as Parquet under ``cache_dir``, partitioned by tokenizer digest. Each entry
    is valid independently of the others, so interrupted or concurrent calls leave it usable.
    """
    spark = docs.sparkSession
    partition = SharedPath(spark, cache_dir) / f"tokenizer_digest={counter.digest}"
    partition.make_folder()
    cache_entries = spark.read.schema(_CACHE_SCHEMA).parquet(str(partition))

    contents = docs.select(
        struct(*passthrough_cols).alias("carried"),
        octet_length(text_or_empty(text)).cast("long").alias("n_bytes"),
        counter.normalised(text_or_empty(text)).alias("content"),
    ).withColumn("content_digest", unhex(sha2("content", 256)))

    with short_lived_scratch() as retain:
        digests = materialize(contents.drop("content"))
        digest_counts = digests.groupBy("content_digest").count()
        cached = cache_entries.groupBy("content_digest").agg(
            F.min("n_tokens").alias("stored")
        )
        lookups = materialize(digest_counts.join(cached, "content_digest", "left"))

        missing_digests = materialize(
            lookups.filter("stored IS NULL").select("content_digest")
        )
        distinct = contents.select("content_digest", "content").dropDuplicates(
            ["content_digest"]
        )
        cache_misses = distinct.join(missing_digests, "content_digest", "left_semi")
        n_tokens = in_slices(counter.for_arrays, col("content"), "bigint").alias(
            "n_tokens"
        )
        new_entries = materialize(cache_misses.select("content_digest", n_tokens))
        if not new_entries.isEmpty():
            new_entries.write.mode("append").parquet(str(partition))

        counts = materialize(lookups.join(new_entries, "content_digest", "left"))
        joined = attach_salted(
            digests, counts, ["content_digest"], size="count", spread="carried"
        )
        output_exprs = (
            "coalesce(stored, n_tokens) AS n_tokens",
            "stored IS NOT NULL AS cached",
        )
        return retain(joined.selectExpr("carried.*", "n_bytes", *output_exprs))
