"""Write and read web pages as dictionary-compressed WARC archives.

Each record is a separate Zstandard frame, which allows random access by offset. Every file starts
with a shared compression dictionary trained on a sample of the records.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from typing import Any

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, substring, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.expressions import text_or_empty
from tallyhouse.llm.fitting import bounded_sample
from tallyhouse.llm.warc_records import (
    iter_archived_pages,
    dictionary_frame,
    serialize_record,
)
from tallyhouse.operators.joins import attach_salted
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.scratch import materialize, short_lived_scratch
from tallyhouse.sources.task_files import TaskFolder

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file_name": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_DICTIONARY_BYTES = 112_640
_SAMPLED_PAYLOAD_BYTES = 32_768
_MIN_SAMPLES = 32
_RECORD_OVERHEAD = 500
_BATCH_BYTES = 8 << 20


def _to_record_batches(
    rows: Iterable[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _RECORD_OVERHEAD + len(row.get("payload") or b"")
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _train_dictionary(pages: DataFrame, sample_records: int, date: str) -> bytes:
    truncated = pages.withColumn(
        "payload", substring("payload", 1, _SAMPLED_PAYLOAD_BYTES)
    )
    sample = bounded_sample(truncated, sample_records, "page_id", "url").collect()
    records = [
        serialize_record(page.asDict(), date) for page in sample or truncated.take(1)
    ]
    records *= math.ceil(_MIN_SAMPLES / len(records))
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, records, k=1024, d=8
    ).as_bytes()


def _write_archive(
    folder: str,
    dictionary: bytes,
    level: int,
    date: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, Any]]:
    """Atomically write a partition's pages to one file, yielding an index entry per record."""
    pages = (row.as_py() for batch in batches for row in batch.to_struct_array())
    if (first_page := next(pages, None)) is None:
        return
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)
    file_name = f"pages-{TaskContext.get().partitionId():06}.warc.zst"
    with TaskFolder(folder).create(file_name) as archive:
        archive.write(dictionary_frame(dictionary))
        for _, duplicates in groupby(chain([first_page], pages)):
            for duplicate_index, page in enumerate(duplicates):
                yield {
                    "page_id": page["page_id"],
                    "file_name": file_name,
                    "offset": archive.tell(),
                    "length": archive.write(
                        compressor.compress(
                            serialize_record(page, date, duplicate_index)
                        )
                    ),
                }


def _with_originals(
    pages: DataFrame, payload_stats: DataFrame, revisit_from_bytes: int
) -> DataFrame:
    """Add an ``original`` column with the page each revisit refers to, or null for responses."""
    duplicates = payload_stats.where(
        (col("copies") > 1) & (col("size") >= revisit_from_bytes)
    )
    hashed_pages = pages.withColumn("digest", unhex(sha2("payload", 256)))
    joined = attach_salted(
        hashed_pages,
        materialize(duplicates),
        ["digest"],
        "left",
        size="copies",
        spread="page_id",
    )
    original_expr = "if(page_id <=> latest.page_id OR latest.page_id IS NULL, NULL, latest) AS original"
    return joined.selectExpr(*pages.columns, original_expr)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    revisit_from_bytes: int = 0,
    archive_bytes: int = 32 << 20,
    sample_records: int = 2000,
    level: int = 3,
    captured_at: datetime | None = None,
) -> None:
    """Archive the ``page_id``, ``url`` and ``html`` of every page in a new folder.

    Writes ``.warc.zst`` files holding about ``archive_bytes`` of uncompressed pages each, followed
    by a Parquet table ``index`` with the file, offset and length of each page's record. The
    dictionary is trained on at most ``sample_records`` records, with payloads truncated to 32 kB.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: pages with the highest
    id become response records and the rest become revisit records. A null id ranks lowest and can't
    be a revisit target. Null html becomes an empty payload, a null or empty URL becomes
    ``about:blank``, and invalid URI characters are percent-encoded. Duplicate rows each get a
    record, other columns are ignored, and empty input gives an empty index. Raises
    ``FileExistsError`` if the folder already exists.
    """
    target = SharedPath(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(str(target))
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )

    with short_lived_scratch():
        keys = (
            unhex(sha2("payload", 256)).alias("digest"),
            length("payload").alias("size"),
        )
        aggregates = (
            F.max(struct("page_id", "url")).alias("latest"),
            count("*").alias("copies"),
        )
        payload_stats = materialize(pages.groupBy(*keys).agg(*aggregates))
        [total_bytes] = payload_stats.selectExpr(
            f"sum(copies * (size + {_RECORD_OVERHEAD}))"
        ).first()
        dictionary = (
            _train_dictionary(pages, sample_records, date) if total_bytes else b""
        )

        write_partition = partial(_write_archive, str(target), dictionary, level, date)
        records = (
            _with_originals(pages, payload_stats, revisit_from_bytes)
            .repartition(math.ceil((total_bytes or 1) / archive_bytes), *pages.columns)
            .sortWithinPartitions(*pages.columns)
        )
        target.make_folder()
        index = records.mapInArrow(
            lambda b: _to_record_batches(write_partition(b), _INDEX_SCHEMA),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        index.write.parquet(f"{target}/index")


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, Any]]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        records_read = 0
        with TaskFolder(folder).open(file["file_name"]) as archive:
            for records_read, page in enumerate(iter_archived_pages(archive), 1):
                yield page
        if records_read != file["count"]:
            raise ValueError(
                f"{file['file_name']} has {records_read} of its {file['count']} records"
            )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from a folder written by ``write_archives``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (Base32-encoded SHA-1) and, for responses, the ``payload``. Files are
    streamed, and a missing, truncated or corrupt file raises an error.
    """
    source = str(SharedPath(spark, folder))
    files = materialize(
        spark.read.parquet(f"{source}/index").groupBy("file_name").count()
    )
    return files.repartition(max(files.count(), 1)).mapInArrow(
        lambda batches: _to_record_batches(_read_files(source, batches), _PAGES_SCHEMA),
        from_arrow_schema(_PAGES_SCHEMA),
    )
