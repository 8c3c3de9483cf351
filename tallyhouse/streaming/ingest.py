"""Streaming ingestion jobs: XML staging, deduplication and warehouse loading."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import unhex
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.records import TXN_FIELDS, content_digest, cast_txns
from tallyhouse.plans.batch_load import load_new_records, read_new_xml
from tallyhouse.plans.rep_changes import apply_rep_changes
from tallyhouse.sources.feed_folder import TXN_FEED, FeedFolder
from tallyhouse.sources.warehouse import WriteTransaction
from tallyhouse.streaming.sink import WarehouseSink
from tallyhouse.tables import LINEAGE_COLUMNS, Table

STAGED_TXNS = Table(
    "staged_txns",
    {
        **LINEAGE_COLUMNS,
        "rep_id": "bigint",
        "customer": "string",
        "country": "string",
        "sale_date": "date",
        "product": "string",
        "quantity": "bigint",
        "currency": "string",
        "total": "bigint",
    },
)

DISTINCT_TXNS = Table(
    "distinct_txns", {**dict.fromkeys(TXN_FIELDS, "string"), **LINEAGE_COLUMNS}
)


def ingest_xml(
    folder: FeedFolder, sink: WarehouseSink, files_per_batch: int = 100_000
) -> StreamingQuery:
    """Append each new file's typed transactions to ``STAGED_TXNS``; quarantine malformed files.

    Each micro-batch parses only its own files. Files that Spark's file source cannot detect are
    ingested whenever the stream starts. With many small files, run the stream with the session
    configured by ``tune_for_small_files``.
    """

    def write_batch(write_txn: WriteTransaction, files_df: DataFrame) -> None:
        # Spark's file source lists a file twice if its name contains a space or a percent sign.
        unique_files_df = files_df.dropDuplicates(["file_name"])
        if (
            raw := read_new_xml(write_txn, STAGED_TXNS, folder, unique_files_df)
        ) is not None:
            write_txn.append(STAGED_TXNS, cast_txns(raw))

    with sink.warehouse.edit() as startup_txn:
        write_batch(startup_txn, folder.unwatchable_files(TXN_FEED))
    return sink.start(
        STAGED_TXNS.name, folder.watch(TXN_FEED, files_per_batch), write_batch
    )


def drop_redelivered(raw: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Deduplicate raw transactions by content, appending first occurrences to ``DISTINCT_TXNS``.

    The stream's state is one digest per distinct record. ``dropDuplicates`` does no map-side
    aggregation before its shuffle, so each task deduplicates locally first; otherwise a record
    delivered millions of times would skew the shuffle onto one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    def write_batch(write_txn: WriteTransaction, batch_df: DataFrame) -> None:
        write_txn.append(DISTINCT_TXNS, batch_df)

    df = raw.select(*DISTINCT_TXNS.columns, unhex(content_digest()).alias("digest"))
    distinct_df = df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
        ["digest"]
    )
    return sink.start_stateful(DISTINCT_TXNS.name, distinct_df, write_batch)


def load_transactions(raw: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Load raw transactions into the warehouse as they arrive. Committed keys never change.

    The stream shares its ledger with the batch loads, so neither repeats or skips the other's work.
    """
    return sink.start("load_transactions", raw, load_new_records)


def upsert_reps(raw: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Upsert raw rep records into the reps table, handling out-of-order arrival."""
    return sink.start("upsert_reps", raw, apply_rep_changes)
