"""Streaming sink that writes to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import (
    use_default_settings,
    overridden_settings,
    get_shuffle_partitions,
)
from tallyhouse.sources.warehouse import WriteTransaction, Warehouse

BatchWriteFn = Callable[[WriteTransaction, DataFrame], None]

# Late records are never dropped, so state never expires. Store it on disk instead of the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}

# A query copies the session settings on startup, so stateful queries must start one at a time.
_start_lock = Lock()


@dataclass(frozen=True)
class WarehouseSink:
    """Commits each micro-batch of a stream as one warehouse version.

    Writes are idempotent: each version records the batch ID, so a batch that Spark retries after
    a crash is skipped. With a trigger ``interval`` such as ``"1 minute"`` the query runs until it
    is stopped; without one it processes the available data and terminates. ``state_partitions``
    is fixed when a query first starts and defaults to the number of shuffle partitions. Small
    folders are compacted while the query runs, so the cost per batch does not grow over time.
    """

    warehouse: Warehouse
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: BatchWriteFn,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query called ``name``, or resume it from its checkpoint in the warehouse."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.warehouse.edit() as write_txn:
                if batch_id > write_txn.last_batches.get(name, -1):
                    write_batch(write_txn, batch_df)
                    write_txn.compact()
                    write_txn.last_batches[name] = batch_id
                else:
                    # Already committed, but evaluate the batch in case the state store is behind.
                    batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(commit_batch)
            .outputMode(mode)
            .trigger(**trigger)
        )
        return writer.start(
            checkpointLocation=f"{self.warehouse.folder}/_streams/{name}"
        )

    def start_stateful(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: BatchWriteFn,
        mode: str = "append",
    ) -> StreamingQuery:
        """Like ``start``, for a query that aggregates or deduplicates across batches."""
        spark = self.warehouse.spark
        num_partitions = self.state_partitions or get_shuffle_partitions(spark)
        shuffle_conf = overridden_settings(
            spark, {"spark.sql.shuffle.partitions": num_partitions}
        )
        with _start_lock, shuffle_conf, use_default_settings(
            spark, _ROCKSDB_STATE_SETTINGS
        ):
            return self.start(name, stream_df, write_batch, mode)
