"""Replay recorded feeds through a streaming job, for backfills and test runs.

All rows are delivered, split into batches by hash regardless of arrival time. The job is started
once per batch and runs to completion, so every run after the first resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import run_concurrently
from tallyhouse.sources.feed_folder import Feed, FeedFolder, tune_for_small_files
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.tables import LINEAGE_COLUMNS

NUM_BATCHES = 3


def _assign_batch(instalments: int, *columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(instalments))


def replay_records(
    start_query: Callable[..., StreamingQuery],
    *dfs: DataFrame,
    instalments: int = NUM_BATCHES,
) -> None:
    """Replay records in batches, calling ``start_query`` with one stream per DataFrame."""
    spark = dfs[0].sparkSession
    root = SharedPath(spark, new_scratch_path(spark, "replay"))

    def stage_batch(index: int, batch_id: int) -> None:
        batch_df = dfs[index].filter(
            _assign_batch(instalments, *LINEAGE_COLUMNS) == batch_id
        )
        batch_df.write.parquet(f"{root}/{index}/held-{batch_id}")

    batch_keys = product(range(len(dfs)), range(instalments))
    run_concurrently(spark, *(partial(stage_batch, *key) for key in batch_keys))
    streams = [
        spark.readStream.schema(df.schema).parquet(f"{root}/{index}/delivered-*")
        for index, df in enumerate(dfs)
    ]
    for batch_id in range(instalments):
        for index in range(len(dfs)):
            (root / f"{index}/held-{batch_id}").move_to(
                root / f"{index}/delivered-{batch_id}"
            )
        start_query(*streams).awaitTermination()


def replay_files(
    start_query: Callable[[FeedFolder], StreamingQuery],
    feed: Feed,
    archive_df: DataFrame,
    instalments: int = NUM_BATCHES,
) -> None:
    """Replay archived files in batches, calling ``start_query`` with their landing folder."""
    folder = FeedFolder.in_scratch(archive_df.sparkSession)
    for batch_id in range(instalments):
        folder.restore(
            feed, archive_df.filter(_assign_batch(instalments, "file_name") == batch_id)
        )
        with tune_for_small_files(folder.spark):
            start_query(folder).awaitTermination()
