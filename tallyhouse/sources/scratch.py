"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor, so losing one costs only the tasks it was running.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Row, SparkSession

from tallyhouse.sources.paths import ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "short_lived", default=None
)
_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyhouse-"))
    return configured_dir or sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused folder path in the shared scratch space."""
    return str(ManagedFolder(spark, _get_scratch_root(spark), prefix))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet and return a DataFrame that reads it back.

    This truncates the lineage and gives the optimizer accurate size statistics, so a small
    aggregate is broadcast and the large side of the join is not shuffled.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, _get_scratch_root(spark), "rows")
    if (temp_folders := _scoped_folders.get()) is not None:
        temp_folders.append(folder)
    rows.write.parquet(str(folder))
    materialized_df = spark.read.schema(rows.schema).parquet(str(folder))
    _folders[materialized_df] = folder
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the scratch files of ``materialize`` results that will not be read again."""
    for df in materialized_dfs:
        _folders.pop(df).discard()


def materialize_with_totals(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and return the result with a row of the named SQL aggregates."""
    materialized_df = materialize(rows)
    agg_exprs = (f"{sql} AS {name}" for name, sql in aggregates.items())
    [totals] = materialized_df.selectExpr(*agg_exprs).collect()
    return materialized_df, totals


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and row order."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def short_lived_scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the results materialized inside the block on exit.

    Yields a function for materializing results that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    temp_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_folders.reset(token)
        for folder in temp_folders:
            folder.discard()
