"""A folder of Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A small JSON manifest lists the folders that make up each table
in a snapshot, and readers use the latest manifest. A job that fails before committing its
manifest has no visible effect, and replacing a table never deletes files that are being read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from posixpath import basename
from threading import RLock
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_totals,
    new_scratch_path,
    short_lived_scratch,
)
from tallyhouse.tables import Table, conform_to_schema, to_ddl

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDERS_PER_COMPACTION = 6
_SMALL_FOLDER_BYTES = 1 << 20
_LARGE_FOLDER_BYTES = 1 << 30

_write_locks: dict[str, RLock] = {}


class MissingTable(LookupError):
    """Raised when a job's source lacks a required table, e.g. because its path is mistyped."""


class Edition:
    """A point-in-time view of a warehouse's tables."""

    def __init__(
        self, spark: SparkSession, root: SharedPath, version: int, manifest: dict
    ):
        self.spark = spark
        self.number = version
        self._root = root
        self._folders: dict[str, list[str]] = manifest.setdefault("folders", {})
        self._highest_keys: dict[str, list] = manifest.setdefault("highest_keys", {})
        self.last_batches: dict[str, int] = manifest.setdefault("last_batches", {})

    def folders(self, table: Table) -> list[str]:
        """List a table's Parquet folders, for use by external tools."""
        return [self._locate(folder) for folder in self._folders.get(table.name, [])]

    def read(self, table: Table, lineage: bool = False) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written."""
        return self._scan(table, self.folders(table), lineage)

    def holds(self, table: Table) -> bool:
        """Return whether a table exists in this snapshot, even if it is empty."""
        return table.name in self._folders

    def require(self, *tables: Table) -> Edition:
        """Return this snapshot, or raise ``MissingTable`` if any of the tables is missing."""
        if missing := [table.name for table in tables if not self.holds(table)]:
            raise MissingTable(f"{self._root} has no table {', '.join(missing)}")
        return self

    def read_except(self, table: Table, folders: Iterable[str]) -> DataFrame | None:
        """Read a table with lineage, excluding ``folders``. Return None if no folders remain."""
        remaining = sorted(set(self.folders(table)).difference(folders))
        return self._scan(table, remaining, lineage=True) if remaining else None

    def read_having(self, table: Table, column: str) -> DataFrame:
        """Read a table with lineage, keeping rows where the given lineage column is not null."""
        folders = list(map(self._locate, self._folders_with(table, [column])))
        return self._scan(table, folders, lineage=True).filter(col(column).isNotNull())

    def _folders_with(self, table: Table, columns: Iterable[str]) -> list[str]:
        """List a table's folders, pruning external ones that lack a lineage column in ``columns``.

        Spark cannot skip files based on a missing column: it reads every row and fills in nulls.
        """
        folders = self._folders.get(table.name, [])
        if not (lineage_columns := table.lineage.keys() & columns):
            return folders
        return [
            f for f in folders if ":/" not in f or self._may_have(f, lineage_columns)
        ]

    def _may_have(self, folder: str, columns: set[str]) -> bool:
        """Check a folder's Parquet footers for ``columns``. Assume True if schema merging fails."""
        try:
            stored_columns = self.spark.read.parquet(folder, mergeSchema=True).columns
        except (PySparkException, Py4JJavaError):
            return True
        return columns <= {name.lower() for name in stored_columns}

    def _locate(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self._root}/{folder}"

    def _scan(
        self, table: Table, folders: list[str], lineage: bool = False
    ) -> DataFrame:
        columns = {**table.columns, **(table.lineage if lineage else {})}
        if not folders:
            nulls = (
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")
        reader = self.spark.read.schema(to_ddl(columns))
        if table.partition is None:
            return reader.parquet(*folders)
        partitioned_df = reader.option("basePath", self._locate(table.name)).parquet(
            *folders
        )
        return partitioned_df.select(*columns)


class WriteTransaction(Edition):
    """An uncommitted snapshot. It reads its own writes, which are invisible to other readers."""

    def __init__(
        self, spark: SparkSession, root: SharedPath, version: int, manifest: dict
    ):
        super().__init__(spark, root, version, manifest)
        self._appended: dict[str, Table] = {}

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, matching columns by name, and return them as stored."""
        folders = self._write(table, df)
        self._folders.setdefault(table.name, []).extend(folders)
        self._appended[table.name] = table
        return self._scan(table, [self._locate(folder) for folder in folders])

    def clear(self, *tables: Table) -> None:
        """Truncate the given tables."""
        for table in tables:
            self._folders[table.name] = []
            self._highest_keys.pop(table.name, None)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored rows. ``df`` may be derived from the table."""
        self.clear(table)
        return self.append(table, df)

    def share(self, table: Table, *locations: str) -> None:
        """Point a table at existing Parquet files, which are never modified."""
        self.clear(table)
        for location in locations:
            folder = str(SharedPath(self.spark, location)).removeprefix(
                f"{self._root}/"
            )
            self._folders[table.name].append(folder)

    def revise(self, table: Table, df: DataFrame) -> None:
        """Like ``replace``, but preserve the key high-water mark so that keys are never reused."""
        self._exchange(table, self._folders.get(table.name, []), df)

    def delete(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Delete and return the rows that match a row of ``keys_df`` on all of its columns.

        Only folders containing matching rows are rewritten. Deleted keys are never reused.
        """
        folders = self._folders_with(table, keys_df.columns)
        df = self._scan(table, list(map(self._locate, folders)), lineage=True)
        if not folders:
            return df
        with_folder_df = df.withColumn(
            "_home", expr("split_part(_metadata.file_path, '/', -2)")
        )
        deleted_df, stats = materialize_with_totals(
            with_folder_df.join(keys_df, keys_df.columns, "semi"),
            homes="collect_set(_home)",
        )
        # An external table may be a single file, which its parent folder's name doesn't identify.
        resolved = set(stats.homes) <= set(map(basename, folders))
        if affected := [
            f for f in folders if basename(f) in stats.homes or not resolved
        ]:
            affected_df = self._scan(
                table, list(map(self._locate, affected)), lineage=True
            )
            self._exchange(
                table, affected, affected_df.join(keys_df, keys_df.columns, "anti")
            )
        return deleted_df.select(df.columns)

    def merge(
        self,
        table: Table,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Rewrite only the partitions affected by ``changes_df`` and return their new rows.

        ``combine`` computes the new rows from the union of the existing rows and the changes.
        """
        changes_df = materialize(changes_df)
        return self.rewrite(
            table, changes_df, lambda df: combine(df.unionByName(changes_df))
        )

    def rewrite(
        self,
        table: Table,
        partitions_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``transform`` to the partitions in ``partitions_df`` and return their new rows."""
        [(values,)] = partitions_df.selectExpr(
            f"collect_set(struct({table.partition}))"
        ).collect()
        names = {
            f"{table.partition}={_NULL_PARTITION if v is None else v}"
            for (v,) in values
        }
        affected = [
            f for f in self._folders.get(table.name, []) if basename(f) in names
        ]
        existing_df = self._scan(table, list(map(self._locate, affected)), lineage=True)
        return (
            self._exchange(table, affected, transform(existing_df))
            if names
            else existing_df
        )

    def compact(self) -> None:
        """Compact the small folders of tables that were appended to, once enough accumulate.

        A folder is included only if it isn't much larger than all newer folders combined, so both
        the number of rewrites per row and the number of small folders stay logarithmic.
        """
        for table in self._appended.values():
            candidates, total_size = [], 0
            for folder in reversed(self._folders[table.name]):
                size = max(
                    SharedPath(self.spark, self._locate(folder)).size(),
                    _SMALL_FOLDER_BYTES,
                )
                if (
                    table.partition
                    or size > _LARGE_FOLDER_BYTES
                    or size > 2 * total_size > 0
                ):
                    break
                candidates = [folder, *candidates]
                total_size = total_size + size
            if len(candidates) >= _FOLDERS_PER_COMPACTION:
                df = self._scan(
                    table, list(map(self._locate, candidates)), lineage=True
                )
                self._exchange(table, candidates, df.hint("rebalance"))

    def highest_key(self, table: Table) -> int:
        """Return the table's key high-water mark, or 0. Each folder is scanned only once."""
        folders = self.folders(table)
        num_scanned, max_key = self._highest_keys.get(table.name, (0, None))
        if new_folders := folders[num_scanned:]:
            [(new_max_key,)] = (
                self._scan(table, new_folders).agg(F.max(table.key)).collect()
            )
            max_key = max(
                (key for key in (max_key, new_max_key) if key is not None), default=None
            )
            self._highest_keys[table.name] = [len(folders), max_key]
        return max_key or 0

    def _exchange(self, table: Table, folders: list[str], df: DataFrame) -> DataFrame:
        """Replace the given folders with ``df``, preserving the table's key high-water mark."""
        max_key = self.highest_key(table) if table.key else None
        retained = [
            folder
            for folder in self._folders.get(table.name, [])
            if folder not in folders
        ]
        written = self._write(table, df)
        self._folders[table.name] = retained + written
        if table.key:
            self._highest_keys[table.name] = [len(retained), max_key]
        return self._scan(table, list(map(self._locate, written)))

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        lineage = {
            name: dtype for name, dtype in table.lineage.items() if name in df.columns
        }
        typed_df = conform_to_schema(df, {**table.columns, **lineage})
        folder = f"{table.name}/write={self.number}-{uuid4().hex}"
        typed_df.write.parquet(self._locate(folder), partitionBy=table.partition)
        if table.partition is None:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in (self._root / folder).names(f"{table.partition}=*")
        ]


class Warehouse:
    """The tables under one root folder. Supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._root = SharedPath(spark, folder)
        self._editions = self._root / "_editions"
        self.folder = str(self._root)
        self._last_seen = 0

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Open an empty warehouse in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def copy_from(self, locations: Mapping[Table, str]) -> Warehouse:
        """Shallow-clone external Parquet tables into this warehouse.

        The writable clone references the source files and stores only its own changes, so it is
        ready immediately regardless of table size, and the source files are never modified.
        """
        with self.edit() as write_txn:
            for table, location in locations.items():
                write_txn.share(table, location)
        return self

    def latest(self) -> Edition:
        """Return the latest snapshot, for consistent reads across tables."""
        return Edition(self.spark, self._root, *self._latest_contents())

    def read(self, table: Table, lineage: bool = False) -> DataFrame:
        """Read one table from the latest snapshot."""
        return self.latest().read(table, lineage)

    @contextmanager
    def edit(self) -> Iterator[WriteTransaction]:
        """Open a write transaction and commit it if the block succeeds and made changes.

        Writers within this process, such as two streams, are serialized. If another process
        commits in the meantime, ``FileExistsError`` is raised. Data materialized in the block is
        deleted on exit, so read results from the committed tables.
        """
        with _write_locks.setdefault(self.folder, RLock()):
            version, manifest = self._latest_contents()
            write_txn = WriteTransaction(self.spark, self._root, version + 1, manifest)
            before = json.dumps(manifest, indent=1)
            with short_lived_scratch():
                yield write_txn
            after = json.dumps(manifest, indent=1)
            if after != before:
                self._edition_file(write_txn.number).create(after)

    def _edition_file(self, version: int) -> SharedPath:
        return self._editions / f"{version:010d}.json"

    def _latest_contents(self) -> tuple[int, dict]:
        """Return the latest version and its manifest.

        Probes forward from the last seen version, so streams don't list all manifests per batch.
        """
        version = self._last_seen
        if not self._edition_file(version).exists():
            version = int(
                (self._editions.last_name("*.json") or "0").removesuffix(".json")
            )
        while self._edition_file(version + 1).exists():
            version += 1
        self._last_seen = version
        return version, (
            json.loads(self._edition_file(version).read_text()) if version else {}
        )
