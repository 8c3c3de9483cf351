"""Readers for a data directory's warehouse tables, next batch and archived feed files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources.feed_folder import REP_FEED, TXN_FEED, Feed, FeedFolder
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import CUSTOMERS, PRODUCTS, REPS, SALES, Table, to_ddl

ARCHIVED_FILES_SCHEMA = "file_name string, arrived_at timestamp_ntz, body string"

TXN_RECORDS_SCHEMA = """
    file_name string, pos bigint, arrived_at timestamp_ntz,
    txn_ref string, rep_ref string, customer string, country string,
    sale struct<sale_date: string, product: string, qty: string,
                total: struct<amount: string, currency: string>>
"""

REP_RECORDS_SCHEMA = """
    file_name string, pos bigint, arrived_at timestamp_ntz,
    rid string, rep_name struct<first_name: string, last_name: string>,
    territory string, commission string
"""


class Lake:
    """Reads the ``<name>.parquet`` tables in a folder using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def sales(self) -> DataFrame:
        return self._stored(SALES)

    @property
    def reps(self) -> DataFrame:
        return self._stored(REPS)

    @property
    def products(self) -> DataFrame:
        return self._stored(PRODUCTS)

    @property
    def customers(self) -> DataFrame:
        return self._stored(CUSTOMERS)

    @property
    def txn_records(self) -> DataFrame:
        """Raw transactions staged for loading, with nested string fields."""
        return self._read("txn_records", TXN_RECORDS_SCHEMA)

    @property
    def rep_records(self) -> DataFrame:
        """Raw rep changes staged for loading, with nested string fields."""
        return self._read("rep_records", REP_RECORDS_SCHEMA)

    @property
    def txn_files(self) -> DataFrame:
        """The archived transaction feed, one row per file."""
        return self._read("txn_files", ARCHIVED_FILES_SCHEMA)

    @property
    def later_txn_files(self) -> DataFrame:
        """Transaction files that were added or replaced after the feed was loaded."""
        return self._read("later_txn_files", ARCHIVED_FILES_SCHEMA)

    @property
    def rep_files(self) -> DataFrame:
        """The archived rep feed, one row per file."""
        return self._read("rep_files", ARCHIVED_FILES_SCHEMA)

    def feed_folder(self, *feeds: Feed) -> FeedFolder:
        """Restore archived feeds (both by default) as files in a scratch folder."""
        folder = FeedFolder.in_scratch(self.spark)
        restore_actions = (
            partial(
                folder.restore,
                feed,
                self.rep_files if feed is REP_FEED else self.txn_files,
            )
            for feed in feeds or (REP_FEED, TXN_FEED)
        )
        run_concurrently(self.spark, *restore_actions)
        return folder

    def writable_copy(self) -> Warehouse:
        """Return a scratch warehouse initialized with a copy of the four stored tables."""
        tables = (REPS, PRODUCTS, CUSTOMERS, SALES)
        locations = {table: self._path(f"stored_{table.name}") for table in tables}
        return Warehouse.in_scratch(self.spark).copy_from(locations)

    def _stored(self, table: Table) -> DataFrame:
        return self._read(f"stored_{table.name}", to_ddl(table.columns))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
