"""Queries that replay a data folder through a streaming job and return its final output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.records import flatten_reps, flatten_txns
from tallyhouse.plans.batch_load import get_sales_lineage
from tallyhouse.sources.feed_folder import TXN_FEED
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Edition, Warehouse
from tallyhouse.streaming import ingest, pending, totals
from tallyhouse.streaming.replay import replay_files, replay_records
from tallyhouse.streaming.sink import WarehouseSink
from tallyhouse.tables import LINEAGE_COLUMNS, REPS


def _replay_into_warehouse(
    lake: Lake, job: Callable[..., StreamingQuery], *tables: DataFrame
) -> Edition:
    """Replay tables, by default the transactions, into a copy of the stored warehouse."""
    warehouse = lake.writable_copy()
    start_query = partial(job, sink=WarehouseSink(warehouse))
    replay_records(start_query, *(tables or [flatten_txns(lake.txn_records)]))
    return warehouse.latest()


def stream_xml_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed transactions from XML files as they arrive in a folder."""
    warehouse = Warehouse.in_scratch(spark)
    start_query = partial(ingest.ingest_xml, sink=WarehouseSink(warehouse))
    replay_files(start_query, TXN_FEED, Lake(spark, data_dir).txn_files)
    return warehouse.read(ingest.STAGED_TXNS)


def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered transactions, emitting each one once."""
    return _replay_into_warehouse(Lake(spark, data_dir), ingest.drop_redelivered).read(
        ingest.DISTINCT_TXNS
    )


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions as they arrive and return the new sales with keys resolved to names."""
    return get_sales_lineage(
        _replay_into_warehouse(Lake(spark, data_dir), ingest.load_transactions)
    )


def stream_rep_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rep records into the reps table as they arrive."""
    lake = Lake(spark, data_dir)
    snapshot = _replay_into_warehouse(
        lake, ingest.upsert_reps, flatten_reps(lake.rep_records)
    )
    return snapshot.read(REPS, lineage=True).drop(*LINEAGE_COLUMNS)


def stream_match_pending_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer sales of unknown reps until those reps arrive in the rep feed."""
    lake = Lake(spark, data_dir)
    feeds = flatten_txns(lake.txn_records), flatten_reps(lake.rep_records)
    return pending.get_held_sales(
        _replay_into_warehouse(lake, pending.match_pending_reps, *feeds)
    )


def stream_product_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain quarterly sales and unit totals per product and region as transactions arrive."""
    return _replay_into_warehouse(
        Lake(spark, data_dir), totals.keep_product_totals
    ).read(totals.PRODUCT_TOTALS)


def stream_top_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the top five reps per quarter as transactions arrive."""
    return _replay_into_warehouse(Lake(spark, data_dir), totals.keep_leaderboard).read(
        totals.LEADERBOARD
    )


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received and suspect transactions per day."""
    return _replay_into_warehouse(Lake(spark, data_dir), totals.monitor_feed).read(
        totals.FEED_DAYS
    )
