"""Batch jobs that run on a data folder. Each works in scratch space and returns its output."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month
from tallyhouse.functions.names import full_name
from tallyhouse.functions.periods import iso_date, quarter_label, sale_year
from tallyhouse.operators import dimensions, records
from tallyhouse.operators.facts import union_facts
from tallyhouse.plans import (
    back_out,
    batch_load,
    customer_merge,
    fact_tables,
    full_load,
    rep_changes,
    update_cycle,
)
from tallyhouse.quality.feeds import find_redelivered_files
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feed_folder import REP_FEED, TXN_FEED
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.sources.warehouse import WriteTransaction, Warehouse
from tallyhouse.tables import (
    CUSTOMERS,
    LINEAGE_COLUMNS,
    PRODUCT_FACTS,
    PRODUCTS,
    QUARANTINE,
    REP_FACTS,
    REPS,
    SALES,
    Table,
)

ExtendFn = Callable[[WriteTransaction, DataFrame], DataFrame]
MergeFn = Callable[[Warehouse, DataFrame], None]


def scan_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which of the feed folder's files a load will read, and in which order."""
    return full_load.preview_load(Lake(spark, data_dir).feed_folder())


def xml_scan_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the transactions of all well-formed XML files as raw text."""
    folder = Lake(spark, data_dir).feed_folder(TXN_FEED)
    return full_load.stage_feed(folder, TXN_FEED, Warehouse.in_scratch(spark))


def xml_scan_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the records of every version of the rep file as raw text."""
    folder = Lake(spark, data_dir).feed_folder(REP_FEED)
    return full_load.stage_feed(folder, REP_FEED, Warehouse.in_scratch(spark))


def salvage_malformed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the intact transactions of malformed XML files as raw records, ready to load."""
    salvaged = Lake(spark, data_dir).feed_folder(TXN_FEED).salvage(TXN_FEED)
    return salvaged.filter("problem IS NULL").drop("problem")


def type_txn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and cast the next batch's transactions, and derive calendar columns."""
    return records.cast_txns(
        records.flatten_txns(Lake(spark, data_dir).txn_records)
    ).select(
        *LINEAGE_COLUMNS,
        "rep_id",
        "customer",
        "country",
        "sale_date",
        iso_date("sale_date").alias("iso_date"),
        sale_year(),
        month("sale_date").alias("month"),
        quarter_label().alias("quarter"),
        "product",
        "quantity",
        "currency",
        "total",
    )


def type_rep_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and cast the incoming rep records, and derive their full names."""
    return records.cast_reps(
        records.flatten_reps(Lake(spark, data_dir).rep_records)
    ).select(
        *LINEAGE_COLUMNS,
        "rep_id",
        "first_name",
        "last_name",
        full_name().alias("full_name"),
        "territory",
        "commission",
    )


def build_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reps table from the first rep file."""
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.edit() as draft:
        reps, rejected = full_load.read_reps(
            Lake(spark, data_dir).feed_folder(REP_FEED)
        )
        run_concurrently(
            spark,
            lambda: rep_changes.replace_reps(draft, reps),
            lambda: draft.replace(QUARANTINE, rejected),
        )
    return warehouse.read(REPS)


def _build_dimension(lake: Lake, table: Table, extend: ExtendFn) -> DataFrame:
    warehouse = Warehouse.in_scratch(lake.spark)
    with warehouse.edit() as draft:
        draft.clear(table)
        extend(draft, full_load.read_validated_feeds(lake.feed_folder()).accepted)
    return warehouse.read(table)


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build just the products table of the full XML load."""
    return _build_dimension(Lake(spark, data_dir), PRODUCTS, batch_load.extend_products)


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build just the customers table of the full XML load."""
    return _build_dimension(
        Lake(spark, data_dir), CUSTOMERS, batch_load.extend_customers
    )


def load_xml_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full XML load and return its sales."""
    feed = Lake(spark, data_dir).feed_folder()
    return full_load.load_feed(
        spark, feed.folder, new_scratch_path(spark, "warehouse")
    ).read(SALES)


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict XML load and return its validation results."""
    feed = Lake(spark, data_dir).feed_folder()
    snapshot = full_load.load_feed_strictly(
        spark, feed.folder, new_scratch_path(spark, "warehouse")
    )
    return snapshot.read(full_load.LOAD_CHECKS)


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of the full XML load and return its rows."""
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.edit() as draft:
        feeds = full_load.read_validated_feeds(Lake(spark, data_dir).feed_folder())
        draft.replace(QUARANTINE, feeds.refused)
    return warehouse.read(QUARANTINE).drop("detail")


def load_new_xml_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, add the later files, run the incremental load twice, and return all sales."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    feed = lake.feed_folder()
    initial_count = (
        full_load.load_feed(spark, feed.folder, warehouse.folder).read(SALES).count()
    )
    feed.restore(TXN_FEED, lake.later_txn_files)
    batch_load.load_new_xml(spark, feed.folder, warehouse.folder)
    batch_load.load_new_xml(spark, feed.folder, warehouse.folder)
    key, *value_columns = SALES.columns
    load_run = f"if({key} <= {initial_count}, 1, 2) AS load_run"
    return warehouse.read(SALES, lineage=True).selectExpr(
        key, load_run, *LINEAGE_COLUMNS, *value_columns
    )


def batch_known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored customers that the next batch references."""
    lake = Lake(spark, data_dir)
    txns = records.cast_txns(records.flatten_txns(lake.txn_records))
    return dimensions.lookup_customers(txns, lake.customers)


def _extend_dimension(lake: Lake, table: Table, extend: ExtendFn) -> DataFrame:
    warehouse = lake.writable_copy()
    with warehouse.edit() as draft:
        previous_max_key = draft.highest_key(table)
        accepted, _ = records.validate_txns(
            records.flatten_txns(lake.txn_records), draft.read(REPS)
        )
        extend(draft, accepted)
    return warehouse.read(table).withColumn("is_new", col(table.key) > previous_max_key)


def extend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the next batch's new products to a copy of the product dimension."""
    return _extend_dimension(
        Lake(spark, data_dir), PRODUCTS, batch_load.extend_products
    )


def extend_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the next batch's new customers to a copy of the customer dimension."""
    return _extend_dimension(
        Lake(spark, data_dir), CUSTOMERS, batch_load.extend_customers
    )


def load_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next batch into a copy of the stored tables and return all sales."""
    lake = Lake(spark, data_dir)
    warehouse = lake.writable_copy()
    batch_load.load_new_files(warehouse, records.flatten_txns(lake.txn_records))
    return warehouse.read(SALES)


def upsert_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming rep records into a copy of the stored reps and show what changed."""
    lake = Lake(spark, data_dir)
    warehouse = lake.writable_copy()
    with warehouse.edit() as draft:
        rep_changes.apply_rep_changes(draft, records.flatten_reps(lake.rep_records))
    return rep_changes.diff_reps(lake.reps, warehouse.read(REPS))


def release_quarantined_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next batch, apply the rep changes, and return the sales released from quarantine."""
    lake = Lake(spark, data_dir)
    warehouse = lake.writable_copy()
    batch_load.load_new_files(warehouse, records.flatten_txns(lake.txn_records))
    with warehouse.edit() as draft:
        rep_changes.apply_rep_changes(draft, records.flatten_reps(lake.rep_records))
        previous_max_key = draft.highest_key(SALES)
    batch_load.release_quarantined(warehouse)
    sales = batch_load.get_sales_lineage(warehouse.latest())
    return sales.filter(col("txn_id") > previous_max_key).drop("cus_id", "pdt_id")


def rep_territory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rep's territory history as SCD Type 2 validity periods."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    changes = records.cast_reps(records.flatten_reps(lake.rep_records))
    with warehouse.edit() as draft:
        history = rep_changes.build_territory_history(lake.reps, changes)
        draft.replace(rep_changes.TERRITORY_HISTORY, history)
    return warehouse.read(rep_changes.TERRITORY_HISTORY)


def sales_by_territory_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the next batch's sales to each rep's territory as of the sale date."""
    lake = Lake(spark, data_dir)
    txns = records.cast_txns(records.flatten_txns(lake.txn_records))
    changes = records.cast_reps(records.flatten_reps(lake.rep_records))
    return rep_changes.sales_by_territory_as_of(txns, lake.reps, changes)


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate customers in a copy of the stored tables and list the surviving accounts."""
    merged = customer_merge.merge_duplicate_customers(
        Lake(spark, data_dir).writable_copy()
    )
    return customer_merge.summarize_merged_customers(merged)


def copy_with_facts(lake: Lake, *tables: Table) -> Warehouse:
    """Copy the stored tables and build fact tables (both by default) in the same warehouse."""
    warehouse = lake.writable_copy()
    fact_tables.rebuild(warehouse.latest(), warehouse, *tables)
    return warehouse


def build_product_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product facts from the stored sales."""
    return copy_with_facts(Lake(spark, data_dir), PRODUCT_FACTS).read(PRODUCT_FACTS)


def build_rep_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rep facts from the stored sales."""
    return copy_with_facts(Lake(spark, data_dir), REP_FACTS).read(REP_FACTS)


def _merge_facts(lake: Lake, table: Table, merge: MergeFn) -> DataFrame:
    warehouse = copy_with_facts(lake, table)
    start_version = warehouse.latest().number
    merge(warehouse, records.flatten_txns(lake.txn_records))
    return fact_tables.get_fact_changes(warehouse.latest(), table, since=start_version)


def merge_product_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next batch into the product facts of the stored sales and show what changed."""
    return _merge_facts(
        Lake(spark, data_dir), PRODUCT_FACTS, fact_tables.merge_product_facts
    )


def merge_rep_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next batch into the rep facts of the stored sales and show what changed."""
    return _merge_facts(Lake(spark, data_dir), REP_FACTS, fact_tables.merge_rep_facts)


def run_update_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next batch, apply rep changes, release quarantined sales, and return the facts."""
    lake = Lake(spark, data_dir)
    warehouse = copy_with_facts(lake)
    raw_inputs = records.flatten_txns(lake.txn_records), records.flatten_reps(
        lake.rep_records
    )
    snapshot = update_cycle.run_update_cycle(warehouse, warehouse, *raw_inputs)
    return union_facts(snapshot.read(PRODUCT_FACTS), snapshot.read(REP_FACTS))


def back_out_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next batch, back out its redelivered files, and list the corrected facts."""
    lake = Lake(spark, data_dir)
    warehouse = lake.writable_copy()
    raw = records.flatten_txns(lake.txn_records)
    batch_load.load_new_files(warehouse, raw)
    before = fact_tables.rebuild(warehouse.latest(), warehouse)
    after = back_out.back_out_files(warehouse, warehouse, find_redelivered_files(raw))
    return back_out.get_fact_corrections(after, before, after)
