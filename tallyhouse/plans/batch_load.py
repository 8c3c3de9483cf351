"""Incremental load: append transactions to a warehouse without changing existing rows or keys.

Surrogate keys are assigned in load order (bytewise file name, then position in the file), so
loading files one at a time in that order produces the same tables as loading them in one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.operators.dimensions import (
    build_new_customers,
    build_new_products,
    with_dimension_keys,
)
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.ordering import compute_block_offsets, number_in_load_order
from tallyhouse.operators.records import MALFORMED_FILE, validate_files, validate_txns
from tallyhouse.plans.ledger import (
    claim_new_records,
    get_completed_files,
    get_ledger_table,
    find_unprocessed_records,
    build_completed_file_entries,
)
from tallyhouse.plans.quarantine import (
    quarantine_new_rejects,
    restore_quarantined_records,
)
from tallyhouse.quality.keys import find_missing_dimension_keys, require_no_violations
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feed_folder import TXN_FEED, FeedFolder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import WriteTransaction, Edition, Warehouse
from tallyhouse.tables import (
    CUSTOMER_KEY_MAP,
    CUSTOMERS,
    LINEAGE_COLUMNS,
    PRODUCTS,
    QUARANTINE,
    REPS,
    SALES,
)


def _get_customer_names(draft: WriteTransaction) -> DataFrame:
    """Return every customer name with its ``cus_id``, mapping merged names to the surviving key."""
    names = draft.read(CUSTOMERS).select("cus_id", "customer")
    if not draft.folders(CUSTOMER_KEY_MAP):
        return names
    return names.union(draft.read(CUSTOMER_KEY_MAP).select("survivor_id", "customer"))


def extend_products(draft: WriteTransaction, txns: DataFrame) -> DataFrame:
    """Append and return the new products found in typed transactions."""
    new_products = build_new_products(
        txns, draft.read(PRODUCTS), draft.highest_key(PRODUCTS)
    )
    return draft.append(PRODUCTS, new_products)


def extend_customers(draft: WriteTransaction, txns: DataFrame) -> DataFrame:
    """Append and return the new customers found in typed transactions."""
    new_customers = build_new_customers(
        txns, _get_customer_names(draft), draft.highest_key(CUSTOMERS)
    )
    return draft.append(CUSTOMERS, new_customers)


def append_sales(draft: WriteTransaction, txns: DataFrame, reps: DataFrame) -> None:
    """Append new products, customers and sales from typed transactions, then check foreign keys."""
    block_offsets, _, _ = run_concurrently(
        draft.spark,
        lambda: compute_block_offsets(txns, draft.highest_key(SALES)),
        lambda: extend_products(draft, txns),
        lambda: extend_customers(draft, txns),
    )
    products = draft.read(PRODUCTS)
    customers = draft.read(CUSTOMERS)
    keyed = with_dimension_keys(txns, products, _get_customer_names(draft))
    sales = draft.append(SALES, number_in_load_order(keyed, block_offsets, "txn_id"))
    require_no_violations(
        find_missing_dimension_keys(sales, reps, products, customers),
        "sales point to missing rows",
    )


def _load_records(draft: WriteTransaction, raw: DataFrame) -> None:
    reps = draft.read(REPS)
    accepted, rejected = validate_txns(raw, reps)

    def quarantine_rejected() -> None:
        if not rejected.isEmpty():
            draft.append(QUARANTINE, rejected)

    run_concurrently(
        draft.spark, lambda: append_sales(draft, accepted, reps), quarantine_rejected
    )
    draft.compact()


def load_new_records(draft: WriteTransaction, raw: DataFrame) -> None:
    """Append unprocessed raw transactions, quarantining those with unknown reps."""
    draft.require(REPS)
    if (new_records := claim_new_records(draft, SALES, raw)) is not None:
        _load_records(draft, new_records)


def load_new_files(warehouse: Warehouse, raw: DataFrame) -> None:
    """Run ``load_new_records`` in a single commit. Safe to rerun after any interruption."""
    with warehouse.edit() as draft:
        load_new_records(draft, raw)


def read_new_xml(
    draft: WriteTransaction, table: Table, folder: FeedFolder, files: DataFrame
) -> DataFrame | None:
    """Parse the listed files not yet loaded into ``table``, and return their new raw records.

    Well-formed files are recorded in the table's ledger, even if they have no records. A malformed
    file is quarantined once, and removed from quarantine when it parses successfully. Returns None
    if there are no new well-formed files.
    """
    files = materialize(
        files.join(get_completed_files(draft, table), "file_name", "anti")
    )
    if files.isEmpty():
        return None
    raw, malformed = validate_files(folder.parse(TXN_FEED, files), TXN_FEED)
    quarantine_new_rejects(draft, malformed)
    valid_files = materialize(
        files.select("file_name").join(malformed, "file_name", "anti")
    )
    if valid_files.isEmpty():
        return None

    has_partial_loads = (
        not draft.read(get_ledger_table(table)).filter("word IS NOT NULL").isEmpty()
    )
    new_records = (
        find_unprocessed_records(draft, table, raw) if has_partial_loads else raw
    )
    quarantine_keys = valid_files.withColumns(
        {"feed": lit(TXN_FEED.name), "reason": lit(MALFORMED_FILE)}
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(
            get_ledger_table(table),
            build_completed_file_entries(valid_files, new_records),
        ),
        lambda: draft.delete(QUARANTINE, quarantine_keys),
    )
    return new_records


def load_new_xml(spark: SparkSession, feed_folder: str, warehouse_folder: str) -> None:
    """Load new transaction files from a feed folder into the warehouse.

    Previously loaded files are not read. A malformed file is retried on each run until it is fixed.
    """
    folder = FeedFolder(spark, feed_folder)
    with Warehouse(spark, warehouse_folder).edit() as draft:
        draft.require(REPS)
        if (
            new_records := read_new_xml(draft, SALES, folder, folder.files(TXN_FEED))
        ) is not None:
            _load_records(draft, new_records)


def release_quarantined(warehouse: Warehouse) -> None:
    """Move rejected transactions from quarantine to sales once their late-arriving rep is loaded.

    A new hire's first sales often arrive before the rep record. They are already in the ledger, so
    re-ingesting them would have no effect.
    """
    with warehouse.edit() as draft:
        quarantine = draft.read(QUARANTINE)
        reps = draft.require(REPS).read(REPS)
        released, _ = validate_txns(
            restore_quarantined_records(quarantine, TXN_FEED), reps
        )
        if not released.isEmpty():
            quarantine_keys = released.select(
                lit(TXN_FEED.name).alias("feed"), *LINEAGE_COLUMNS
            )
            run_concurrently(
                draft.spark,
                lambda: append_sales(draft, released, reps),
                lambda: draft.delete(QUARANTINE, quarantine_keys),
            )


def get_sales_lineage(snapshot: Edition) -> DataFrame:
    """Return the sales that have source file lineage, with their customer and product names."""
    keys = ["txn_id", "rep_id", "cus_id", "pdt_id"]
    return (
        snapshot.read_having(SALES, "file_name")
        .transform(look_up, snapshot.read(CUSTOMERS), "cus_id", "left")
        .transform(look_up, snapshot.read(PRODUCTS), "pdt_id", "left")
        .select(
            *LINEAGE_COLUMNS,
            *keys,
            "customer",
            "product",
            "sale_date",
            "quantity",
            "total",
        )
    )


def summarize_loaded_files(snapshot: Edition) -> DataFrame:
    """Return each loaded file's record count, sales count, key range and total amount."""
    sales_by_file = snapshot.read(SALES, lineage=True).groupBy("file_name")
    totals = sales_by_file.agg(
        count("*").alias("loaded"),
        F.min("txn_id").alias("first_txn_id"),
        F.max("txn_id").alias("last_txn_id"),
        F.sum("total").alias("total_amount"),
    )
    ledger_by_file = snapshot.read(get_ledger_table(SALES)).groupBy("file_name")
    record_counts = ledger_by_file.agg(F.sum("records").alias("records"))
    return record_counts.join(totals, "file_name", "left").fillna({"loaded": 0})
