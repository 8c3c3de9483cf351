"""Batch load tests. All XML written here, valid or malformed, is synthetic."""

import pytest

from tallyhouse.operators.records import (
    flatten_reps,
    flatten_txns,
    validate_txns,
    cast_txns,
)
from tallyhouse.plans import batch_load, customer_merge, rep_changes
from tallyhouse.plans.full_load import load_feed
from tallyhouse.plans.ledger import get_ledger_table
from tallyhouse.quality.keys import KeyViolation, find_foreign_key_violations
from tallyhouse.sources.feed_folder import FeedFolder
from tallyhouse.sources.warehouse import WriteTransaction, Warehouse
from tallyhouse.tables import CUSTOMERS, PRODUCTS, QUARANTINE, REPS, SALES
from tests.support import (
    assert_same_rows,
    rep_file,
    rep_xml,
    rows,
    txn_file,
    txn_xml,
    write_files,
)

LOADED_TABLES = (PRODUCTS, CUSTOMERS, SALES, QUARANTINE, get_ledger_table(SALES))


@pytest.fixture
def raw(lake):
    return flatten_txns(lake.txn_records)


def test_retry_after_interrupted_write_matches_uninterrupted_load(
    lake, raw, monkeypatch
):
    baseline = lake.writable_copy()
    interrupted = lake.writable_copy()
    batch_load.load_new_files(baseline, raw)
    batch_load.load_new_files(interrupted, raw.filter("file_name < 'SalesTxn-a'"))
    committed_snapshot = interrupted.latest()
    original_append = WriteTransaction.append

    def interrupt_sales_append(transaction, table, df):
        if table is SALES:
            original_append(transaction, table, df.limit(5))
            raise KeyboardInterrupt
        return original_append(transaction, table, df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(WriteTransaction, "append", interrupt_sales_append)
        batch_load.load_new_files(interrupted, raw)
    assert interrupted.latest().number == committed_snapshot.number

    batch_load.load_new_files(interrupted, raw)
    for table in LOADED_TABLES:
        assert_same_rows(
            interrupted.read(table, lineage=True), baseline.read(table, lineage=True)
        )

    batch_load.load_new_files(interrupted, raw)
    assert interrupted.latest().number == committed_snapshot.number + 1


def test_every_record_is_loaded_or_quarantined(lake, raw):
    warehouse = lake.writable_copy()
    batch_load.load_new_files(warehouse, raw)
    loaded_df = warehouse.read(SALES, lineage=True).select("file_name", "pos").dropna()
    quarantined_df = warehouse.read(QUARANTINE).select("file_name", "pos")
    assert_same_rows(loaded_df.union(quarantined_df), raw.select("file_name", "pos"))


def test_unvalidated_sales_are_not_committed(lake, raw):
    warehouse = lake.writable_copy()
    with pytest.raises(KeyViolation), warehouse.edit() as transaction:
        batch_load.append_sales(transaction, cast_txns(raw), lake.reps)
    assert warehouse.read(SALES).count() == lake.sales.count()


def test_duplicate_rep_ids_are_not_committed(lake):
    with pytest.raises(KeyViolation), lake.writable_copy().edit() as transaction:
        rep_changes.replace_reps(transaction, lake.reps.union(lake.reps))


@pytest.mark.parametrize(
    "extend", [batch_load.extend_products, batch_load.extend_customers]
)
def test_extending_dimension_is_idempotent(lake, raw, extend):
    txns_df, _ = validate_txns(raw, lake.reps)
    with lake.writable_copy().edit() as transaction:
        assert extend(transaction, txns_df).count() > 0
        assert extend(transaction, txns_df).count() == 0


def test_apply_rep_changes_is_idempotent(lake):
    warehouse, snapshots = lake.writable_copy(), []
    for _ in range(2):
        with warehouse.edit() as transaction:
            rep_changes.apply_rep_changes(transaction, flatten_reps(lake.rep_records))
        snapshots.append(warehouse.latest())
    for table in (REPS, QUARANTINE):
        assert_same_rows(*(snapshot.read(table) for snapshot in snapshots))
    assert {row.raw_id for row in warehouse.read(QUARANTINE).collect()} == {
        "R4",
        "r",
        None,
    }


def test_released_sales_are_removed_from_quarantine_and_loaded_once(lake, raw):
    warehouse = lake.writable_copy()
    batch_load.load_new_files(warehouse, raw)
    with warehouse.edit() as transaction:
        rep_changes.apply_rep_changes(transaction, flatten_reps(lake.rep_records))
    quarantined_reps_df = warehouse.read(QUARANTINE).filter("feed = 'reps'")
    for _ in range(2):
        batch_load.release_quarantined(warehouse)

    quarantined_txns_df = warehouse.read(QUARANTINE).filter("feed = 'txns'")
    assert {row.raw_id for row in quarantined_txns_df.collect()} == {"99"}
    assert (
        warehouse.read(SALES).count()
        == lake.sales.count() + raw.count() - quarantined_txns_df.count()
    )
    assert_same_rows(
        warehouse.read(QUARANTINE).filter("feed = 'reps'"), quarantined_reps_df
    )


def test_new_and_repaired_xml_files_are_loaded_once(spark, tmp_path):
    initial_files = {
        "Reps.xml": rep_file(rep_xml()),
        "SalesTxn-1.xml": txn_file(txn_xml(total="1")),
    }
    feed = write_files(tmp_path / "feed", initial_files)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    load_feed(spark, feed, warehouse.folder)

    write_files(
        feed,
        {"SalesTxn-2.xml": "<txns>", "SalesTxn-3.xml": txn_file(txn_xml(total="3"))},
    )
    for _ in range(2):
        batch_load.load_new_xml(spark, feed, warehouse.folder)
    assert warehouse.latest().number == 2
    assert rows(warehouse.read(QUARANTINE).select("file_name")) == [("SalesTxn-2.xml",)]

    write_files(feed, {"SalesTxn-2.xml": txn_file(txn_xml(total="2"))})
    batch_load.load_new_xml(spark, feed, warehouse.folder)
    assert_same_rows(
        warehouse.read(SALES).select("txn_id", "total"), [(1, 1), (2, 3), (3, 2)]
    )
    assert rows(warehouse.read(QUARANTINE)) == []


def test_parses_only_new_files_including_names_with_special_characters(
    spark, tmp_path, monkeypatch
):
    initial_files = {"Reps.xml": rep_file(rep_xml()), "SalesTxn A.xml": "<txns/>"}
    feed = write_files(tmp_path / "feed", initial_files)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    load_feed(spark, feed, warehouse.folder)
    new_names = ["SalesTxn%20A.xml", "_SalesTxn-2.xml"]
    parsed_names = []
    original_parse = FeedFolder.parse

    def parse_spy(folder, kind, files):
        parsed_names.extend(row.file_name for row in files.collect())
        return original_parse(folder, kind, files)

    monkeypatch.setattr(FeedFolder, "parse", parse_spy)
    write_files(feed, dict.fromkeys(new_names, txn_file(txn_xml())))
    batch_load.load_new_xml(spark, feed, warehouse.folder)
    assert sorted(parsed_names) == new_names
    assert_same_rows(
        warehouse.read(SALES, lineage=True).select("file_name"), zip(new_names)
    )


def test_customer_merge_preserves_sales_and_is_idempotent(lake):
    warehouse = lake.writable_copy()
    merged = customer_merge.merge_duplicate_customers(warehouse)
    assert merged.read(CUSTOMERS).count() < lake.customers.count()
    assert_same_rows(merged.read(SALES).drop("cus_id"), lake.sales.drop("cus_id"))
    assert_same_rows(
        find_foreign_key_violations(
            merged.read(SALES), lake.reps, lake.products, merged.read(CUSTOMERS)
        ),
        find_foreign_key_violations(
            lake.sales, lake.reps, lake.products, lake.customers
        ),
    )
    rerun = customer_merge.merge_duplicate_customers(warehouse)
    for table in (CUSTOMERS, SALES, customer_merge.CUSTOMER_KEY_MAP):
        assert_same_rows(rerun.read(table), merged.read(table))
