"""Tests for the full load. All XML written here, valid or malformed, is synthetic."""

from collections import Counter

import pytest

from tallyhouse.operators.records import REJECTION_REASONS
from tallyhouse.plans.full_load import LOAD_CHECKS, load_feed, load_feed_strictly
from tallyhouse.tables import CUSTOMERS, PRODUCTS, QUARANTINE, REPS, SALES
from tests import by_hand
from tests.support import (
    assert_same_rows,
    rep_file,
    rep_xml,
    rows,
    sql,
    txn_file,
    txn_xml,
    write_files,
)

STAR_SCHEMA_TABLES = (REPS, PRODUCTS, CUSTOMERS, SALES)
VALID_FILES = {"Reps.xml": rep_file(rep_xml()), "SalesTxn-1.xml": txn_file(txn_xml())}


def strict_checks(data_dir):
    violation_counts = Counter(row[3] for row in by_hand.full_load(data_dir).quarantine)
    return [
        (reason, violation_counts[reason], not violation_counts)
        for reason in REJECTION_REASONS
    ]


def two_loads(data_dir):
    later_txns = by_hand.later_txns(data_dir)
    load = by_hand.full_load(data_dir, later_txns)
    new_files = {record[0] for record in later_txns}
    return [
        (txn_id, 2 if lineage[0] in new_files else 1, *lineage, *values)
        for (txn_id, *values), lineage in zip(load.sales, load.places)
    ]


REFERENCE_IMPLEMENTATIONS = {
    "xml_scan_txns": lambda data_dir: by_hand.raw_txns(data_dir)[0],
    "xml_scan_reps": lambda data_dir: by_hand.raw_reps(data_dir)[0],
    "build_reps": lambda data_dir: by_hand.full_load(data_dir).reps.values(),
    "build_products": lambda data_dir: by_hand.full_load(data_dir).products,
    "build_customers": lambda data_dir: by_hand.full_load(data_dir).customers,
    "load_xml_warehouse": lambda data_dir: by_hand.full_load(data_dir).sales,
    "load_new_xml_files": two_loads,
    "load_quarantine": lambda data_dir: by_hand.full_load(data_dir).quarantine,
    "load_all_or_nothing": strict_checks,
    "stream_xml_ingest": by_hand.typed_txns,
}


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(answer, data_dir, name):
    assert_same_rows(
        answer(name, data_dir)[1], REFERENCE_IMPLEMENTATIONS[name](data_dir)
    )


def test_surrogate_keys_follow_file_name_order_and_countries_come_from_first_file(
    spark, tmp_path
):
    files = {
        "Reps.xml": rep_file(rep_xml()),
        "SalesTxn-2.xml": txn_file(txn_xml(product="Tonic", country="Fiji")),
        "SalesTxn-10.xml": txn_file(txn_xml(country="Peru"), txn_xml(country="Chad")),
        "SalesTxn-1.xml": txn_file(
            txn_xml(rep="99", product="Refused", country="Mali")
        ),
    }
    loaded = load_feed(
        spark, write_files(tmp_path / "feed", files), str(tmp_path / "warehouse")
    )
    assert_same_rows(loaded.read(PRODUCTS), [(1, "Balm"), (2, "Tonic")])
    assert_same_rows(
        loaded.read(CUSTOMERS), [(1, "Ash Clinic", "Peru"), (2, "Ash Clinic", "Chad")]
    )
    keys_df = loaded.read(SALES).select("txn_id", "cus_id", "pdt_id")
    assert_same_rows(keys_df, [(1, 1, 1), (2, 1, 1), (3, 1, 2)])
    assert '"product":"Refused"' in loaded.read(QUARANTINE).first().detail


def test_full_load_is_idempotent(spark, lake, tmp_path):
    feed_dir = lake.feed_folder().folder
    first, second = (load_feed(spark, feed_dir, str(tmp_path)) for _ in range(2))
    for table in (*STAR_SCHEMA_TABLES, QUARANTINE):
        assert_same_rows(second.read(table), first.read(table))


def test_empty_first_rep_file_is_not_skipped(spark, tmp_path):
    feed_dir = write_files(tmp_path / "feed", {**VALID_FILES, "A-Reps.xml": ""})
    loaded = load_feed(spark, feed_dir, str(tmp_path / "warehouse"))
    assert rows(loaded.read(REPS)) == rows(loaded.read(SALES)) == []
    reasons_df = loaded.read(QUARANTINE).select("reason")
    assert_same_rows(reasons_df, [("malformed_file",), ("unknown_rep",)])


@pytest.mark.parametrize(
    ("check", "flaw"),
    [
        ("malformed_file", {"SalesTxn-2.xml": "<txns>"}),
        ("null_rep_id", {"Reps.xml": rep_file(rep_xml(), rep_xml("R2"))}),
        ("repeated_rep_id", {"Reps.xml": rep_file(rep_xml(), rep_xml("1"))}),
        ("unknown_rep", {"SalesTxn-2.xml": txn_file(txn_xml(rep="2"))}),
    ],
)
def test_strict_load_with_one_violation_leaves_existing_tables_unchanged(
    spark, tmp_path, check, flaw
):
    warehouse_dir = str(tmp_path / "warehouse")
    before = load_feed_strictly(
        spark, write_files(tmp_path / "sound", VALID_FILES), warehouse_dir
    )
    after = load_feed_strictly(
        spark, write_files(tmp_path / "flawed", VALID_FILES | flaw), warehouse_dir
    )
    assert before.read(SALES).count() == 1
    assert rows(after.read(LOAD_CHECKS).filter("violations > 0")) == [(check, 1, False)]
    assert [after.folders(table) for table in STAR_SCHEMA_TABLES] == [
        before.folders(table) for table in STAR_SCHEMA_TABLES
    ]
