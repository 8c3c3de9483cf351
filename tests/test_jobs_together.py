"""Jobs run in sequence on the same warehouse must not drop or duplicate records."""

from functools import partial

import pytest

from tallyhouse.operators.facts import product_facts, rep_facts
from tallyhouse.operators.records import flatten_reps, flatten_txns
from tallyhouse.plans import batch_load, fact_tables
from tallyhouse.plans.back_out import back_out_files
from tallyhouse.plans.customer_merge import merge_duplicate_customers
from tallyhouse.plans.queries import copy_with_facts
from tallyhouse.plans.rep_changes import apply_rep_changes
from tallyhouse.sources.lake import Lake
from tallyhouse.streaming.ingest import load_transactions
from tallyhouse.streaming.replay import replay_records
from tallyhouse.streaming.sink import WarehouseSink
from tallyhouse.tables import (
    CUSTOMERS,
    PRODUCT_FACTS,
    PRODUCTS,
    QUARANTINE,
    REP_FACTS,
    REPS,
    SALES,
)
from tests.support import assert_same_rows, rows, write_lake


def make_jobs(lake, warehouse):
    raw_df = flatten_txns(lake.txn_records)

    def run_stream(records_df):
        start_query = partial(load_transactions, sink=WarehouseSink(warehouse))
        replay_records(start_query, records_df, instalments=1)

    def update_reps():
        with warehouse.edit() as draft:
            apply_rep_changes(draft, flatten_reps(lake.rep_records))

    return {
        "load": lambda: batch_load.load_new_files(warehouse, raw_df),
        "load-some": lambda: batch_load.load_new_files(
            warehouse, raw_df.filter("file_name < 'b'")
        ),
        "stream": lambda: run_stream(raw_df),
        "stream-halves": lambda: run_stream(raw_df.filter("pos % 2 = 0")),
        "reps": update_reps,
        "release": lambda: batch_load.release_quarantined(warehouse),
        "customers": lambda: merge_duplicate_customers(warehouse),
        "merge-products": lambda: fact_tables.merge_product_facts(warehouse, raw_df),
        "merge-reps": lambda: fact_tables.merge_rep_facts(warehouse, raw_df),
        "update": lambda: fact_tables.update(warehouse.latest(), warehouse),
    }


def assert_facts_match_rebuild(warehouse):
    sales_df, products_df, reps_df = map(warehouse.read, (SALES, PRODUCTS, REPS))
    assert_same_rows(
        warehouse.read(PRODUCT_FACTS), product_facts(sales_df, products_df, reps_df)
    )
    assert_same_rows(warehouse.read(REP_FACTS), rep_facts(sales_df, reps_df))


@pytest.mark.parametrize(
    "order",
    [
        "load-some stream merge-reps reps release customers merge-products merge-reps",
        "merge-products merge-reps stream-halves reps update customers load release update",
    ],
)
def test_records_load_exactly_once_and_facts_match_rebuild_in_any_job_order(
    lake, order
):
    warehouse = copy_with_facts(lake)
    for job in map(make_jobs(lake, warehouse).get, order.split()):
        job()

    sales_df = warehouse.read(SALES, lineage=True)
    quarantined_df = warehouse.read(QUARANTINE).filter("feed = 'txns'")
    lineage_df = (
        sales_df.select("file_name", "pos")
        .dropna()
        .union(quarantined_df.select("file_name", "pos"))
    )
    assert_same_rows(lineage_df, lake.txn_records.select("file_name", "pos"))
    assert {row.raw_id for row in quarantined_df.collect()} == {"99"}
    assert sales_df.select("txn_id").distinct().count() == sales_df.count()
    assert_facts_match_rebuild(warehouse)


def make_record(file_name, customer, rep="1"):
    sale = "1/2/2023", "Balm", "1", ("5", "USD")
    return file_name, int(rep), None, "1", rep, customer, "Peru", sale


def make_small_lake(spark, lake_dir, *records):
    customers = [(1, "Ash Clinic", "Peru"), (2, "ASH clinic", "Peru")]
    tables = {
        "stored_reps": [(1, "Ann", "Oak", "EMEA", 0.5)],
        "stored_customers": customers,
    }
    return Lake(spark, write_lake(lake_dir, txn_records=records, **tables))


def test_merged_customer_key_is_not_reused_and_name_maps_to_surviving_customer(
    spark, tmp_path
):
    lake = make_small_lake(
        spark,
        tmp_path,
        make_record("a", "Birch Clinic"),
        make_record("b", "ASH clinic"),
    )
    warehouse = lake.writable_copy()
    merge_duplicate_customers(warehouse)
    batch_load.load_new_files(warehouse, flatten_txns(lake.txn_records))
    names_df = warehouse.read(CUSTOMERS).drop("country")
    assert_same_rows(names_df, [(1, "Ash Clinic"), (3, "Birch Clinic")])
    assert_same_rows(warehouse.read(SALES).select("txn_id", "cus_id"), [(1, 3), (2, 1)])


def test_backed_out_files_are_not_reloaded_and_keys_are_not_reused(spark, tmp_path):
    records = (
        make_record("a", "x"),
        make_record("b", "x"),
        make_record("b", "x", rep="9"),
        make_record("c", "x"),
    )
    lake = make_small_lake(spark, tmp_path, *records)
    warehouse = copy_with_facts(lake)
    raw_df = flatten_txns(lake.txn_records)
    batch_load.load_new_files(warehouse, raw_df.filter("file_name < 'c'"))
    fact_tables.update(warehouse.latest(), warehouse)

    back_out_df = raw_df.filter("file_name < 'c'")
    first, second = (
        back_out_files(warehouse, warehouse, back_out_df) for _ in range(2)
    )
    assert second.number == first.number
    assert rows(warehouse.read(QUARANTINE)) == rows(warehouse.read(REP_FACTS)) == []

    batch_load.load_new_files(warehouse, raw_df)
    assert rows(warehouse.read(SALES, lineage=True).select("txn_id", "file_name")) == [
        (3, "c")
    ]
