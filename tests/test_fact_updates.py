"""Incremental fact updates match a full rebuild with few scans of the stored sales. All rows are synthetic."""

from datetime import date

import pytest

from tallyhouse.plans import fact_tables
from tallyhouse.plans.queries import copy_with_facts
from tallyhouse.session import overridden_settings
from tallyhouse.sources.lake import Lake
from tallyhouse.tables import PRODUCT_FACTS, PRODUCTS, REP_FACTS, REPS, SALES, to_ddl
from tests.scans import scans_of
from tests.support import write_lake
from tests.test_jobs_together import assert_facts_match_rebuild

DAY, LONG_AGO = date(2023, 1, 2), date(1999, 5, 5)


def make_rep(rep_id, territory, last_name="Oak"):
    return rep_id, "Ann", last_name, territory, None


def make_sale(rep_id, pdt_id, day=DAY, quantity=1, total=5):
    return 1, rep_id, None, pdt_id, day, quantity, None, total


STORED_REPS = [
    make_rep(1, "EMEA"),
    make_rep(2, "EMEA"),
    make_rep(3, None),
    make_rep(4, "Andes"),
]
STORED_SALES = [
    *(
        make_sale(rep_id, pdt_id)
        for rep_id in (1, 1, 2, 3, 9, None)
        for pdt_id in (1, 2, 7, None)
    ),
    make_sale(1, 1, day=None),
    make_sale(2, 1, day=None, quantity=None, total=None),
    make_sale(1, 2, day=date(2021, 1, 1)),
    make_sale(3, 2, day=date(2020, 1, 1)),
    make_sale(4, 1, day=LONG_AGO),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    products = [(1, "Balm"), (2, None)]
    tables = {
        "stored_reps": STORED_REPS,
        "stored_products": products,
        "stored_sales": STORED_SALES,
    }
    return copy_with_facts(Lake(spark, write_lake(tmp_path, **tables)))


def apply_changes_and_verify_facts(warehouse, reps=(), new_products=(), new_sales=()):
    """Apply table changes, update and verify the facts, and return the number of stored sales scans."""
    with warehouse.edit() as draft:
        for table, values in {
            REPS: reps,
            PRODUCTS: new_products,
            SALES: new_sales,
        }.items():
            if values:
                write = draft.replace if table is REPS else draft.append
                write(table, draft.spark.createDataFrame(values, to_ddl(table.columns)))
    with scans_of(warehouse.spark, "stored_sales") as scans:
        fact_tables.update(warehouse.latest(), warehouse)
    assert_facts_match_rebuild(warehouse)
    return len(scans)


def test_rep_updates_inserts_and_deletes_scan_sales_once_per_fact_table(warehouse):
    before = warehouse.latest()
    reps = [
        make_rep(1, None),
        make_rep(2, "EMEA", None),
        make_rep(4, "Andes"),
        make_rep(9, "emea"),
    ]
    assert (
        apply_changes_and_verify_facts(
            warehouse,
            reps,
            new_sales=[make_sale(1, 1), make_sale(4, 2), make_sale(9, 1)],
        )
        == 2
    )
    for table in (PRODUCT_FACTS, REP_FACTS):
        unchanged_partitions = set(before.folders(table)) & set(
            warehouse.latest().folders(table)
        )
        assert any(
            path.endswith(f"year={LONG_AGO.year}") for path in unchanged_partitions
        )


def test_new_product_scans_stored_sales_once(warehouse):
    sales = [
        make_sale(1, 7),
        make_sale(1, 1),
        make_sale(1, None),
        make_sale(3, 7, day=None),
    ]
    assert (
        apply_changes_and_verify_facts(
            warehouse, new_products=[(7, "Tonic")], new_sales=sales
        )
        == 1
    )


def test_sale_with_new_rep_and_new_product_is_counted_once(spark, warehouse):
    reps = [*STORED_REPS, make_rep(9, "EMEA")]
    sales = [make_sale(9, 7), make_sale(9, None), make_sale(None, 7)]
    with overridden_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        apply_changes_and_verify_facts(warehouse, reps, [(7, "Tonic")], sales)


def test_new_rep_without_sales_does_not_rewrite_fact_partitions(warehouse):
    before = warehouse.latest()
    apply_changes_and_verify_facts(warehouse, [*STORED_REPS, make_rep(10, "EMEA")])
    for table in (PRODUCT_FACTS, REP_FACTS):
        assert warehouse.latest().folders(table) == before.folders(table)


@pytest.mark.parametrize("name", ["Balm", "Salve"])
def test_update_with_duplicate_product_id_matches_rebuild(warehouse, name):
    apply_changes_and_verify_facts(
        warehouse, new_products=[(1, name), (7, "Tonic")], new_sales=[make_sale(1, 1)]
    )


def test_small_set_of_new_keys_is_pushed_down_as_in_filter(spark, warehouse):
    products_df = spark.createDataFrame(
        [(3, "Gel"), (5, None)], to_ddl(PRODUCTS.columns)
    )
    with warehouse.edit() as draft:
        draft.append(PRODUCTS, products_df)
    with scans_of(spark, "stored_sales[.]") as scans:
        fact_tables.update(warehouse.latest(), warehouse)
    [scan] = scans
    assert "In(pdt_id, [3,4,5])" in scan
    assert_facts_match_rebuild(warehouse)


@pytest.mark.parametrize("other_key", [-20, 2**62])
def test_update_with_widely_spaced_new_keys_matches_rebuild(warehouse, other_key):
    sales = [make_sale(1, other_key), make_sale(1, other_key), make_sale(1, None)]
    apply_changes_and_verify_facts(
        warehouse, new_products=[(7, "Tonic"), (other_key, None)], new_sales=sales
    )
