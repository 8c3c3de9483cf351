"""Test that back-outs match a full fact rebuild with few sales scans. All rows are synthetic."""

import pytest

from tallyhouse.plans import fact_tables
from tallyhouse.plans.back_out import back_out_files
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import LINEAGE_COLUMNS, SALES, to_ddl
from tests.scans import scans_of
from tests.support import write_lake
from tests.test_fact_updates import LONG_AGO, STORED_REPS, make_sale
from tests.test_jobs_together import assert_facts_match_rebuild


def add_files(warehouse, **files):
    records = [
        (*row, name, pos)
        for name, sales in files.items()
        for pos, row in enumerate(sales)
    ]
    with warehouse.edit() as transaction:
        transaction.append(
            SALES,
            transaction.spark.createDataFrame(
                records, to_ddl({**SALES.columns, **LINEAGE_COLUMNS})
            ),
        )


def make_warehouse_with_facts(spark, data_dir, **files):
    products = [(1, "Balm"), (2, None), (3, "Twice"), (3, "Twice")]
    tables = {
        "stored_reps": STORED_REPS,
        "stored_products": products,
        "stored_sales": [make_sale(1, 1)],
    }
    warehouse = Lake(spark, write_lake(data_dir, **tables)).writable_copy()
    add_files(warehouse, **files)
    fact_tables.rebuild(warehouse.latest(), warehouse)
    return warehouse


def back_out_wrong_file(warehouse):
    """Back out the file ``wrong``, verify the fact tables, and return the number of sales scans."""
    with scans_of(warehouse.spark, "(?:stored_|/)sales[./]") as scans:
        back_out_files(
            warehouse, warehouse, warehouse.spark.sql("SELECT 'wrong' AS file_name")
        )
    assert warehouse.read(SALES, lineage=True).filter("file_name = 'wrong'").isEmpty()
    assert_facts_match_rebuild(warehouse)
    return len(scans)


def test_facts_with_remaining_sales_are_updated_without_extra_scans(spark, tmp_path):
    good_sales = [
        make_sale(1, 1),
        make_sale(3, 2, day=None),
        make_sale(2, 3),
        make_sale(9, 1),
        make_sale(None, None),
    ]
    bad_sales = [
        *good_sales,
        *good_sales,
        make_sale(1, 1, quantity=None, total=None),
        make_sale(1, 7),
    ]
    warehouse = make_warehouse_with_facts(
        spark, tmp_path, right=good_sales, wrong=bad_sales
    )
    # The delete itself needs three scans: find the rows, record the max key, rewrite the directory.
    assert back_out_wrong_file(warehouse) == 3


def test_zeroed_aggregates_become_zero_or_null_or_are_deleted(spark, tmp_path):
    offsetting_sales = [make_sale(2, 2), make_sale(2, 2, quantity=-1, total=-5)]
    null_sales = [
        make_sale(3, 1, quantity=None, total=None),
        make_sale(3, 2, day=None, quantity=None),
    ]
    singleton_sales = [
        make_sale(4, 1, day=LONG_AGO),
        make_sale(4, 2, quantity=None, total=None),
    ]
    bad_sales = [
        make_sale(2, 2),
        make_sale(3, 1),
        make_sale(3, 2, day=None),
        *singleton_sales,
    ]
    back_out_wrong_file(
        make_warehouse_with_facts(
            spark, tmp_path, right=[*offsetting_sales, *null_sales], wrong=bad_sales
        )
    )


def test_unaggregated_sales_are_not_subtracted_from_facts(spark, tmp_path):
    warehouse = make_warehouse_with_facts(spark, tmp_path, right=[make_sale(1, 1)])
    add_files(warehouse, wrong=[make_sale(1, 1)], later=[make_sale(2, 1)])
    back_out_wrong_file(warehouse)


def test_stored_sales_without_file_names_are_not_searched(spark, tmp_path):
    warehouse = make_warehouse_with_facts(
        spark, tmp_path, wrong=[make_sale(1, 1), make_sale(1, 1), make_sale(None, None)]
    )
    files_df = spark.createDataFrame(
        [("wrong",), ("wrong",), (None,)], "file_name string"
    )
    with scans_of(spark, "stored_sales[.]") as scans:
        back_out_files(warehouse, warehouse, files_df)
    assert not [scan for scan in scans if "file_name:string" in scan]
    assert warehouse.read(SALES).collect() == [make_sale(1, 1)]
    assert_facts_match_rebuild(warehouse)


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_shared_sales_are_searched_if_any_part_file_has_file_name_column(
    spark, tmp_path, key_type
):
    shared_path = str(tmp_path / "shared")
    spark.sql(f"SELECT {key_type}(1) AS txn_id").write.parquet(shared_path)
    spark.sql("SELECT 2L AS txn_id, 'wrong' AS FILE_NAME").write.parquet(
        shared_path, mode="append"
    )
    warehouse = Warehouse(spark, str(tmp_path / "copy")).copy_from({SALES: shared_path})
    with warehouse.edit() as transaction:
        assert (
            transaction.delete(SALES, spark.sql("SELECT 'wrong' AS file_name")).count()
            == 1
        )
    assert warehouse.read(SALES).select("txn_id").collect() == [(1,)]
