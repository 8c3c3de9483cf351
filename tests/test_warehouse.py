import shutil
from pathlib import Path

import pytest

from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import PRODUCTS, REPS, Table
from tests.support import assert_same_rows, rows

YEARS = Table("years", {"year": "int", "amount": "bigint"}, partition="year")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))


def products(spark, *values):
    return spark.createDataFrame(list(values), "pdt_id int, product string")


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(REPS).dtypes == list(REPS.columns.items())
    assert rows(warehouse.read(REPS)) == []


def test_append_matches_columns_by_name(spark, warehouse):
    with warehouse.edit() as tx:
        tx.append(PRODUCTS, products(spark, (1, "a")))
        tx.append(
            PRODUCTS, products(spark, (2, "b")).selectExpr("product", "0 x", "pdt_id")
        )
    assert_same_rows(warehouse.read(PRODUCTS), [(1, "a"), (2, "b")])


def test_failed_transaction_is_not_committed(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.edit() as tx:
        tx.append(PRODUCTS, products(spark, (1, "a")))
        assert tx.read(PRODUCTS).count() == 1
        assert warehouse.read(PRODUCTS).count() == 0
        raise ZeroDivisionError
    assert warehouse.latest().number == 0


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, warehouse):
    with warehouse.edit() as tx:
        tx.replace(PRODUCTS, products(spark, (1, "a")))
    snapshot_df = warehouse.read(PRODUCTS)
    with warehouse.edit() as tx:
        tx.replace(
            PRODUCTS, snapshot_df.selectExpr("pdt_id", "product || '!' AS product")
        )
    assert (rows(snapshot_df), rows(warehouse.read(PRODUCTS))) == (
        [(1, "a")],
        [(1, "a!")],
    )


def test_second_commit_fails_on_write_conflict(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.edit() as slow_tx:
        slow_tx.append(PRODUCTS, products(spark, (1, "slower")))
        with warehouse.edit() as fast_tx:
            fast_tx.append(PRODUCTS, products(spark, (1, "faster")))
    assert rows(warehouse.read(PRODUCTS)) == [(1, "faster")]


def test_concurrent_writes_in_one_process_are_serialized(spark, warehouse):
    def append_product():
        with Warehouse(spark, warehouse.folder).edit() as tx:
            tx.append(PRODUCTS, products(spark, (tx.highest_key(PRODUCTS) + 1, "a")))

    run_concurrently(spark, append_product, append_product, append_product)
    assert_same_rows(warehouse.read(PRODUCTS), [(1, "a"), (2, "a"), (3, "a")])


def test_only_latest_snapshot_manifest_is_required(spark, warehouse, tmp_path):
    for batch_id in range(1, 13):
        with warehouse.edit() as tx:
            tx.last_batches["stream"] = batch_id
    ignore_old = shutil.ignore_patterns("000000000?.json")
    pruned_dir = shutil.copytree(
        tmp_path / "a warehouse", tmp_path / "pruned", ignore=ignore_old
    )
    assert Warehouse(spark, str(pruned_dir)).latest().last_batches == {"stream": 12}


def test_writes_to_copy_do_not_modify_source_files(spark, warehouse, tmp_path):
    source_dir = tmp_path / "original"
    products(spark, (1, "a")).selectExpr("bigint(pdt_id)", "product").write.parquet(
        str(source_dir)
    )
    files_before = {path: path.read_bytes() for path in source_dir.iterdir()}
    with warehouse.copy_from({PRODUCTS: str(source_dir)}).edit() as tx:
        tx.append(PRODUCTS, products(spark, (2, "b")))
    assert_same_rows(warehouse.read(PRODUCTS), [(1, "a"), (2, "b")])
    with warehouse.edit() as tx:
        tx.replace(PRODUCTS, products(spark))
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == files_before


def test_warehouse_is_relocatable(spark, warehouse, tmp_path):
    with warehouse.edit() as tx:
        tx.append(PRODUCTS, products(spark, (1, "a")))
    moved = Warehouse(
        spark, str(shutil.copytree(tmp_path / "a warehouse", tmp_path / "moved"))
    )
    assert all("/moved/" in folder for folder in moved.latest().folders(PRODUCTS))
    assert rows(moved.read(PRODUCTS)) == [(1, "a")]


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    def make_amounts(*values):
        return spark.createDataFrame(list(values), "year int, amount bigint")

    def sum_by_year(df):
        return df.groupBy("year").sum("amount").toDF("year", "amount")

    with warehouse.edit() as tx:
        tx.replace(YEARS, make_amounts((2020, 1), (2021, 2), (None, 3)))
        tx.append(YEARS, make_amounts((2020, 7), (2021, 100)))
    folders_before = set(warehouse.latest().folders(YEARS))
    with warehouse.edit() as tx:
        tx.merge(YEARS, make_amounts((2021, 10), (2022, 20), (None, 30)), sum_by_year)
    expected = [(2020, 1), (2020, 7), (2021, 112), (2022, 20), (None, 33)]
    assert_same_rows(warehouse.read(YEARS), expected)
    unchanged_folders = folders_before & set(warehouse.latest().folders(YEARS))
    assert {Path(folder).name for folder in unchanged_folders} == {"year=2020"}


def test_highest_key_reflects_appends_and_replacements(spark, warehouse):
    with warehouse.edit() as tx:
        assert tx.highest_key(PRODUCTS) == 0
        tx.append(PRODUCTS, products(spark, (-4, "a")))
        assert tx.highest_key(PRODUCTS) == -4
        tx.append(PRODUCTS, products(spark, (9, "b")))
    with warehouse.edit() as tx:
        assert tx.highest_key(PRODUCTS) == 9
        tx.append(PRODUCTS, products(spark, (3, "c")))
        assert tx.highest_key(PRODUCTS) == 9
        tx.replace(PRODUCTS, products(spark, (2, "d")))
        assert tx.highest_key(PRODUCTS) == 2
