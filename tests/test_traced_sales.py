"""Sales lineage scans only folders that can contain loaded sales. All test data is synthetic."""

import pytest

from tallyhouse.plans.batch_load import get_sales_lineage
from tallyhouse.session import overridden_settings
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import SALES
from tests.scans import scans_of
from tests.support import assert_same_rows, write_lake
from tests.test_back_out import add_files
from tests.test_fact_updates import make_sale


@pytest.fixture
def warehouse(spark, tmp_path):
    tables = {"stored_products": [(1, "Balm")], "stored_sales": [make_sale(1, 1)]}
    return Lake(spark, write_lake(tmp_path, **tables)).writable_copy()


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_stored_sales_without_file_names_are_not_scanned(spark, warehouse, threshold):
    add_files(warehouse, a=[make_sale(1, 1), make_sale(1, 1), make_sale(None, None)])
    settings = overridden_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    )
    with settings, scans_of(spark, "stored_sales[.]") as scans:
        lineage = (
            get_sales_lineage(warehouse.latest())
            .select("file_name", "pos", "product")
            .collect()
        )
    assert not scans
    assert sorted(lineage) == [("a", 0, "Balm"), ("a", 1, "Balm"), ("a", 2, None)]


def test_lineage_is_empty_before_first_load(warehouse):
    assert get_sales_lineage(warehouse.latest()).isEmpty()


def test_lineage_includes_shared_sales_with_file_names(spark, warehouse):
    add_files(warehouse, a=[make_sale(1, 1)])
    clone = Warehouse.in_scratch(spark)
    with clone.edit() as tx:
        tx.share(SALES, *warehouse.latest().folders(SALES))
    assert_same_rows(
        get_sales_lineage(clone.latest()).select("file_name", "pos"), [("a", 0)]
    )
