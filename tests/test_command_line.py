"""CLI tests. All XML written here, valid or malformed, is synthetic."""

import json
import re

import pytest

from tallyhouse.command_line import main
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.ingest import STAGED_TXNS
from tests.support import rep_file, rep_xml, rows, txn_file, txn_xml, write_files

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def feed(tmp_path):
    files = {
        "Reps.xml": rep_file(rep_xml()),
        "SalesTxn-1.xml": txn_file(txn_xml(total="50")),
    }
    return write_files(tmp_path / "feed", files)


def test_strict_load_exits_with_error_on_invalid_file(feed, tmp_path):
    write_files(feed, {"SalesTxn-2.xml": ""})
    assert main(["load-strictly", feed, str(tmp_path / "warehouse")]) == 1


def test_watch_command_is_idempotent(spark, feed, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        main(["watch", feed, warehouse.folder])
    assert warehouse.read(STAGED_TXNS).count() == 1
