import csv
import datetime

import pytest
from tallyhouse.sources.csv_files import read_csv, write_csv
from tests.support import assert_same_rows, rows

TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "a\r",
    "\\",
    "\\N",
    "#",
    "薬😀",
]


def products(spark, values):
    return spark.createDataFrame(list(values), "pdt_id bigint, product string")


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    data = [("a/b", n, text, text) for n, text in enumerate(TEXTS)]
    df = spark.createDataFrame(data, "part string, n int, inner string, last string")
    write_csv(df, str(tmp_path / "out"), "part", ["n"])
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), df.schema), data)
