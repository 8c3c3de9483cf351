"""Helpers for building small test inputs and comparing results."""

import math
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_FILE_COLUMNS = {"file_name": _TEXT, "arrived_at": _TIME, "body": _TEXT}
_RECORD_COLUMNS = {"file_name": _TEXT, "pos": _LONG, "arrived_at": _TIME}


def _string_fields(*names):
    return dict.fromkeys(names, _TEXT)


_SALE_FIELDS = {
    **_string_fields("sale_date", "product", "qty"),
    "total": pa.struct(_string_fields("amount", "currency")),
}

SCHEMAS = {
    "txn_files": _FILE_COLUMNS,
    "later_txn_files": _FILE_COLUMNS,
    "rep_files": _FILE_COLUMNS,
    "txn_records": {
        **_RECORD_COLUMNS,
        **_string_fields("txn_ref", "rep_ref", "customer", "country"),
        "sale": pa.struct(_SALE_FIELDS),
    },
    "rep_records": {
        **_RECORD_COLUMNS,
        "rid": _TEXT,
        "rep_name": pa.struct(_string_fields("first_name", "last_name")),
        **_string_fields("territory", "commission"),
    },
    "stored_sales": {
        **dict.fromkeys(["txn_id", "rep_id", "cus_id", "pdt_id"], _LONG),
        "sale_date": pa.date32(),
        "quantity": _LONG,
        "currency": _TEXT,
        "total": _LONG,
    },
    "stored_reps": {
        "rep_id": _LONG,
        **_string_fields("first_name", "last_name", "territory"),
        "commission": pa.float64(),
    },
    "stored_customers": {"cus_id": _LONG, **_string_fields("customer", "country")},
    "stored_products": {"pdt_id": _LONG, "product": _TEXT},
}


def write_lake(data_dir, **tables):
    """Write one Parquet file per table from row tuples. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def connect(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def sql(data_dir, statement):
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    actual = rows(actual) if hasattr(actual, "collect") else list(actual)
    expected = rows(expected) if hasattr(expected, "collect") else list(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _text_element(tag, text, **attributes):
    return "" if text is None else _parent_element(tag, escape(text), **attributes)


def _parent_element(tag, *children, **attributes):
    attributes_xml = "".join(
        f" {k}={quoteattr(v)}" for k, v in attributes.items() if v is not None
    )
    return f"<{tag}{attributes_xml}>{''.join(children)}</{tag}>"


def txn_xml(
    ref="1",
    rep="1",
    customer="Ash Clinic",
    country="Peru",
    date="1/2/2021",
    product="Balm",
    qty="10",
    total="50",
    currency="USD",
):
    sale = _parent_element(
        "sale",
        _text_element("date", date),
        _text_element("product", product),
        _text_element("qty", qty),
        _text_element("total", total, currency=currency),
    )
    children = (
        _text_element("customer", customer),
        _text_element("country", country),
        sale,
    )
    return _parent_element("txn", *children, txnID=ref, repID=rep)


def rep_xml(rid="r1", first="Ann", last="Oak", territory="EMEA", commission="0.5"):
    name = _parent_element(
        "name", _text_element("first", first), _text_element("sur", last)
    )
    children = (
        name,
        _text_element("territory", territory),
        _text_element("commission", commission),
    )
    return _parent_element("rep", *children, rID=rid)


def txn_file(*records):
    return _parent_element("txns", *(f"\n  {record}" for record in records))


def rep_file(*records):
    return _parent_element("salesteam", *records)


def write_files(output_dir, files):
    """Write ``files``, a mapping of file name to text or bytes, to ``output_dir``."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (Path(output_dir) / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)
