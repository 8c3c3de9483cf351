"""Warehouse table definitions. Schemas are always explicit, never inferred from data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame

MONEY = "decimal(18,2)"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the declared columns in order and cast them to their declared types."""
    cast_exprs = (
        f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return df.selectExpr(*cast_exprs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and partitioning.

    ``lineage`` columns record where a row came from. They are optional on write and are read only
    on request. ``key`` is the numeric primary key and ``partition`` is the partition column, if
    the table has them.
    """

    name: str
    columns: Mapping[str, str]
    lineage: Mapping[str, str] = field(default_factory=dict)
    key: str | None = None
    partition: str | None = None


# A record's source file and position in it. Sorting by these columns gives the load order.
LINEAGE_COLUMNS = {"file_name": "string", "pos": "bigint"}

REPS = Table(
    "reps",
    {
        "rep_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "territory": "string",
        "commission": "double",
    },
    lineage={"as_of": "timestamp_ntz", **LINEAGE_COLUMNS},
    key="rep_id",
)

PRODUCTS = Table("products", {"pdt_id": "bigint", "product": "string"}, key="pdt_id")

CUSTOMERS = Table(
    "customers",
    {"cus_id": "bigint", "customer": "string", "country": "string"},
    key="cus_id",
)

# Maps merged duplicate keys to their survivor, keeping each duplicate's spelling of the name.
# Keys that were not merged into another are not listed.
CUSTOMER_KEY_MAP = Table(
    "customer_key_map",
    {"cus_id": "bigint", "survivor_id": "bigint", "customer": "string"},
)

SALES = Table(
    "sales",
    {
        "txn_id": "bigint",
        "rep_id": "bigint",
        "cus_id": "bigint",
        "pdt_id": "bigint",
        "sale_date": "date",
        "quantity": "bigint",
        "currency": "string",
        "total": "bigint",
    },
    lineage=LINEAGE_COLUMNS,
    key="txn_id",
)

# ``detail`` holds a rejected record's raw fields as JSON, or the parse error for a malformed file.
QUARANTINE = Table(
    "quarantine",
    {
        "feed": "string",
        **LINEAGE_COLUMNS,
        "reason": "string",
        "raw_id": "string",
        "detail": "string",
    },
)

# The warehouse versions in which an incremental merge inserted and last updated a fact row.
_MERGE_VERSION_COLUMNS = {"inserted_in": "bigint", "touched_in": "bigint"}

PRODUCT_FACTS = Table(
    "product_facts",
    {
        "pdt_id": "bigint",
        "product_name": "string",
        "year": "int",
        "quarter": "string",
        "region": "string",
        "total_sales": MONEY,
        "total_units": "bigint",
    },
    lineage=_MERGE_VERSION_COLUMNS,
    partition="year",
)

REP_FACTS = Table(
    "rep_facts",
    {
        "rep_id": "bigint",
        "rep_name": "string",
        "year": "int",
        "quarter": "string",
        "total_transactions": "bigint",
        "total_sold_amount": MONEY,
        "average_sold_amount": MONEY,
    },
    lineage=_MERGE_VERSION_COLUMNS,
    partition="year",
)
