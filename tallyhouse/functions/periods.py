"""Calendar period expressions for date columns. Null dates produce null periods."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def quarter_label(date_col: str = "sale_date") -> Column:
    """Return the calendar quarter as ``Q1`` to ``Q4``."""
    return expr(f"elt(quarter({date_col}), {', '.join(map(repr, QUARTERS))})")


def sale_year() -> Column:
    """Return the ``year`` report column, derived from ``sale_date``."""
    return expr("year(sale_date) AS year")


def sale_period() -> tuple[Column, Column]:
    """Return the ``year`` and ``quarter`` report columns, derived from ``sale_date``."""
    return sale_year(), quarter_label().alias("quarter")


def quarter_index(date_col: str) -> Column:
    """Return a sequential index that increases by one each calendar quarter."""
    return expr(f"year({date_col}) * 4 + quarter({date_col}) - 1")


def iso_date(date_col: str) -> Column:
    """Format the date as a ``yyyy-MM-dd`` string."""
    return col(date_col).cast("string")


def in_year(date_col: str, year: int) -> Column:
    """Match a calendar year with a range predicate, so Parquet statistics allow file skipping."""
    return col(date_col).between(datetime.date(year, 1, 1), datetime.date(year, 12, 31))
