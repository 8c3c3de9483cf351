"""Exact decimal arithmetic for money. Currencies are never converted, and overflow is an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from tallyhouse.tables import MONEY


def money_sum(amount: Column | str) -> Column:
    """Sum amounts to two decimal places; null if all of them are null."""
    return F.sum(amount).cast(MONEY)


def exact_mean(amount: Column, count: Column, places: int) -> Column:
    """Divide a sum by its count in decimal, rounding half away from zero; null if count is 0."""
    return F.round(try_divide(amount.cast("decimal(22,2)"), count), places)
