"""Column expression helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)


def text_or_empty(column: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def lower_case_words(text: Column) -> Column:
    """Lowercase text and replace everything except letters and combining marks with spaces."""
    normalized = lower(regexp_replace(text, r"[^ \p{L}\p{M}]+", " "))
    return when(text.rlike(r"\p{L}"), normalized).otherwise("")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    The optimizer would otherwise inline it into the body's lambdas and evaluate it per element.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def uniform_hash(*columns: Column | str) -> Column:
    """Hash columns to a deterministic value in ``[0, 1)``."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def column_named(name: str) -> Column:
    """Return a quoted reference to a column whose name may contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")
