"""Column expressions for formatting and normalizing person and company names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, regexp_replace, translate, trim


def full_name() -> Column:
    """Join a rep's first and last name with a space. Returns null if either is null."""
    return expr("first_name || ' ' || last_name")


def normalize_name(name: str) -> Column:
    """Lowercase a name, trim it and collapse repeated spaces."""
    return regexp_replace(trim(lower(name)), " +", " ")


def normalize_name_without_spaces(name: str) -> Column:
    """Lowercase a name, remove its spaces and replace Greek final sigma with regular sigma."""
    return translate(lower(name), "ς ", "σ")
