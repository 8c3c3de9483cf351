"""Parsers for feed text fields. Malformed values become null and never fail a job.

Each function takes a string column name or any SQL expression that returns a string. The
expressions are kept short because the JVM does not JIT-compile generated methods over 8,000 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SPACE = r"[ \t\r\n]*+"
_SHORT_INTEGER = r"\A-?[0-9]{1,18}\z"
_NUMBER = (
    rf"\A{_SPACE}[+-]?(?=\.?[0-9])[0-9]*+\.?[0-9]*+(?:[eE][+-]?[0-9]++)?{_SPACE}\z"
)
_US_DATE = rf"\A{_SPACE}[0-9][0-9]?/[0-9][0-9]?/(?!0000)[0-9]{{4}}{_SPACE}\z"


def plain_text(text: str) -> Column:
    """Convert empty strings to null and return other text unchanged, without trimming."""
    return expr(f"nullif({text}, '')")


def number(text: str) -> Column:
    """Parse a decimal number with optional sign, fraction and exponent as a double."""
    return expr(f"CASE WHEN {text} RLIKE r'{_NUMBER}' THEN CAST({text} AS DOUBLE) END")


def whole_number(text: str) -> Column:
    """Parse a number as a bigint, truncating toward zero; return null on 64-bit overflow.

    A double would lose precision on long ids, so it is used only to detect extreme exponents and
    the value itself is cast to decimal. That cast could round a run of nineteen nines up to the
    next integer, so the digit after such a run, which is beyond 64-bit precision, is zeroed first.
    """
    rounding_safe_expr = rf"regexp_replace({text}, r'((?:9\.?){{19}})[0-9]', r'$1\0')"
    return expr(
        f"""CASE WHEN {text} RLIKE r'{_SHORT_INTEGER}' THEN bigint({text})
                 WHEN {text} NOT RLIKE r'{_NUMBER}' OR abs(double({text})) >= 1e19 THEN NULL
                 WHEN abs(double({text})) < 0.5 THEN 0
                 ELSE try_cast(try_cast({rounding_safe_expr} AS DECIMAL(38, 19)) AS BIGINT) END"""
    )


def rep_number(text: str) -> Column:
    """Parse a rep feed id, such as ``r12``, as a bigint after removing every ``r``."""
    return whole_number(f"replace({text}, 'r', '')")


def us_date(text: str) -> Column:
    """Parse a date in ``M/d/yyyy`` format, with or without zero padding."""
    year = f"left(substring_index({text}, '/', -1), 4)"
    month_day = rf"replace(trim(LEADING ' \t\r\n' FROM substring_index({text}, '/', 2)), '/', '-')"
    return expr(f"""CASE WHEN {text} RLIKE r'{_US_DATE}'
                 THEN try_cast({year} || '-' || {month_day} AS DATE) END""")
