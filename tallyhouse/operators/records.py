"""Flatten, cast and validate incoming feed records.

*Raw* records are flat, with the string columns defined by their feed's layout, whether they come
from XML files or from a table of nested records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from tallyhouse.functions.feed_text import (
    number,
    plain_text,
    rep_number,
    us_date,
    whole_number,
)
from tallyhouse.operators.joins import join_summary, look_up
from tallyhouse.sources.feed_folder import REP_FEED, TXN_FEED, Feed
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import LINEAGE_COLUMNS

TXN_FIELDS = tuple(TXN_FEED.layout.paths)
TYPED_TXN_COLUMNS = (
    *LINEAGE_COLUMNS,
    *"rep_id customer country sale_date product quantity currency total".split(),
)

MALFORMED_FILE = "malformed_file"
NULL_REP_ID = "null_rep_id"
REPEATED_REP_ID = "repeated_rep_id"
UNKNOWN_REP = "unknown_rep"
REJECTION_REASONS = (MALFORMED_FILE, NULL_REP_ID, REPEATED_REP_ID, UNKNOWN_REP)


def flatten_txns(nested: DataFrame) -> DataFrame:
    """Flatten nested transactions into raw records. A null struct yields null fields."""
    return nested.select("*", "sale.*", "sale.total.*").drop("sale", "total")


def flatten_reps(nested: DataFrame) -> DataFrame:
    """Flatten nested reps into raw records. A null struct yields null fields."""
    return nested.select("*", "rep_name.*").drop("rep_name")


def cast_txns(raw: DataFrame) -> DataFrame:
    """Add ``rep_id``, ``quantity`` and ``total``, parse the date and set empty names to null."""
    return raw.withColumns(
        {
            "rep_id": whole_number("rep_ref"),
            "sale_date": us_date("sale_date"),
            "quantity": whole_number("qty"),
            "total": whole_number("amount"),
            **{
                name: plain_text(name)
                for name in ("customer", "country", "product", "currency")
            },
        }
    )


def cast_reps(raw: DataFrame) -> DataFrame:
    """Add ``rep_id``, parse the commission and set empty names to null."""
    return raw.withColumns(
        {
            "rep_id": rep_number("rid"),
            "commission": number("commission"),
            **{
                name: plain_text(name)
                for name in ("first_name", "last_name", "territory")
            },
        }
    )


def content_digest() -> Column:
    """Return the hex SHA-256 of a raw transaction's nine fields, distinguishing null from empty."""
    return expr(f"sha2(to_json(array({', '.join(TXN_FIELDS)})), 256)")


def validate_files(parsed: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Split parser output into raw records and quarantine rows for the malformed files."""
    malformed = parsed.filter("problem IS NOT NULL").selectExpr(
        f"'{feed.name}' AS feed",
        *LINEAGE_COLUMNS,
        f"'{MALFORMED_FILE}' AS reason",
        "string(NULL) AS raw_id",
        "problem AS detail",
    )
    return parsed.filter("problem IS NULL").drop("problem"), malformed


def validate_rep_changes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rep records into those with a valid ID and quarantine rows for the rest."""
    has_valid_id = rep_number("rid").isNotNull()
    return raw.filter(has_valid_id), _to_quarantine_rows(
        raw.filter(~has_valid_id), REP_FEED, "rid", lit(NULL_REP_ID)
    )


def validate_rep_file(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a file's first raw record per rep ID, and quarantine rows for null or repeated IDs."""
    keyed = raw.withColumn("rep_id", rep_number("rid"))
    first_positions = keyed.groupBy("rep_id").agg(F.min("pos").alias("first_pos"))
    reason = expr(f"""CASE WHEN rep_id IS NULL THEN '{NULL_REP_ID}'
                 WHEN pos > first_pos THEN '{REPEATED_REP_ID}' END""")
    with_first_pos = join_summary(keyed, first_positions, ["rep_id"])
    rejected = _to_quarantine_rows(
        with_first_pos.filter(reason.isNotNull()), REP_FEED, "rid", reason
    )
    return with_first_pos.filter(reason.isNull()).select(raw.columns), rejected


def validate_txns(raw: DataFrame, reps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw transactions into typed records to load and quarantine rows for unknown reps.

    A missing or unparseable rep ID is accepted, like a null foreign key in a database. Records are
    materialized, so casting and validation run once no matter how often the results are read.
    """
    known_reps = reps.selectExpr("rep_id", "true AS known")
    typed = cast_txns(raw.withColumn("fields", struct(*TXN_FIELDS)))
    validated = materialize(
        look_up(typed, known_reps, "rep_id", "left")
        .withColumn("accepted", expr("coalesce(known, rep_id IS NULL)"))
        .selectExpr(
            *TYPED_TXN_COLUMNS, "accepted", "if(accepted, NULL, fields) AS fields"
        )
    )
    rejected = validated.filter("NOT accepted").select(*LINEAGE_COLUMNS, "fields.*")
    accepted = validated.filter("accepted").select(*TYPED_TXN_COLUMNS)
    return accepted, _to_quarantine_rows(
        rejected, TXN_FEED, "rep_ref", lit(UNKNOWN_REP)
    )


def _to_quarantine_rows(
    raw: DataFrame, feed: Feed, id_field: str, reason: Column
) -> DataFrame:
    return raw.select(
        lit(feed.name).alias("feed"),
        *LINEAGE_COLUMNS,
        reason.alias("reason"),
        plain_text(id_field).alias("raw_id"),
        expr(f"to_json(struct({', '.join(feed.layout.paths)})) AS detail"),
    )
