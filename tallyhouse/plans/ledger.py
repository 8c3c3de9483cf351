"""Ledgers that track which feed records have been ingested into a table.

A ledger is committed in the same snapshot as the rows it tracks. A record is therefore either in
both or in neither, wherever a job fails, which makes ingestion idempotent.

An entry with a null ``word`` marks a whole file as complete. Records that arrive without their
file, as in streaming, are tracked in the ``bits`` bitmap: one bit per position, 64 per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr

from tallyhouse.sources.scratch import materialize, materialize_with_totals
from tallyhouse.sources.warehouse import WriteTransaction
from tallyhouse.tables import Table

_BITMAP_WORD_EXPR = "shiftright(pos, 6) AS word"
_BIT_MASK_EXPR = "shiftleft(1L, int(pos & 63))"


def get_ledger_table(table: Table) -> Table:
    """Return the ledger table that tracks what ``table`` has ingested, with record counts."""
    columns = {
        "file_name": "string",
        "records": "bigint",
        "word": "bigint",
        "bits": "bigint",
    }
    return Table(f"{table.name}_files", columns)


def get_completed_files(draft: WriteTransaction, table: Table) -> DataFrame:
    """Return the ``file_name`` of each file that has been fully ingested into ``table``."""
    return (
        draft.read(get_ledger_table(table)).filter("word IS NULL").select("file_name")
    )


def build_completed_file_entries(files: DataFrame, records: DataFrame) -> DataFrame:
    """Build entries that mark ``files`` as complete, given their ``records`` not yet in the ledger."""
    increments = files.selectExpr("file_name", "0 AS n").union(
        records.selectExpr("file_name", "1")
    )
    counts = increments.groupBy("file_name").agg(F.sum("n").alias("records"))
    return counts.selectExpr("*", "bigint(NULL) AS word", "bigint(NULL) AS bits")


def _diff_against_ledger(
    draft: WriteTransaction, table: Table, records: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the records missing from the ledger, their ledger entries and their count."""
    bitmaps = records.groupBy("file_name", expr(_BITMAP_WORD_EXPR)).agg(
        expr(f"bit_or({_BIT_MASK_EXPR}) AS offered")
    )
    if draft.folders(get_ledger_table(table)):
        bitmaps = materialize(bitmaps)
        ledger = draft.read(get_ledger_table(table)).join(bitmaps, "file_name", "semi")
        processed = ledger.groupBy("file_name", "word").agg(
            bit_or("bits").alias("entered")
        )
        completed_files = processed.filter("word IS NULL").selectExpr(
            "file_name", "true AS closed"
        )
        bitmaps = bitmaps.join(completed_files, "file_name", "left").join(
            processed, ["file_name", "word"], "left"
        )
        new_bits = expr("if(closed, 0, offered & ~zeroifnull(entered))")
    else:
        new_bits = col("offered")
    bitmaps, (new_count, input_count) = materialize_with_totals(
        bitmaps.withColumns({"bits": new_bits, "records": bit_count(new_bits)}),
        new="zeroifnull(sum(records))",
        offered="zeroifnull(sum(bit_count(offered)))",
    )
    if new_count < input_count:
        joined = records.selectExpr("*", _BITMAP_WORD_EXPR).join(
            bitmaps, ["file_name", "word"]
        )
        records = joined.filter(f"bits & {_BIT_MASK_EXPR} != 0").select(records.columns)
    return records, bitmaps.filter("records > 0"), new_count


def find_unprocessed_records(
    draft: WriteTransaction, table: Table, records: DataFrame
) -> DataFrame:
    """Return the records not yet ingested into ``table``, without updating the ledger."""
    return (
        _diff_against_ledger(draft, table, records)[0]
        if draft.folders(get_ledger_table(table))
        else records
    )


def claim_new_records(
    draft: WriteTransaction, table: Table, records: DataFrame
) -> DataFrame | None:
    """Add unprocessed records to the ledger of ``table`` and return them, or None if there are none."""
    unprocessed, entries, count = _diff_against_ledger(draft, table, records)
    if not count:
        return None
    draft.append(get_ledger_table(table), entries)
    return unprocessed
