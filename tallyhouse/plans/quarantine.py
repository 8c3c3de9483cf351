"""Quarantine rejected files and records, and restore records for reprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from tallyhouse.operators.joins import join_summary
from tallyhouse.sources.feed_folder import Feed
from tallyhouse.sources.warehouse import WriteTransaction
from tallyhouse.tables import LINEAGE_COLUMNS, QUARANTINE, to_ddl


def quarantine_new_rejects(draft: WriteTransaction, rejected: DataFrame) -> None:
    """Append only the rejects that are not already quarantined, so reruns are idempotent."""
    join_keys = ["feed", *LINEAGE_COLUMNS]
    new_rejects = join_summary(
        rejected, draft.read(QUARANTINE).select(join_keys), join_keys, "anti"
    )
    if not draft.holds(QUARANTINE) or not new_rejects.isEmpty():
        draft.append(QUARANTINE, new_rejects)


def restore_quarantined_records(quarantine: DataFrame, feed: Feed) -> DataFrame:
    """Restore a feed's rejected raw records from the JSON in the ``detail`` column."""
    schema = to_ddl(dict.fromkeys(feed.layout.paths, "string"))
    records = quarantine.filter(f"feed = '{feed.name}' AND pos IS NOT NULL")
    return records.withColumn("fields", from_json("detail", schema)).select(
        *LINEAGE_COLUMNS, "fields.*"
    )
