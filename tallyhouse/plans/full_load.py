"""Full load: overwrite a warehouse's four tables with the contents of a feed folder.

The reps come from the first rep file by name and the sales from all transaction files. The load is
deterministic: the same folder always produces the same tables, including surrogate keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.records import (
    REJECTION_REASONS,
    validate_files,
    validate_rep_file,
    validate_txns,
    cast_reps,
)
from tallyhouse.plans.batch_load import append_sales
from tallyhouse.plans.ledger import get_ledger_table, build_completed_file_entries
from tallyhouse.plans.quarantine import quarantine_new_rejects
from tallyhouse.plans.rep_changes import replace_reps
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feed_folder import REP_FEED, TXN_FEED, Feed, FeedFolder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import WriteTransaction, Edition, Warehouse
from tallyhouse.tables import (
    CUSTOMER_KEY_MAP,
    CUSTOMERS,
    LINEAGE_COLUMNS,
    PRODUCTS,
    QUARANTINE,
    SALES,
    Table,
)

LOAD_CHECKS = Table(
    "load_checks",
    {"check_name": "string", "violations": "bigint", "published": "boolean"},
)


@dataclass(frozen=True)
class ValidatedFeeds:
    """The result of validating a feed folder."""

    reps: DataFrame
    """The typed reps."""
    files: DataFrame
    """The ledger entries of the well-formed transaction files."""
    accepted: DataFrame
    """The typed transactions from those files that passed validation."""
    refused: DataFrame
    """A quarantine row for each rejected file and record of either feed."""


def read_reps(folder: FeedFolder) -> tuple[DataFrame, DataFrame]:
    """Return the typed reps from the first rep file, and quarantine rows for any rejects."""
    raw, malformed = validate_files(folder.parse_first(REP_FEED), REP_FEED)
    accepted, rejected = validate_rep_file(raw)
    return materialize(cast_reps(accepted)), malformed.unionByName(rejected)


def read_validated_feeds(folder: FeedFolder) -> ValidatedFeeds:
    """Parse and validate both feeds."""

    def read_txns() -> tuple[DataFrame, DataFrame, DataFrame]:
        files = folder.files(TXN_FEED)
        return files, *validate_files(folder.parse(TXN_FEED, files), TXN_FEED)

    (reps, rejected_reps), (files, raw_txns, malformed) = run_concurrently(
        folder.spark, lambda: read_reps(folder), read_txns
    )
    accepted, rejected_txns = validate_txns(raw_txns, reps)
    rejected = rejected_reps.unionByName(malformed).unionByName(rejected_txns)
    valid_files = files.join(malformed, "file_name", "anti")
    return ValidatedFeeds(
        reps, build_completed_file_entries(valid_files, raw_txns), accepted, rejected
    )


def _replace_tables(draft: WriteTransaction, feeds: ValidatedFeeds) -> None:
    draft.clear(PRODUCTS, CUSTOMERS, CUSTOMER_KEY_MAP, SALES)
    run_concurrently(
        draft.spark,
        lambda: append_sales(draft, feeds.accepted, feeds.reps),
        lambda: replace_reps(draft, feeds.reps),
        lambda: draft.replace(QUARANTINE, feeds.refused),
        lambda: draft.replace(get_ledger_table(SALES), feeds.files),
    )


def load_feed(spark: SparkSession, feed_folder: str, warehouse_folder: str) -> Edition:
    """Load all valid records, and quarantine the rest with a rejection reason."""
    warehouse = Warehouse(spark, warehouse_folder)
    with warehouse.edit() as draft:
        _replace_tables(draft, read_validated_feeds(FeedFolder(spark, feed_folder)))
    return warehouse.latest()


def load_feed_strictly(
    spark: SparkSession, feed_folder: str, warehouse_folder: str
) -> Edition:
    """Load only if nothing is rejected. The outcome is always recorded in ``LOAD_CHECKS``."""
    warehouse = Warehouse(spark, warehouse_folder)
    with warehouse.edit() as draft:
        feeds = read_validated_feeds(FeedFolder(spark, feed_folder))
        counts = feeds.refused.selectExpr(
            "count(*) = 0 AS published",
            *(
                f"count_if(reason = '{reason}') AS {reason}"
                for reason in REJECTION_REASONS
            ),
        )
        checks = counts.unpivot(
            "published", list(REJECTION_REASONS), "check_name", "violations"
        )
        if draft.replace(LOAD_CHECKS, checks).first().published:
            _replace_tables(draft, feeds)
    return warehouse.latest()


def get_staging_table(feed: Feed) -> Table:
    """Return the staging table for a feed's raw records."""
    return Table(
        f"raw_{feed.name}",
        {**LINEAGE_COLUMNS, **dict.fromkeys(feed.layout.paths, "string")},
    )


def stage_feed(folder: FeedFolder, feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Stage and return the raw records from all of a feed's files, quarantining malformed files."""
    with warehouse.edit() as draft:
        raw, malformed = validate_files(folder.parse(feed), feed)
        run_concurrently(
            draft.spark,
            lambda: draft.replace(get_staging_table(feed), raw),
            lambda: quarantine_new_rejects(draft, malformed),
        )
    return warehouse.read(get_staging_table(feed))


def preview_load(folder: FeedFolder) -> DataFrame:
    """List every file with its status and load order in a full load, without opening any."""
    reps, txns = (
        folder.listing(feed).withColumns(
            {"feed": lit(feed.name), "matches": feed.matches("file_name")}
        )
        for feed in (REP_FEED, TXN_FEED)
    )
    # Sort matching transaction files first so that their row numbers are their load order.
    order = [desc("matches"), desc("feed"), "file_name"]
    files = number_rows(reps.unionByName(txns), order, "n")
    first_rep_file = (
        files.filter(f"feed = '{REP_FEED.name}'").select(F.min("n")).scalar()
    )
    load_order = when(col("feed") == TXN_FEED.name, col("n")).when(
        col("n") == first_rep_file, 1
    )
    return files.withColumn("load_order", when(col("matches"), load_order)).selectExpr(
        "feed",
        "file_name",
        "if(matches, if(load_order IS NULL, 'skipped', 'read'), 'ignored') AS status",
        "load_order",
        "length AS size_bytes",
    )
