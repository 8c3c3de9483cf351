"""Roll back files that were loaded into a warehouse by mistake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tallyhouse.functions.periods import sale_period
from tallyhouse.operators.facts import union_facts
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.star import with_rep
from tallyhouse.plans import fact_tables
from tallyhouse.plans.ledger import (
    get_completed_files,
    get_ledger_table,
    build_completed_file_entries,
)
from tallyhouse.sources.feed_folder import TXN_FEED
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Edition, Warehouse
from tallyhouse.tables import PRODUCT_FACTS, QUARANTINE, REP_FACTS, REPS, SALES, Table

BACKED_OUT_SALES = Table("backed_out_sales", {**SALES.columns, **SALES.lineage})

_FACT_KEYS = ["fact_table", "member_id", "year", "quarter", "region"]


def back_out_files(
    warehouse: Warehouse, fact_warehouse: Warehouse, files: DataFrame
) -> Edition:
    """Delete the sales and quarantined records of each ``file_name``, and return corrected facts.

    Deleted sales are archived in ``BACKED_OUT_SALES``. Other sales keep their keys, deleted keys
    are never reused, and the files are marked as completed so that later loads skip them. If the
    job fails before the facts are corrected, a rerun completes the correction.
    """
    fact_warehouse.latest().require(*fact_tables.FACT_TABLES)
    with warehouse.edit() as draft:
        before = warehouse.latest().require(SALES)
        file_names = materialize(files.select("file_name").distinct())
        if not (removed_sales := draft.delete(SALES, file_names)).isEmpty():
            draft.append(BACKED_OUT_SALES, removed_sales)
        draft.delete(QUARANTINE, file_names.withColumn("feed", lit(TXN_FEED.name)))
        if not (
            pending_files := file_names.join(
                get_completed_files(draft, SALES), "file_name", "anti"
            )
        ).isEmpty():
            draft.append(
                get_ledger_table(SALES),
                build_completed_file_entries(
                    pending_files, records=file_names.limit(0)
                ),
            )
    backed_out = draft.read_except(BACKED_OUT_SALES, before.folders(BACKED_OUT_SALES))
    if backed_out is not None:
        fact_tables.subtract(backed_out, before, draft, fact_warehouse)
    return fact_tables.update(warehouse.latest(), fact_warehouse)


def get_fact_corrections(
    snapshot: Edition, facts_before: Edition, facts_after: Edition
) -> DataFrame:
    """Return the fact rows affected by backed-out sales, with their old and new values."""
    removed_sales = with_rep(
        snapshot.read(BACKED_OUT_SALES), snapshot.read(REPS), detail=True
    )
    stacked_fact_keys = expr(
        f"""stack(2, '{PRODUCT_FACTS.name}', pdt_id, region, '{REP_FACTS.name}', rep_id, NULL)
            AS (fact_table, member_id, region)"""
    )
    removed_counts = (
        removed_sales.select("txn_id", *sale_period(), stacked_fact_keys)
        .groupBy(_FACT_KEYS)
        .agg(
            count("*").alias("removed_sales"),
            F.min("txn_id").alias("first_removed_txn_id"),
        )
    )
    old_facts, new_facts = (
        union_facts(*map(x.read, fact_tables.FACT_TABLES))
        for x in (facts_before, facts_after)
    )
    affected = join_summary(
        removed_counts,
        old_facts.selectExpr(*_FACT_KEYS, "amount AS amount_before"),
        _FACT_KEYS,
    )
    return join_summary(affected, new_facts.drop("member_name"), _FACT_KEYS, "left")
