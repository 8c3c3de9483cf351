"""Incremental pipeline: new sales, rep changes and quarantined sales, updating facts after each."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.plans import fact_tables
from tallyhouse.plans.batch_load import load_new_files, release_quarantined
from tallyhouse.plans.rep_changes import apply_rep_changes
from tallyhouse.sources.warehouse import Edition, Warehouse


def run_update_cycle(
    warehouse: Warehouse,
    fact_warehouse: Warehouse,
    raw_txns: DataFrame,
    raw_reps: DataFrame,
) -> Edition:
    """Load transactions, apply rep changes, release quarantined sales, and return the facts.

    After each step the facts match a full rebuild. The cycle is idempotent: an interrupted run can
    be retried, and a run whose inputs were all applied before changes nothing.
    """
    load_new_files(warehouse, raw_txns)
    fact_tables.update(warehouse.latest(), fact_warehouse)
    with warehouse.edit() as draft:
        apply_rep_changes(draft, raw_reps)
    fact_tables.update(warehouse.latest(), fact_warehouse)
    release_quarantined(warehouse)
    return fact_tables.update(warehouse.latest(), fact_warehouse)
