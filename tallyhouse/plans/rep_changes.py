"""Rep change processing: dimension upserts, territory history and point-in-time sales attribution.

Each record holds a rep's full state. Records are ordered by arrival, then file name, then position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, last

from tallyhouse.functions.money import money_sum
from tallyhouse.functions.periods import sale_period
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.picking import latest_per_key
from tallyhouse.operators.records import validate_rep_changes, cast_reps
from tallyhouse.plans.quarantine import quarantine_new_rejects
from tallyhouse.quality.keys import require_no_violations, find_primary_key_violations
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import WriteTransaction
from tallyhouse.tables import LINEAGE_COLUMNS, REPS, Table

TERRITORY_HISTORY = Table(
    "territory_history",
    {
        "rep_id": "bigint",
        "version": "int",
        "territory": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
)


def replace_reps(draft: WriteTransaction, reps: DataFrame) -> None:
    """Replace the reps table, failing the transaction if any ``rep_id`` is null or duplicated."""
    written = draft.replace(REPS, reps)
    require_no_violations(
        find_primary_key_violations(written, REPS.key), "rep ids are null or repeated"
    )


def apply_rep_changes(draft: WriteTransaction, raw: DataFrame) -> None:
    """Upsert raw rep records, and quarantine those without a valid id. Reps are never deleted.

    Each rep row stores the lineage of its source record, so an older record that is applied late
    or replayed has no effect.
    """
    accepted, rejected = validate_rep_changes(raw)
    incoming = cast_reps(accepted).withColumnRenamed("arrived_at", "as_of")
    stored = draft.read(REPS, lineage=True)
    versions = stored.unionByName(incoming.select(stored.columns))
    run_concurrently(
        draft.spark,
        lambda: replace_reps(
            draft, latest_per_key(versions, [REPS.key], list(REPS.lineage))
        ),
        lambda: quarantine_new_rejects(draft, rejected),
    )


def diff_reps(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each rep in ``after`` as ``inserted``, ``updated`` or ``kept``."""
    row_struct = f"struct({', '.join(REPS.columns)})"
    joined = after.join(
        before.selectExpr("rep_id", f"{row_struct} AS before"), "rep_id", "left"
    )
    return joined.selectExpr(
        *REPS.columns,
        f"""CASE WHEN before IS NULL THEN 'inserted' WHEN before = {row_struct} THEN 'kept'
                 ELSE 'updated' END AS change""",
    )


def _with_lag_or_lead(numbered: DataFrame, offset: int, column: str) -> DataFrame:
    """Add ``neighbour``, a struct of ``column`` from the same rep's row at the given ``offset``.

    This is ``lag`` or ``lead`` as a self-join on row numbers, so no task holds all of a rep's rows.
    """
    shifted = numbered.selectExpr(
        "rep_id", f"n - {offset} AS n", f"struct({column}) AS neighbour"
    )
    return numbered.join(shifted, ["rep_id", "n"], "left")


def build_territory_history(reps: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each rep's SCD Type 2 territory history from stored reps and typed changes.

    Periods have no gaps or overlaps. The stored state has a null ``valid_from`` and the last
    period a null ``valid_to``.
    """
    incoming = changes.filter("rep_id IS NOT NULL").selectExpr(
        "rep_id", "arrived_at AS valid_from", "territory", *LINEAGE_COLUMNS
    )
    deduplicated = latest_per_key(
        incoming, ["rep_id", "valid_from"], list(LINEAGE_COLUMNS)
    ).drop(*LINEAGE_COLUMNS)
    states = deduplicated.unionByName(
        reps.select("rep_id", "territory"), allowMissingColumns=True
    )

    sort_keys = ["rep_id", "valid_from"]
    territory_changes = _with_lag_or_lead(
        number_rows(states, sort_keys, "n"), -1, "territory"
    ).filter("neighbour IS NULL OR NOT territory <=> neighbour.territory")
    periods = number_rows(territory_changes.select(states.columns), sort_keys, "n")
    first_row_numbers = periods.groupBy("rep_id").agg(F.min("n").alias("first"))
    return join_summary(
        _with_lag_or_lead(periods, 1, "valid_from"), first_row_numbers, ["rep_id"]
    ).selectExpr(
        "rep_id",
        "int(n - first + 1) AS version",
        "territory",
        "valid_from",
        "neighbour.valid_from AS valid_to",
    )


def sales_by_territory_as_of(
    txns: DataFrame, reps: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate typed transactions by quarter and by the rep's territory as of the sale date.

    Sales and changes are both reduced to one row per rep and day before the union, so each window
    partition is bounded by the number of days, regardless of skew.
    """
    daily_sales = txns.groupBy("rep_id", "sale_date").agg(
        count("*").alias("sales"),
        F.sum("total").alias("total"),
        F.sum("quantity").alias("quantity"),
    )
    # The struct distinguishes a null territory from a missing territory assignment.
    territory_struct = "struct(territory) AS posting"
    incoming = changes.selectExpr(
        "rep_id",
        "date(arrived_at) AS sale_date",
        territory_struct,
        "arrived_at",
        *LINEAGE_COLUMNS,
    )
    daily_changes = latest_per_key(
        incoming, ["rep_id", "sale_date"], ["arrived_at", *LINEAGE_COLUMNS]
    )
    timeline = (
        daily_sales.filter("rep_id IS NOT NULL AND sale_date IS NOT NULL")
        .unionByName(
            daily_changes.select("rep_id", "sale_date", "posting"),
            allowMissingColumns=True,
        )
        .unionByName(
            reps.selectExpr("rep_id", territory_struct), allowMissingColumns=True
        )
    )
    # Nulls sort first, so the stored rep precedes all dates and a day's change precedes its sales.
    rep_window = Window.partitionBy("rep_id").orderBy("sale_date", "sales")
    return (
        timeline.withColumn(
            "posting", last("posting", ignorenulls=True).over(rep_window)
        )
        .filter("sales IS NOT NULL AND posting IS NOT NULL")
        .groupBy(expr("posting.territory AS region"), *sale_period())
        .agg(
            F.sum("sales").alias("sales"),
            money_sum("total").alias("total_sales"),
            F.sum("quantity").alias("total_units"),
        )
    )
