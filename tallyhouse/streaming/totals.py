"""Running totals over a stream of raw transactions. Late records are always counted.

Where possible, the target table serves as the only state: each micro-batch is aggregated
independently and merged into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.periods import quarter_index, sale_period
from tallyhouse.operators.facts import aggregate_regional_totals
from tallyhouse.operators.picking import top_per_group
from tallyhouse.operators.records import cast_txns
from tallyhouse.operators.star import with_rep
from tallyhouse.sources.warehouse import WriteTransaction
from tallyhouse.streaming.sink import WarehouseSink
from tallyhouse.tables import MONEY, REPS, Table

_PERIOD_COLUMNS = {"year": "int", "quarter": "string"}

PRODUCT_TOTALS = Table(
    "product_totals",
    {
        "product_name": "string",
        **_PERIOD_COLUMNS,
        "region": "string",
        "total_sales": MONEY,
        "total_units": "bigint",
    },
    partition="year",
)

LEADERBOARD = Table(
    "leaderboard",
    {
        **_PERIOD_COLUMNS,
        "rep_id": "bigint",
        "rep_name": "string",
        "total_sales": MONEY,
        "sales_rank": "int",
    },
)

REP_QUARTERS = Table(
    "rep_quarters",
    {"period": "int", **_PERIOD_COLUMNS, "rep_id": "bigint", "total_sales": "bigint"},
    partition="period",
)
_LEADERBOARD_REPS = Table("leaderboard_reps", REPS.columns)

_COUNTERS = ("records", "undated", "stale", "without_total", "unknown_rep")
FEED_DAYS = Table(
    "feed_days", {"arrival_day": "date", **dict.fromkeys(_COUNTERS, "bigint")}
)


def _sum_measures(df: DataFrame, *measures: str) -> DataFrame:
    group_keys = [name for name in df.columns if name not in measures]
    return df.groupBy(*group_keys).agg(*(F.sum(name).alias(name) for name in measures))


def keep_product_totals(raw: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Maintain ``PRODUCT_TOTALS``: sales and units per product name, quarter and rep territory."""

    def write_batch(write_txn: WriteTransaction, batch_df: DataFrame) -> None:
        valid_df = cast_txns(batch_df).filter("product IS NOT NULL")
        totals_df = aggregate_regional_totals(valid_df, write_txn.read(REPS), "product")
        write_txn.merge(
            PRODUCT_TOTALS,
            totals_df.withColumnRenamed("product", "product_name"),
            lambda df: _sum_measures(df, "total_sales", "total_units"),
        )

    return sink.start(PRODUCT_TOTALS.name, raw, write_batch)


def keep_leaderboard(raw: DataFrame, sink: WarehouseSink, n: int = 5) -> StreamingQuery:
    """Maintain ``LEADERBOARD``: the top ``n`` reps by sales per quarter, including ties.

    Product returns can lower a rep's rank, so ``REP_QUARTERS`` stores totals for every rep. A
    batch re-ranks only the quarters it updates, or all quarters if the reps table has changed.
    """

    def write_batch(write_txn: WriteTransaction, batch_df: DataFrame) -> None:
        valid_df = cast_txns(batch_df).dropna(subset=["rep_id", "sale_date", "total"])
        period = quarter_index("sale_date").alias("period")
        by_rep_quarter = valid_df.groupBy(period, *sale_period(), "rep_id")
        totals_df = by_rep_quarter.agg(F.sum("total").alias("total_sales"))
        affected_df = write_txn.merge(
            REP_QUARTERS, totals_df, lambda df: _sum_measures(df, "total_sales")
        )
        if write_txn.folders(_LEADERBOARD_REPS) != write_txn.folders(REPS):
            write_txn.share(_LEADERBOARD_REPS, *write_txn.folders(REPS))
            affected_df = write_txn.read(REP_QUARTERS)

        enriched_df = with_rep(affected_df, write_txn.read(REPS))
        top_df = top_per_group(
            enriched_df, list(_PERIOD_COLUMNS), desc("total_sales"), n, "sales_rank"
        )
        affected_periods_df = affected_df.select(*_PERIOD_COLUMNS).distinct()
        unchanged_df = write_txn.read(LEADERBOARD).join(
            affected_periods_df, list(_PERIOD_COLUMNS), "anti"
        )
        write_txn.replace(
            LEADERBOARD, unchanged_df.unionByName(top_df.select(*LEADERBOARD.columns))
        )

    return sink.start(LEADERBOARD.name, raw, write_batch)


def monitor_feed(
    raw: DataFrame, sink: WarehouseSink, stale_days: int = 30
) -> StreamingQuery:
    """Maintain ``FEED_DAYS``: record counts and data quality metrics per arrival date."""

    def write_batch(write_txn: WriteTransaction, batch_df: DataFrame) -> None:
        txns_df = cast_txns(batch_df).selectExpr("*", "date(arrived_at) AS arrival_day")
        rep_counts_df = txns_df.groupBy("arrival_day", "rep_id").agg(
            expr("count(*) AS records"),
            expr("count_if(sale_date IS NULL) AS undated"),
            expr(f"count_if(datediff(arrival_day, sale_date) > {stale_days}) AS stale"),
            expr("count_if(total IS NULL) AS without_total"),
        )
        known_reps_df = write_txn.read(REPS).selectExpr("rep_id", "true AS known")
        metrics_df = rep_counts_df.join(known_reps_df, "rep_id", "left").withColumn(
            "unknown_rep", expr("if(rep_id IS NULL OR known, 0, records)")
        )
        combined_df = write_txn.read(FEED_DAYS).unionByName(
            metrics_df.select(*FEED_DAYS.columns)
        )
        write_txn.replace(FEED_DAYS, _sum_measures(combined_df, *_COUNTERS))

    return sink.start(FEED_DAYS.name, raw, write_batch)
