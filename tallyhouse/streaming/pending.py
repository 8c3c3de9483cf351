"""Buffer sales whose rep has not yet arrived in the rep feed.

Pending sales are stored in a table rather than in stream-stream join state. This way they can be
queried, can wait indefinitely, and don't skew onto one task when one rep has most of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import look_up
from tallyhouse.operators.records import cast_reps, cast_txns
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import WriteTransaction, Edition
from tallyhouse.streaming.sink import WarehouseSink
from tallyhouse.tables import LINEAGE_COLUMNS, REPS, Table

_PENDING_SALE_COLUMNS = {
    **LINEAGE_COLUMNS,
    "rep_id": "bigint",
    "total": "bigint",
    "arrived_at": "timestamp_ntz",
}

WAITING_SALES = Table("waiting_sales", _PENDING_SALE_COLUMNS)
RELEASED_SALES = Table("released_sales", _PENDING_SALE_COLUMNS)
DELIVERED_REPS = Table(
    "delivered_reps", {"rep_id": "bigint", "delivered_at": "timestamp_ntz"}
)


def match_pending_reps(
    raw_txns: DataFrame, raw_reps: DataFrame, sink: WarehouseSink
) -> StreamingQuery:
    """Buffer sales of unknown reps in ``WAITING_SALES`` and release them when the rep arrives."""
    sales = cast_txns(raw_txns).selectExpr(*_PENDING_SALE_COLUMNS, "true AS is_sale")
    reps = cast_reps(raw_reps).selectExpr("rep_id", "arrived_at", "false AS is_sale")

    def write_batch(write_txn: WriteTransaction, events: DataFrame) -> None:
        with_rep_id = events.filter("rep_id IS NOT NULL")
        unmatched = materialize(
            look_up(with_rep_id, write_txn.read(REPS), "rep_id", "anti")
        )
        arrivals = unmatched.filter("NOT is_sale").selectExpr(
            "rep_id", "arrived_at AS delivered_at"
        )
        deliveries = (
            write_txn.read(DELIVERED_REPS).unionByName(arrivals).groupBy("rep_id")
        )
        delivered = write_txn.replace(
            DELIVERED_REPS, deliveries.agg(F.min("delivered_at").alias("delivered_at"))
        )
        pending = write_txn.read(WAITING_SALES).unionByName(
            unmatched.filter("is_sale").select(*_PENDING_SALE_COLUMNS)
        )
        run_concurrently(
            write_txn.spark,
            lambda: write_txn.append(
                RELEASED_SALES, look_up(pending, delivered, "rep_id", "semi")
            ),
            lambda: write_txn.replace(
                WAITING_SALES, look_up(pending, delivered, "rep_id", "anti")
            ),
        )

    return sink.start(
        "pending_reps", sales.unionByName(reps, allowMissingColumns=True), write_batch
    )


def get_held_sales(snapshot: Edition) -> DataFrame:
    """Return all waiting and released sales with their ``status``.

    ``released_at`` is computed at read time, since a rep's earliest record may be the last to
    reach the stream.
    """
    columns = [*LINEAGE_COLUMNS, "rep_id", "total"]
    released = look_up(
        snapshot.read(RELEASED_SALES), snapshot.read(DELIVERED_REPS), "rep_id"
    )
    return released.selectExpr(
        *columns,
        "'released' AS status",
        "greatest(arrived_at, delivered_at) AS released_at",
    ).unionByName(
        snapshot.read(WAITING_SALES).selectExpr(*columns, "'waiting' AS status"),
        allowMissingColumns=True,
    )
