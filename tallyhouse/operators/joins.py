"""Skew-tolerant joins from detail rows to their aggregates or to a dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, lit

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

# Tens of MB for rows with a few numeric columns.
_MAX_BROADCAST_ROWS = 500_000
_MIN_ROWS_PER_SALT = 250


def broadcast_if_small(summary: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast join if a narrow summary's row count allows it, else a sort-merge join."""
    return summary.hint("broadcast" if rows <= _MAX_BROADCAST_ROWS else "merge")


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a summary with one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join key only if both sides come directly from a
    shuffle and the next operator doesn't rely on its partitioning. A plain join doesn't qualify
    next to an aggregate or window on the same keys. Null-safe keys hash differently, so this join
    always qualifies.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def attach_salted(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    size: str,
    spread: str,
) -> DataFrame:
    """Join like ``join_summary``, salting hot keys to distribute their rows across tasks.

    ``summary`` should be materialized and hold each key's row count in the column ``size``. A key
    is hot if it alone exceeds the target shuffle partition size, so the broadcast list of hot keys
    is shorter than the partition count. A row's salt is a hash of the SQL expression ``spread``.
    """
    total_rows, max_key_rows = summary.agg(F.sum(size), F.max(size)).first()
    rows_per_salt = max(
        (total_rows or 0) / get_shuffle_partitions(rows.sparkSession),
        _MIN_ROWS_PER_SALT,
    )
    if (max_key_rows or 0) <= rows_per_salt:
        return join_summary(rows, summary, keys, how)

    num_salts = ceil(col(size) / rows_per_salt).alias("_salts")
    hot_keys = broadcast(
        summary.filter(col(size) > rows_per_salt).select(*keys, num_salts)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            join_summary(df, hot_keys, keys, "left")
            .withColumn("_salt", expr(salt_expr))
            .drop("_salts")
        )

    salted_rows = add_salt(rows, f"pmod(xxhash64({spread}), coalesce(_salts, 1))")
    replicated_summary = materialize(
        add_salt(summary, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    )
    return join_summary(salted_rows, replicated_summary, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def look_up(
    rows: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join detail rows to a dimension with one row per key: inner, left, semi or anti.

    A dimension within Spark's broadcast threshold uses a plain join. Otherwise, rows are counted
    by key, and hot keys (including null) are salted by partition ID. Unlike AQE, which detects
    skew from compressed sizes, this also splits a hot key whose rows are identical.
    """
    if how in ("semi", "anti"):
        dimension = dimension.select(key)
    plain_join = rows.join(dimension, key, how)
    if _is_broadcastable(dimension):
        return plain_join
    key_counts = rows.groupBy(key).agg(count("*").alias("_uses"))
    key_lookup = materialize(
        key_counts.join(dimension.withColumn("_found", lit(True)), key, "left")
    )
    joined = attach_salted(
        rows, key_lookup, [key], size="_uses", spread="spark_partition_id()"
    )
    join_filter = {"left": "true", "anti": "_found IS NULL"}.get(how, "_found")
    return joined.filter(join_filter).select(plain_join.columns)
