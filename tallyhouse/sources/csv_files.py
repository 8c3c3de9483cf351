"""Lossless CSV I/O with RFC 4180 quoting, untrimmed whitespace and nulls distinct from ``""``."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, partition_column: str, sort_columns: Sequence[str]
) -> None:
    """Write partitioned CSV to a new directory, with each file sorted by ``sort_columns``.

    Each task sorts and writes its own rows, so there is no shuffle and a large partition spans
    many files. Nulls are written as empty fields and empty strings as ``""``.
    """
    sorted_df = df.sortWithinPartitions(partition_column, *sort_columns)
    sorted_df.write.partitionBy(partition_column).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    # With the default nullValue Spark also reads "" as null, so use a sentinel that never matches.
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=uuid4().hex, multiLine=True, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path).select(schema.names)
