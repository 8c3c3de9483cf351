"""Distributed reading of XML files of any size.

Files are read as splits, which are distributed evenly across tasks. A small file is one split.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tallyhouse.session import pickle_module_by_value
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.task_files import TaskFolder
from tallyhouse.sources.xml_pieces import (
    StrictReader,
    FileSplit,
    SalvageReader,
    read_segment,
)
from tallyhouse.sources.xml_records import RecordLayout
from tallyhouse.tables import to_ddl

pickle_module_by_value(__name__)

ReaderType = type[StrictReader] | type[SalvageReader]

_BATCH_ROWS = 10_000
_TASK_BYTES = 128 << 20
_MIN_TASK_BYTES = 512 << 10
_FILE_OPEN_COST_BYTES = 2048
_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_RANGE_COLUMNS = {
    "file_name": "string",
    "stored_name": "string",
    "start": "bigint",
    "end": "bigint",
}
_SPLIT_COLUMNS = {
    **_RANGE_COLUMNS,
    "opening": "binary",
    "closing": "binary",
    "problem": "string",
}


def _arrow_schema(columns: Mapping[str, str]) -> pa.Schema:
    return pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())


def _flat_map(
    df: DataFrame,
    path: str,
    func: Callable[..., Iterable[tuple]],
    columns: Mapping[str, str],
) -> DataFrame:
    """Call ``func`` with the folder and each row's values, and flatten the resulting rows."""
    schema = _arrow_schema(columns)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(path)
        input_rows = (row.values() for batch in batches for row in batch.to_pylist())
        output_rows = (row for values in input_rows for row in func(folder, *values))
        while batch_rows := list(islice(output_rows, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=schema)

    return df.mapInArrow(map_batches, to_ddl(columns))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's files in a single Spark task, returning ``stored_name`` and ``length``."""
    columns = {"stored_name": "string", "length": "bigint"}
    return _flat_map(
        spark.range(0, 1, 1, 1), folder, lambda source, _: source.files(), columns
    )


def _scan_segment(
    reading: ReaderType,
    layout: RecordLayout,
    width: int,
    folder: TaskFolder,
    *names_and_offset,
) -> Iterator[tuple]:
    file_name, stored_name, offset = names_and_offset
    with folder.open(stored_name) as file:
        if segment := read_segment(file, layout, offset, width):
            start, end, markup = segment
            yield file_name, stored_name, start, end, json.dumps(reading.survey(markup))


def _plan_splits(
    reading: ReaderType, layout: RecordLayout, summaries: pa.Table
) -> pa.Table:
    rows = summaries.sort_by("start").to_pylist()
    segments = [(row["start"], row["end"], json.loads(row["survey"])) for row in rows]
    splits = [rows[0] | asdict(split) for split in reading.pieces(layout, segments)]
    return pa.Table.from_pylist(splits, _arrow_schema(_SPLIT_COLUMNS))


def _read_split(
    reading: ReaderType, layout: RecordLayout, folder: TaskFolder, *row
) -> Iterator[tuple]:
    file_name, stored_name, split = *row[:2], FileSplit(*row[2:])
    with folder.open(stored_name) as file:
        is_whole_file = split.start == 0 and split.end >= file.size()
        split_key = file_name, None if is_whole_file else split.start
        yield from (split_key + record for record in reading.rows(layout, file, split))


@dataclass(frozen=True)
class XmlFiles:
    """A folder's files, as materialized rows of ``file_name``, ``stored_name`` and ``length``."""

    folder: str
    files: DataFrame
    layout: RecordLayout
    piece_bytes: int

    def parse(self) -> DataFrame:
        """Return ``file_name``, ``pos`` (1-based), the layout's columns and ``problem``.

        A malformed file produces a single row with only its name and the first error found.
        """
        return self._read(StrictReader)

    def salvage(self) -> DataFrame:
        """Parse each record independently, returning the same schema as ``parse``.

        A malformed record keeps its position and has only a ``problem``; no repair is attempted.
        """
        return self._read(SalvageReader)

    def _read(self, reading: ReaderType) -> DataFrame:
        size_expr = f"zeroifnull(sum(length + {_FILE_OPEN_COST_BYTES}))"
        [(size, max_length)] = self.files.selectExpr(
            size_expr, "zeroifnull(max(length))"
        ).collect()
        cores = self.files.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(size // _TASK_BYTES, min(size // _MIN_TASK_BYTES, cores), 1)

        splits_df = self.files.filter(col("length") <= self.piece_bytes).selectExpr(
            "file_name", "stored_name", "0L", "length", "X''", "X''", "string(NULL)"
        )
        if has_large_files := max_length > self.piece_bytes:
            splits_df = splits_df.union(self._cut(reading, num_tasks))
        string_columns = dict.fromkeys([*self.layout.paths, "problem"], "string")
        columns = {
            "file_name": "string",
            "piece": "bigint",
            "pos": "bigint",
            **string_columns,
        }
        repartitioned_df = splits_df.toDF(*_SPLIT_COLUMNS).repartition(num_tasks)
        read = partial(_read_split, reading, self.layout)
        records_df = materialize(
            _flat_map(repartitioned_df, self.folder, read, columns)
        )
        return (_reassemble_splits(records_df) if has_large_files else records_df).drop(
            "piece"
        )

    def _cut(self, reading: ReaderType, num_tasks: int) -> DataFrame:
        """Return the splits of files larger than ``piece_bytes``."""
        layout = self.layout
        offsets = f"explode(sequence(0, length - 1, {self.piece_bytes}))"
        large_files_df = self.files.filter(col("length") > self.piece_bytes)
        summaries_df = _flat_map(
            large_files_df.selectExpr("file_name", "stored_name", offsets).repartition(
                num_tasks
            ),
            self.folder,
            partial(_scan_segment, reading, layout, self.piece_bytes),
            {**_RANGE_COLUMNS, "survey": "string"},
        )
        by_file = summaries_df.groupBy("file_name")
        return by_file.applyInArrow(
            lambda rows: _plan_splits(reading, layout, rows), to_ddl(_SPLIT_COLUMNS)
        )


def _reassemble_splits(df: DataFrame) -> DataFrame:
    """Renumber records across splits. A file with a malformed split keeps only its first error."""
    split_records_df = df.filter("piece IS NOT NULL")
    counts_df = split_records_df.groupBy("file_name", "piece").agg(
        count("pos").alias("records"), expr("any(pos IS NULL) AS malformed")
    )
    split_stats_df = counts_df.selectExpr(
        "file_name",
        "piece",
        "sum(records) OVER (PARTITION BY file_name ORDER BY piece) - records AS earlier",
        "min(if(malformed, piece, NULL)) OVER (PARTITION BY file_name) AS first_malformed",
    )
    renumbered_df = (
        split_records_df.join(materialize(split_stats_df), ["file_name", "piece"])
        .filter("first_malformed IS NULL OR piece = first_malformed")
        .withColumn("pos", expr("earlier + pos"))
    )
    return df.filter("piece IS NULL").union(renumbered_df.select(df.columns))
