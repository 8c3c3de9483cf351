"""The landing folder for incoming XML feed files.

The two feeds may share the folder or use the subfolders ``reps`` and ``txns``. File names are
used as is, except in a folder marked as restored from an archive, where they are percent-decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from tallyhouse.session import use_default_settings
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.sources.task_files import TaskFolder
from tallyhouse.sources.xml_files import XmlFiles, list_files
from tallyhouse.sources.xml_records import RecordLayout

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RESTORED = "_restored"
# Characters that are invalid in file names, and percent signs that would be mistaken for escapes.
_ESCAPE_PATTERN = r"[/:\x00]|%(?=2F|3A|00|25)"
# Spark sends Python 10,000 rows per Arrow batch by default, so this slice size gives 5 MB batches.
_SLICE_BYTES = 512


@dataclass(frozen=True)
class Feed:
    """A feed definition: its file name pattern (``*`` is a wildcard) and its record layout."""

    name: str
    pattern: str
    layout: RecordLayout

    def matches(self, name_column: str) -> Column:
        """Test a column of file names against the pattern."""
        return col(name_column).rlike(
            f"^{'.*'.join(map(re.escape, self.pattern.split('*')))}$"
        )


REP_FEED = Feed(
    "reps",
    "*Reps*.xml*",
    RecordLayout(
        "rep",
        {
            "rid": "@rID",
            "first_name": "name/first",
            "last_name": "name/sur",
            "territory": "territory",
            "commission": "commission",
        },
    ),
)

TXN_FEED = Feed(
    "txns",
    "*SalesTxn*.xml*",
    RecordLayout(
        "txn",
        {
            "txn_ref": "@txnID",
            "rep_ref": "@repID",
            "customer": "customer",
            "country": "country",
            "sale_date": "sale/date",
            "product": "sale/product",
            "qty": "sale/qty",
            "amount": "sale/total",
            "currency": "sale/total/@currency",
        },
    ),
)


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager:
    """Limit listing parallelism so a file stream does not launch one task per new file."""
    parallelism = spark.sparkContext.defaultParallelism
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return use_default_settings(spark, {config_key: parallelism})


def _slice_file_bodies(archive: DataFrame) -> DataFrame:
    """Split each body into consecutive rows of ``file_name``, ``slices`` (count) and ``slice``."""
    offsets_expr = f"sequence(1, greatest(length(content), 1), {_SLICE_BYTES})"
    slices_expr = (
        f"transform({offsets_expr}, start -> substring(content, start, {_SLICE_BYTES}))"
    )
    # Bind the body to a lambda variable; a binary column would be copied in full for each slice.
    parts_expr = f"transform(array(binary(body)), content -> {slices_expr})[0]"
    return (
        archive.selectExpr("file_name", f"{parts_expr} AS parts")
        .selectExpr("file_name", "size(parts) AS slices", "parts")
        .selectExpr("file_name", "slices", "explode_outer(parts) AS slice")
    )


class FeedFolder:
    """Lists, reads and streams the files in a landing folder.

    Each task reads at most about ``piece_bytes`` of a file at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, piece_bytes: int = 8 << 20):
        self.spark = spark
        self._root = SharedPath(spark, folder)
        self.folder = str(self._root)
        self.piece_bytes = piece_bytes
        if not self._root.exists():
            raise FileNotFoundError(f"there is no feed folder {self.folder}")
        self._restored = (self._root / _RESTORED).exists()

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> FeedFolder:
        """Create an empty folder in the shared scratch space for restoring archived files."""
        root = SharedPath(spark, new_scratch_path(spark, "feed"))
        (root / _RESTORED).make_folder()
        return cls(spark, str(root))

    def listing(self, feed: Feed) -> DataFrame:
        """Materialize the feed folder's full listing (``file_name``, ``stored_name``, ``length``)."""
        return materialize(self._named(list_files(self.spark, self._location(feed))))

    def files(self, feed: Feed) -> DataFrame:
        """List the files whose names match the feed's pattern, without opening them."""
        return self.listing(feed).filter(feed.matches("file_name"))

    def parse(self, feed: Feed, files: DataFrame | None = None) -> DataFrame:
        """Parse ``files``, or all of the feed's files by default; see ``XmlFiles.parse``."""
        return self._xml(feed, self.files(feed) if files is None else files).parse()

    def parse_first(self, feed: Feed) -> DataFrame:
        """Parse the feed's first file in bytewise name order, without opening the others."""
        return self.parse(feed, self.files(feed).orderBy("file_name").limit(1))

    def salvage(self, feed: Feed) -> DataFrame:
        """Parse the feed's malformed files record by record; see ``XmlFiles.salvage``."""
        files = self.files(feed)
        malformed = self.parse(feed, files).filter("problem IS NOT NULL")
        return self._xml(
            feed, materialize(files.join(malformed, "file_name", "semi"))
        ).salvage()

    def watch(self, feed: Feed, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame with one listing row per new feed file."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            pathGlobFilter=feed.pattern, maxFilesPerTrigger=files_per_batch
        )
        # The default maxFileAge would skip files more than a week older than the newest one.
        file_stream = reader.load(self._location(feed), maxFileAge="36500d")
        stored_name_expr = "substring_index(path, '/', -1) AS stored_name"
        return self._named(file_stream.selectExpr(stored_name_expr, "length"))

    def unwatchable_files(self, feed: Feed) -> DataFrame:
        """List the files that ``watch`` may skip.

        Spark skips empty and hidden files, as well as non-ASCII names under an ASCII locale.
        """
        has_ignored_name = col("stored_name").rlike(r"^[._]|_COPYING_$|[^ -~]")
        return self.files(feed).filter((col("length") == 0) | has_ignored_name)

    def restore(self, feed: Feed, archive: DataFrame) -> None:
        """Write archived files (``file_name``, ``body``) into the feed's subfolder, in parallel.

        Bodies are sent to Python in slices, so a worker holds a few MB regardless of file size.
        """
        if not self._restored:
            raise ValueError(
                "files can be restored only to a folder from FeedFolder.in_scratch"
            )
        (self._root / feed.name).make_folder()
        target_path = self._location(feed)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            folder = TaskFolder(target_path)
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for name, slice_count, first_slice in rows:
                stored_name = re.sub(
                    _ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", name
                )
                with folder.create(stored_name) as stream:
                    stream.write(first_slice)
                    for _, _, next_slice in islice(rows, slice_count - 1):
                        stream.write(next_slice)
            yield from ()

        result = _slice_file_bodies(archive).mapInArrow(
            write_partition, "file_name string"
        )
        result.write.format("noop").mode("append").save()

    def _location(self, feed: Feed) -> str:
        subfolder = self._root / feed.name
        return str(subfolder if subfolder.exists() else self._root)

    def _named(self, files: DataFrame) -> DataFrame:
        name = col("stored_name")
        for character in "/:\x00%" if self._restored else "":
            name = replace(name, lit(f"%{ord(character):02X}"), lit(character))
        return files.withColumn("file_name", name)

    def _xml(self, feed: Feed, files: DataFrame) -> XmlFiles:
        return XmlFiles(self._location(feed), files, feed.layout, self.piece_bytes)
