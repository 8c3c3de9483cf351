"""Tests for restoring and listing feed files. All file names and contents are synthetic."""

import tracemalloc
from pathlib import Path

from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.session import overridden_settings
from tallyhouse.sources.feed_folder import TXN_FEED, FeedFolder
from tallyhouse.sources.task_files import TaskFolder
from tests.support import write_files


def read_restored_files(folder):
    feed_dir = Path(folder.folder.removeprefix("file:"), TXN_FEED.name)
    return {file.name: file.read_bytes() for file in feed_dir.iterdir()}


def test_restore_streams_large_files_in_bounded_arrow_batches(spark, monkeypatch):
    original_map_in_arrow = DataFrame.mapInArrow
    bytes_received = spark.sparkContext.accumulator(0)

    def track_batch_size(batch):
        assert batch.nbytes < 8 << 20
        bytes_received.add(batch.nbytes)
        return batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(track_batch_size, batches)), schema
        )

    monkeypatch.setattr(DataFrame, "mapInArrow", map_in_arrow_spy)
    folder = FeedFolder.in_scratch(spark)
    body_expr = "repeat(concat('<txn/>', id), 3000000) AS body"
    folder.restore(
        TXN_FEED,
        spark.range(0, 2, 1, 1).selectExpr("string(id) AS file_name", body_expr),
    )
    assert bytes_received.value >= 42_000_000
    assert read_restored_files(folder) == {
        str(n): b"<txn/>%d" % n * 3_000_000 for n in range(2)
    }


def test_restore_preserves_bytes_and_overwrites_existing_files(spark):
    text = "".join(map(str, range(2000)))
    files = [(f"a{size}", text[:size]) for size in (0, 1, 511, 512, 513, 1024, 5000)]
    files += [("wide", "a薬😀\0\r\n" * 700), ("twice", text), ("twice", text)]
    folder = FeedFolder.in_scratch(spark)
    schema = "file_name string, body string"
    folder.restore(
        TXN_FEED, spark.createDataFrame([("a0", text), ("a1", text)], schema)
    )
    with overridden_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    ):
        folder.restore(TXN_FEED, spark.createDataFrame(files, schema).coalesce(1))
    assert read_restored_files(folder) == {name: body.encode() for name, body in files}


def test_file_listing_uses_bounded_memory(tmp_path):
    write_files(tmp_path, {f"SalesTxn-{n}.xml": "a" for n in range(3000)})
    folder = TaskFolder(f"file:{tmp_path}")
    tracemalloc.start()
    try:
        total_size = sum(size for _, size in folder.files())
        _, peak_memory = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total_size == 3000 and peak_memory < 100_000


def test_file_listing_skips_only_directories_and_broken_symlinks(tmp_path):
    write_files(tmp_path, {"empty": "", ".hidden": "a", "薬 %41": "abc"})
    write_files(tmp_path / "subfolder", {"inner": "a"})
    for name, target in {
        "linked": ".hidden",
        "dangling": "gone",
        "loop": "loop",
    }.items():
        (tmp_path / name).symlink_to(target)
    expected = [(".hidden", 1), ("empty", 0), ("linked", 1), ("薬 %41", 3)]
    assert sorted(TaskFolder(f"file:{tmp_path}").files()) == expected
