"""Tests for chunked XML parsing. All XML, well-formed or malformed, is synthetic."""

import pyarrow as pa
import pytest

from tallyhouse.sources.feed_folder import REP_FEED, TXN_FEED, FeedFolder
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.xml_pieces import StrictReader, read_segment
from tallyhouse.streaming.ingest import STAGED_TXNS, ingest_xml
from tallyhouse.streaming.sink import WarehouseSink
from tests.support import (
    assert_same_rows,
    rep_file,
    rep_xml,
    txn_file,
    txn_xml,
    write_files,
)

RECORDS = [txn_xml(ref=str(n), customer="Café") for n in range(1, 41)]
PLAIN = txn_file(*RECORDS)
DECOYS = txn_xml(ref="decoy") * 10

BODIES = {
    "plain": PLAIN,
    "small": "<txns><txn/></txns>",
    "other encoding": '<?xml version="1.0" encoding="ISO-8859-1"?>' + PLAIN,
    "own entity": '<!DOCTYPE txns [<!ENTITY c "Cafe">]>' + PLAIN.replace("Café", "&c;"),
    "comment": txn_file(*RECORDS[:20], f"<!-- {DECOYS} -->", *RECORDS[20:]),
    "leading comment": f"<!-- {DECOYS} -->{PLAIN}",
    "trailing comment": f"{PLAIN}<!-- {DECOYS} -->",
    "cdata": txn_file(RECORDS[0], f"<remark><![CDATA[{DECOYS}]]></remark>", RECORDS[1]),
    "groups": txn_file(f"<day>{DECOYS}</day>", f"<night>{DECOYS}</night>"),
    "no records": txn_file("<remark/>" * 500),
    "cut off": PLAIN.removesuffix("</txns>"),
    "damaged": PLAIN.replace('"33"', '"&"'),
    "two roots": PLAIN + PLAIN,
    "unclosed record": PLAIN.replace("</txn>", "", 1),
    "unclosed comment": txn_file(*RECORDS[:20], "<!--", *RECORDS[20:]),
    "instruction": txn_file(RECORDS[0], f"<?note {DECOYS} ?>", RECORDS[1]),
    "nested": txn_file(
        f"<txn>{DECOYS}</txn>", f"<día a='/>' b=\"'\" >{DECOYS}</día >", *RECORDS
    ),
    "prefixed": PLAIN.replace("<", "<s:").replace("<s:/", "</s:"),
    "wide encoding": PLAIN.encode("UTF-16"),
}


@pytest.fixture
def folder(tmp_path):
    return write_files(
        tmp_path / "a feed", {f"SalesTxn {k}.xml": v for k, v in BODIES.items()}
    )


@pytest.mark.parametrize("piece_bytes", [97, 1000])
def test_chunked_parsing_matches_whole_file_parsing(spark, folder, piece_bytes):
    parsed = (
        FeedFolder(spark, folder, size).parse(TXN_FEED)
        for size in (1 << 20, piece_bytes)
    )
    whole_df, chunked_df = (
        df.selectExpr("* EXCEPT (problem)", "problem IS NULL") for df in parsed
    )
    assert whole_df.filter("pos IS NULL").count() == 5
    assert_same_rows(chunked_df, whole_df)


@pytest.mark.parametrize(
    "name", ["plain", "trailing comment", "comment", "groups", "damaged"]
)
def test_only_ambiguous_split_points_are_discarded(name):
    content = BODIES[name].encode()
    file = pa.BufferReader(content)
    layout = TXN_FEED.layout
    offsets = range(0, len(content), 97)
    segments = filter(
        None, (read_segment(file, layout, offset, 97) for offset in offsets)
    )
    chunks = StrictReader.pieces(
        layout,
        [(start, end, StrictReader.survey(markup)) for start, end, markup in segments],
    )
    assert len(chunks) >= 20
    assert (
        max(len(list(StrictReader.rows(layout, file, chunk))) for chunk in chunks) == 1
    )


def test_first_rep_file_is_parsed_in_chunks(spark, tmp_path):
    reps_xml = rep_file(*(rep_xml(str(n)) for n in range(1, 51)))
    folder = write_files(tmp_path, {"Reps[1].xml": reps_xml})
    parsed_df = FeedFolder(spark, folder, piece_bytes=500).parse_first(REP_FEED)
    assert_same_rows(
        parsed_df.select("pos", "rid"), [(n, str(n)) for n in range(1, 51)]
    )


def test_large_file_is_found_among_many_small_files(spark, tmp_path):
    files = {f"SalesTxn-{n}.xml": "<txns/>" for n in range(30_000)} | {
        "SalesTxn.xml": PLAIN
    }
    feed_folder = FeedFolder(spark, write_files(tmp_path, files), piece_bytes=1000)
    assert feed_folder.parse(TXN_FEED).count() == len(RECORDS)


def test_each_micro_batch_stages_only_its_own_large_file(spark, tmp_path):
    warehouse = Warehouse.in_scratch(spark)
    names = [f"SalesTxn {n}%41.xml" for n in range(3)]
    for new_files in (names[:2], names[2:]):
        feed_folder = FeedFolder(
            spark, write_files(tmp_path, dict.fromkeys(new_files, PLAIN)), 1000
        )
        ingest_xml(
            feed_folder, WarehouseSink(warehouse), files_per_batch=1
        ).awaitTermination()
    batches = map(spark.read.parquet, warehouse.latest().folders(STAGED_TXNS))
    row_counts = [
        tuple(*batch_df.groupBy("file_name").count().collect()) for batch_df in batches
    ]
    assert sorted(row_counts) == [(name, 40) for name in names]
