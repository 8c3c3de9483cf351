"""WARC read and write tests using synthetic pages and simulated archive corruption."""

import base64
import hashlib
import re
import shutil
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from tallyhouse.llm import queries
from tallyhouse.llm.warc import read_archives, write_archives
from tests.llm.support import make_df, generate_text
from tests.support import assert_same_rows

SCHEMA = "page_id bigint, url string, html string"
PAGE_TEMPLATE = "<html><head><title>Shop</title></head><body><nav>Home About Contact</nav>{}</body></html>"
PAGES = [
    *(
        (n, f"http://example.com/{n}", PAGE_TEMPLATE.format(generate_text(10, n % 80)))
        for n in range(100)
    ),
    *((n, f"http://example.com/{n}", "not found") for n in range(200, 500)),
    *[
        (101, None, None),
        (102, "", ""),
        (103, "http://example.com/a b\r\nWARC-Type: é", "薬😀"),
    ],
    *[(104, "http://example.com/", "\r\n\r\nWARC/1.1\r\n")] * 2,
    *[
        (None, None, "not found"),
        (None, None, "alone"),
        (105, None, generate_text(1000) * 500),
    ],
]


def expected_records(min_revisit_bytes):
    def build_record(page_id, _, html):
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in PAGES
            if (other_html or "") == (html or "") and n is not None
        ]
        original_id = max(matching_ids, default=None)
        is_revisit = (
            original_id not in (page_id, None) and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", original_id) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            digest,
            *type_and_ref,
            None if is_revisit else payload,
        )

    return [build_record(*page) for page in PAGES]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "a crawl"
    pages_df = make_df(spark, PAGES, SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS digest"
    )
    write_archives(
        pages_df, str(output_dir), revisit_from_bytes=10, archive_bytes=1 << 20
    )
    return output_dir


def test_round_trip_returns_one_response_per_payload(spark, tmp_path):
    make_df(spark, PAGES, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [record[:-1] for record in expected_records(0)]
    assert_same_rows(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(spark, folder):
    columns = (
        "page_id payload_bytes payload_digest record_type refers_to payload".split()
    )
    assert_same_rows(
        read_archives(spark, str(folder)).select(columns), expected_records(10)
    )


def test_each_record_is_one_frame_decodable_with_header_dictionary(spark, folder):
    files = {path.name: path.read_bytes() for path in folder.glob("*.warc.zst")}
    record_ids = []
    references = set()
    size_with_dict = 0
    size_without_dict = 0
    for entry in spark.read.parquet(str(folder / "index")).collect():
        magic, dict_size = struct.unpack_from("<II", archive := files[entry.file_name])
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(archive[8 : 8 + dict_size])
        )
        record = decompressor.decompress(
            archive[entry.offset :][: entry.length], allow_extra_data=False
        )
        assert magic == 0x184D2A5D and record.startswith(b"WARC/1.1\r\nWARC-Type: re")
        record_ids += re.findall(rb"WARC-Record-ID: (\S+)", record)
        references.update(re.findall(rb"WARC-Refers-To: (\S+)", record))
        size_with_dict += entry.length
        size_without_dict += len(zstandard.compress(record))
    assert len(files) > 1 and len(set(record_ids)) == len(PAGES)
    assert references and references <= set(record_ids)
    assert size_with_dict < size_without_dict / 2


def test_archive_truncated_at_record_boundary_raises(spark, folder, tmp_path):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    last_entry = (
        spark.read.parquet(str(copy_dir / "index"))
        .orderBy("offset", ascending=False)
        .first()
    )
    (copy_dir / last_entry.file_name).write_bytes(
        (copy_dir / last_entry.file_name).read_bytes()[: last_entry.offset]
    )
    with pytest.raises(PythonException, match="records"):
        read_archives(spark, str(copy_dir)).collect()


def test_write_to_existing_directory_raises(spark, folder):
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, [], SCHEMA), str(folder))


@pytest.mark.parametrize("pages", [[], [(1, None, None)]])
def test_archives_zero_or_one_page(spark, tmp_path, pages):
    write_archives(make_df(spark, pages, SCHEMA), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).count() == len(pages)
