"""Tests for XML record parsing and salvage. All XML, well-formed or malformed, is synthetic."""

import pytest

from tallyhouse.plans.queries import salvage_malformed_files
from tallyhouse.sources.feed_folder import TXN_FEED, Feed, FeedFolder
from tests import by_hand
from tests.support import rows, sql, txn_file, txn_xml, write_files

VALID_XML = txn_file(txn_xml("1"), txn_xml("2"), txn_xml("3"))
CATCH_ALL_FEED = Feed("any", "*", TXN_FEED.layout)


@pytest.fixture
def parse(spark, tmp_path_factory):
    def parse_files(bodies, *columns):
        feed_folder = FeedFolder(
            spark, write_files(tmp_path_factory.mktemp("feed"), bodies)
        )
        return rows(feed_folder.parse(CATCH_ALL_FEED).selectExpr(*columns))

    return parse_files


def test_malformed_file_yields_one_error_row_and_no_records(parse):
    bodies = {
        "no bytes": "",
        "blank": " \n",
        "only a declaration": '<?xml version="1.0"?>',
        "cut between records": VALID_XML.removesuffix("</txns>"),
        "cut within a record": VALID_XML[:-30],
        "wrong end tag": VALID_XML.replace("</txns>", "</tnxs>"),
        "bare ampersand": VALID_XML.replace("Ash", "A & B"),
        "text after the root": VALID_XML + "more",
        "two roots": VALID_XML + VALID_XML,
        "invalid UTF-8": VALID_XML.encode().replace(b"Ash", b"\xff"),
        "unknown encoding": '<?xml version="1.0" encoding="none"?>' + VALID_XML,
        "undefined entity": '<!DOCTYPE txns SYSTEM "x.dtd">'
        + VALID_XML.replace("Ash", "&x;"),
    }
    actual = parse(bodies, "file_name", "pos", "problem IS NOT NULL")
    assert sorted(actual) == sorted((name, None, True) for name in bodies)


def test_spark_xml_reader_still_ignores_truncation_between_records(spark, tmp_path):
    """If this starts failing, Spark's XML source may be able to replace the custom parser."""
    (tmp_path / "cut.xml").write_text(VALID_XML.removesuffix("</txns>"))
    reader = spark.read.schema("customer string").options(rowTag="txn", mode="FAILFAST")
    assert len(reader.xml(str(tmp_path)).collect()) == 3


def test_external_entities_are_not_resolved(parse, tmp_path):
    (tmp_path / "private.txt").write_text("private")
    doctype = f'<!DOCTYPE txns [<!ENTITY x SYSTEM "file://{tmp_path}/private.txt">]>'
    body = doctype + VALID_XML.replace("Ash", "&x;")
    assert parse({"a": body}, "customer", "problem IS NOT NULL") == [(None, True)]


def test_text_is_decoded_but_not_trimmed(parse):
    expected = {
        "<customer> a </customer>": " a ",
        "<customer> </customer>": " ",
        "<customer/>": None,
        "<customer><![CDATA[]]></customer>": None,
        "<customer>O'Neil &amp; S&#246;hne</customer>": "O'Neil & Söhne",
        "<customer>a<![CDATA[ </txn> & ]]>b</customer>": "a </txn> & b",
        "<customer>a<!-- <txn> -->b</customer>": "ab",
        "<customer id='4'>a<note>x</note>b</customer>": "ab",
        "<remark><customer>no</customer></remark><Customer>no</Customer>": None,
    }
    body = txn_file(*(f"<txn>{markup}</txn>" for markup in expected))
    assert parse({"a": body}, "customer") == list(zip(expected.values()))


def test_encoding_is_detected_from_declaration_or_bom(parse):
    body = txn_file(txn_xml(customer="Café"))
    bodies = {
        encoding: f'<?xml version="1.0" encoding="{encoding}"?>{body}'.encode(encoding)
        for encoding in ("UTF-8", "ISO-8859-1", "UTF-16")
    }
    assert parse({**bodies, "marked": "﻿" + body}, "customer") == [("Café",)] * 4


def test_missing_values_do_not_misalign_records(parse):
    body = txn_file(
        txn_xml(country=None), "<txn/>", txn_xml(country="Chad", currency=None)
    )
    actual = parse({"a": body}, "pos", "country", "currency")
    assert actual == [(1, None, "USD"), (2, None, None), (3, "Chad", None)]


def test_large_file_preserves_document_order(parse):
    records = [txn_xml(ref=str(n)) for n in range(1, 12_001)]
    grouped = [
        f"<day>{''.join(records[i : i + 500])}</day>" for i in range(0, 12_000, 500)
    ]
    for body in (txn_file(*records), txn_file(*grouped)):
        actual = parse({"a": body}, "pos", "int(txn_ref)")
        assert actual == [(n, n) for n in range(1, 12_001)]


def test_namespaces_are_ignored_whether_declared_or_not(parse):
    bodies = {
        "default": VALID_XML.replace("<txns>", '<txns xmlns="urn:x">'),
        "prefixed": VALID_XML.replace("<", "<s:")
        .replace("<s:/", "</s:")
        .replace(" txnID", " s:txnID"),
        "stray prefix": VALID_XML.replace("<sale>", "<x:remark/><sale>"),
    }
    expected = [(name, ref, "Balm") for name in bodies for ref in "123"]
    assert sorted(parse(bodies, "file_name", "txn_ref", "product")) == expected


@pytest.mark.parametrize("piece_bytes", [50, 10_000])
def test_salvage_preserves_positions_of_intact_records(spark, tmp_path, piece_bytes):
    cdata_record = txn_xml("3").replace("Ash", "<![CDATA[Ash]]>")
    bodies = {
        "open cdata": txn_file("<txn><![CDATA[a</txn>", txn_xml("2"), cdata_record),
        "open comment": txn_file(
            "<txn><!--</txn>", txn_xml("2"), f"<!--{VALID_XML}-->", txn_xml("3")
        ),
        "sound": VALID_XML,
        "cut": VALID_XML[:-30],
        "ampersand": txn_file(txn_xml("1"), "<txn>a & b</txn>", txn_xml("3")),
        "end tag": VALID_XML.replace("</txn>", "</tnx>", 1),
        "commented": f"<txns><!-- {txn_xml('9')} --><txn txnID='1'/>",
        "cdata": "<txns><txn txnID='1'><customer><![CDATA[</txn>]]></customer></txn>",
    }
    salvaged_df = FeedFolder(spark, write_files(tmp_path, bodies), piece_bytes).salvage(
        CATCH_ALL_FEED
    )
    refs_by_file = {}
    for row in salvaged_df.orderBy("pos").collect():
        refs_by_file.setdefault(row.file_name, []).append(
            "lost" if row.problem else row.txn_ref
        )
    assert refs_by_file == {
        "open cdata": ["lost", "2", "3"],
        "open comment": ["lost", "2", "3"],
        "cut": ["1", "2", "lost"],
        "ampersand": ["1", "lost", "3"],
        "end tag": ["lost", "2", "3"],
        "commented": ["1"],
        "cdata": ["1"],
    }


def test_salvage_loses_at_most_one_corrupt_record_per_file(spark, large_dir):
    _, malformed = by_hand.raw_txns(large_dir)
    bodies = dict(sql(large_dir, "SELECT file_name, body FROM txn_files"))
    row_counts = dict(
        salvage_malformed_files(spark, large_dir).groupBy("file_name").count().collect()
    )
    assert row_counts and set(row_counts) <= set(malformed)
    assert {
        bodies[name].count("<txn ") - row_counts.get(name, 0) for name in malformed
    } <= {0, 1}
