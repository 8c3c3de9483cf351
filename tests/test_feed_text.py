import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.feed_text import (
    number,
    plain_text,
    rep_number,
    us_date,
    whole_number,
)
from tests import by_hand


def read(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser("text")).collect())


def test_whole_number_truncates_without_precision_loss(spark):
    expected = {
        "12.9": 12,
        "-12.9": -12,
        "-0.9": 0,
        " \t0012\r\n": 12,
        "+.5e1": 5,
        "5.": 5,
        "1.25e3": 1250,
        "1250E-2": 12,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0." + "9" * 50: 0,
        "9" * 18 + "." + "9" * 30: 10**18 - 1,
        "9" * 45 + "e-44": 9,
        "1." + "9" * 19 + "5": 1,
        "0" * 50 + "7": 7,
        "0e99": 0,
        "1e-99999999999": 0,
    }
    assert read(spark, whole_number, expected) == expected


def test_invalid_numbers_parse_to_null(spark):
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "1,200",
        "$5",
        "40 pcs",
        "NaN",
        "Infinity",
        "0x1F",
    ]
    invalid += ["5d", "1 2", "٣", " 5", "5\x0b"]
    out_of_range = ["9223372036854775808", "1e19", "1e99999999999"]
    assert set(read(spark, whole_number, invalid + out_of_range).values()) == {None}
    assert set(read(spark, number, invalid).values()) == {None}


def test_rep_number_removes_every_lowercase_r(spark):
    expected = {"r12": 12, "rr12": 12, "1r2": 12, "12": 12, "R12": None, "r": None}
    assert read(spark, rep_number, expected) == expected


def test_us_date_requires_month_day_and_four_digit_year(spark):
    expected_date = datetime.date(2022, 4, 6)
    invalid = [
        "2/30/2023",
        "13/1/2023",
        "0/1/2023",
        "1/1/0000",
        "4/7/23",
        "2023-04-07",
        "",
        None,
    ]
    expected = {
        "4/6/2022": expected_date,
        " 04/06/2022\n": expected_date,
        "4/6/2022 9:30": None,
        **dict.fromkeys(invalid),
    }
    assert read(spark, us_date, expected) == expected


def test_plain_text_preserves_whitespace(spark):
    assert read(spark, plain_text, ["", " ", " a"]) == {"": None, " ": " ", " a": " a"}


NEARLY_VALID = st.one_of(
    st.text("019.eE+- ", max_size=8),
    st.from_regex(r" ?-?[0-9]{0,21}\.?[0-9]{0,21}(e-?[0-9]{1,2})?", fullmatch=True),
    st.from_regex(r"[01]?[0-9]/[0-3]?[0-9]/[0-9]{3,5} ?", fullmatch=True),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(NEARLY_VALID, min_size=40, max_size=40))
def test_parsers_match_python_reference(spark, texts):
    parsers = {
        whole_number: by_hand.whole,
        number: by_hand.double,
        us_date: by_hand.date,
    }
    for parser, reference_parser in parsers.items():
        assert read(spark, parser, texts) == {
            text: reference_parser(text) for text in texts
        }
