import hashlib
import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.bpe_vocabulary import load_vocabulary
from tallyhouse.llm.corpus import read_table, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    make_docs_df,
    generate_text,
    words,
)
from tests.support import assert_same_rows, rows

FRAGMENTS = [
    *[
        "'s",
        "'t",
        "'ll",
        "'re",
        "'S",
        "'",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x00",
    ],
    *[
        "a",
        "l",
        "ee",
        "aaaa",
        " the",
        "1",
        "23",
        ".",
        "!!",
        "é",
        "漢",
        "😀",
        "\u088f",
        "²",
    ],
    *["<|endoftext|>", "<|end", "oftext|>"],
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(path):
    return load_vocabulary(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_encoder_matches_reference_tokenizer_on_random_edge_cases(vocabulary, library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(5000)]
    assert bpe.Encoder(vocabulary)(pa.array(texts)).to_pylist() == expected_ids(
        library, texts
    )


def test_verify_accepts_correct_proposals_and_rejects_incorrect_ones(
    vocabulary, library
):
    encoder = bpe.Encoder(vocabulary)
    sample = words(2000, letters="aeinrst")
    tokens, offsets = encoder.propose(pa.array(sample))
    proposals = [tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    is_correct = [a == b for a, b in zip(proposals, expected_ids(library, sample))]
    assert encoder.verify(tokens, offsets).tolist() == is_correct
    assert 200 < sum(is_correct) < 1800


def test_encoder_does_not_emit_token_unreachable_by_merges(path, tmp_path):
    config = json.loads(path.read_text())
    byte_vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["added_tokens"] = []
    config["model"]["vocab"] = byte_vocab | {"bc": 256, "ab": 257, "abc": 258}
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    (tmp_path / "tiny.json").write_text(json.dumps(config))
    encoder = bpe.Encoder(load_vocabulary(tmp_path / "tiny.json"))
    assert encoder(pa.array(["abc"])).to_pylist() == [[byte_vocab["a"], 256]]


def test_load_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(tokenizer_file("word_bpe_49k.json"))


def test_round_trips_edge_case_long_and_duplicate_texts(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(30_000),
        "".join(words(5000)),
        "a" * 20_001,
    ]
    docs_df = make_docs_df(spark, texts).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded"
    )
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert result_df.columns == docs_df.columns
    expected = zip(texts, expected_ids(library, texts), (text or "" for text in texts))
    assert rows(result_df.orderBy("doc_id").drop("doc_id")) == list(expected)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, vocabulary, library):
    partial_emoji_ids = expected_ids(library, ["😀"])[0][:1]
    tokens_df = make_df(
        spark,
        [(None,), ([64, None, -1, 10**6, 65],), (partial_emoji_ids,)],
        "t array<int>",
    )
    decoded = [
        row.decoded for row in bpe.decode(tokens_df, vocabulary, tokens="t").collect()
    ]
    assert decoded == ["", "ab", library.decode(partial_emoji_ids)]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        rows(bpe.decode(bpe.encode(make_docs_df(spark, []), vocabulary), vocabulary))
        == []
    )


def test_round_trip_query_hashes_match_reference_tokenizer(spark, data_root, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = str(data_root / "sf0.001")
    doc_ids, texts = zip(
        *rows(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, False)),
        )
        for doc_id, ids in zip(doc_ids, expected_ids(library, texts))
    ]
    assert_same_rows(queries.bpe_round_trip(spark, data_dir), expected)
