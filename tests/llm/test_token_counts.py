import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import tokenizer_file
from tallyhouse.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, make_df, make_docs_df, generate_text
from tests.support import assert_same_rows, rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a <|endoftext|>b <|ENDOFTEXT|>",
    "e \u0301 e\u0301",
    "it's  so",
    "it's\nso ",
]


def reference_token_counts(name, texts):
    path, texts = str(tokenizer_file(name)), [text or "" for text in texts]
    if name.endswith(".model"):
        return [
            len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)
        ]
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.load(tokenizer_file("word_bpe_49k.json"), ignores_spacing=True)


def test_query_matches_reference_on_edge_case_long_and_duplicate_texts(spark, tmp_path):
    texts = [*TEXTS, generate_text(20_000), *["a popular text"] * 600]
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, len((text or "").encode()), count, count > 2048)
        for doc_id, (text, count) in enumerate(
            zip(texts, reference_token_counts("word_bpe_49k.json", texts))
        )
    ]
    assert_same_rows(queries.token_counts(spark, str(tmp_path)), expected)


def test_cache_stores_distinct_misses_and_serves_hits(spark, counter, tmp_path):
    cache_path = str(tmp_path / "cache")
    docs_df = make_df(spark, [(None, "a b"), (None, "a b"), (1, " a\n\nb")])
    result_df = count_tokens(
        docs_df.selectExpr("*", "7 AS n_tokens", "8 AS content"), counter, cache_path
    )
    assert_same_rows(
        result_df, [(None, 3, 2, False), (None, 3, 2, False), (1, 5, 2, False)]
    )
    assert spark.read.parquet(cache_path).count() == 1

    # Seed the cache with a fake count to verify that hits are not tokenized again.
    fake_cache_path = str(tmp_path / "forged")
    entries_df = spark.read.parquet(cache_path).replace(2, 99)
    entries_df.write.parquet(fake_cache_path, partitionBy="tokenizer_digest")
    result_df = count_tokens(
        make_docs_df(spark, ["a  b", "c"]), counter, fake_cache_path
    )
    assert_same_rows(result_df, [(0, 4, 99, True), (1, 1, 1, False)])
    assert spark.read.parquet(fake_cache_path).count() == 2


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        counter = TokenCounter.load(tokenizer_file(name))
        result_df = count_tokens(make_docs_df(spark, TEXTS), counter, str(tmp_path))
        assert_same_rows(
            result_df.select("doc_id", "n_tokens"),
            enumerate(reference_token_counts(name, TEXTS)),
        )


def test_rejects_ignores_spacing_for_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="spacing"):
        TokenCounter.load(tokenizer_file("byte_bpe_50k.json"), ignores_spacing=True)


def test_empty_input_writes_no_cache_entries(spark, counter, tmp_path):
    assert rows(count_tokens(make_docs_df(spark, []), counter, str(tmp_path))) == []
    assert not list(tmp_path.rglob("*.parquet"))
