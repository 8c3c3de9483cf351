"""Corpus operator test helpers: small DataFrames, synthetic text and brute-force clustering."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"

# Synthetic edge cases: null, empty, whitespace-only, no letters, non-ASCII and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 + 34 = 46",
    "one",
    "Crème brûlée, ΟΔΟΣ and İ",
    "薬局で薬を買う 😀",
    "a\x00b\x1cc\x85d\xa0e\u2028f",
]


def make_df(spark, rows, schema=DOCS_SCHEMA):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def make_docs_df(spark, texts):
    return make_df(spark, enumerate(texts))


def words(num_words, seed=0, letters="abcdefghijklmnop"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def generate_text(num_words, seed=0, letters="abcdefghijklmnop"):
    return " ".join(words(num_words, seed, letters))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
