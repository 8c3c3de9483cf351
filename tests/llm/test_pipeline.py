"""Corpus pipeline tests. All documents, including their insults and languages, are synthetic."""

from collections import Counter

import corpus_pipeline
from tallyhouse.sources.scratch import materialize
from tests.llm.support import DOCS_SCHEMA, make_df, generate_text
from tests.support import rows

SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, score string, held_out string"
LABELS_SCHEMA = "doc_id bigint, toxic int"


def document(key, text=None):
    lang, letters = [("north", "aeiklmn"), ("south", "aeorstu")][key % 2]
    return (
        key,
        (text or "{}").format(generate_text(60, key % 100, letters)),
        lang,
        f"s{key % 3}",
        "a",
        "b",
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        *map(document, range(60)),
        (None, generate_text(40, 999, "aeiklmn"), None, None, None, None),
    ]
    toxic = [document(key, "idiots {} vermin") for key in range(60, 90)]
    non_alphabetic = [document(90, "12 34"), (91, None, None, None, None, None)]
    duplicates = [document(101), document(102, "{} again"), clean[3]]
    labels = [(key, int(key >= 60)) for key in range(85)]
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs_df = make_df(spark, clean + toxic + non_alphabetic + duplicates, SCHEMA)
    results = []
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        results.append(rows(docs_df))
    non_toxic, identified, deduplicated, mixed, encoded = results

    assert Counter(non_toxic) == Counter(clean + non_alphabetic + duplicates)
    assert Counter(identified) == Counter(clean + duplicates)
    assert Counter(deduplicated) == Counter(clean)
    assert set(mixed) <= set(clean) and max(Counter(mixed).values()) == 2
    assert abs(len(mixed) - 1.5 * len(clean)) <= 2
    assert Counter(row[0] for row in encoded) == Counter(row[0] for row in mixed)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
