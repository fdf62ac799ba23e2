import numpy as np
import pytest

import corpus_pipeline
from runrate.sources.scratch import store
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    replace_random_words,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import Stopped, stopped_at

# Synthetic address used only for testing.
EMAIL_ADDRESS = "jo.doe@mail.example.com"


def test_each_stage_produces_expected_output(spark, tmp_path, encode):
    rows = [
        (doc_id, prose(doc_id, 100), "en", "abc"[doc_id % 3]) for doc_id in range(1, 24)
    ]
    rows += [(0, f"{prose(0, 99)} {EMAIL_ADDRESS}", None, "a"), rows[0]]
    rows += [
        (30, prose(2, 100), "en", None),
        (None, replace_random_words(prose(3, 100), 1, 1), "en", "a"),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, start=40)
    docs = source = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "entities", "kept"
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == source.columns
        docs = store(stage(spark, docs, ""), str(tmp_path / name))
        results.append(collect_sorted_by_id(docs))
    filtered, deduplicated, pseudonymized, mixed, packed = results

    assert [row["doc_id"] for row in filtered] == [0, 1, *range(1, 24), 30, None]
    assert [row["doc_id"] for row in deduplicated] == list(range(24))
    assert EMAIL_ADDRESS not in pseudonymized[0]["text"]
    assert [row["text"] for row in pseudonymized[1:]] == [
        row["text"] for row in deduplicated[1:]
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in pseudonymized)
    assert sorted(row["source"] for row in mixed) == ["a"] * 15 + ["b"] * 6 + ["c"] * 3
    tokens = [list(np.frombuffer(row["token_ids"], "<u4")) for row in packed]
    assert tokens == [[*encode(row["text"]), 1] for row in mixed]


def test_interrupted_run_resumes_and_low_quality_corpus_yields_no_pieces(
    spark, tmp_path
):
    table(spark, DOCUMENT_SCHEMA, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    paths = str(tmp_path), str(tmp_path / "stages")
    with stopped_at(corpus_pipeline, "mix"), pytest.raises(Stopped):
        corpus_pipeline.run(spark, *paths)
    with stopped_at(corpus_pipeline, "drop_near_duplicates"):
        assert corpus_pipeline.run(spark, *paths).collect() == []
