import os
import random
import time
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runrate.llm import queries, token_counts, tokenizer
from runrate.llm.prefix_bpe import PrefixCounter
from runrate.llm.tokenizer import Encoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

# Contractions, accents that compose or reorder, letters that expand when lowercased, special tokens.
EDGE_CASE_FRAGMENTS = [
    *"''stremvld \n.!=0AİΣß中😀",
    *"\u00a0\u0301\u0323\u0338\u1112\u1161\u11ab\u212b",
    *["<|endoftext|>", "<|", "|>", "</w>", "the", "ing"],
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=16).map(
    "".join
)
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(), max_size=8)


@pytest.fixture(scope="module")
def counter() -> PrefixCounter:
    return PrefixCounter(read_tokenizer())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(read_tokenizer())


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_prefix_counts_match_reference_tokenizer(counter, encode, texts):
    expected = [
        [len(encode(text[: end + 1])) for end in range(len(text))] for text in texts
    ]
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_cached_encoding_matches_reference_tokenizer(encoder, encode, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(encode, texts)
    )


def test_encoding_is_unchanged_when_cache_is_full(encoder, encode):
    with mock.patch.object(tokenizer, "CACHE_BYTES", 4000):
        for text in (prose(seed, 100) for seed in range(20)):
            assert encoder.encode(pa.array(["x", text])[1:]).to_pylist() == [
                encode(text)
            ]


def test_very_long_words_take_linear_time(counter, encode):
    texts = [prose(1, 20_000).replace(" ", ""), "e\u0301" * 30_000]
    for counts, text in zip(counter.count(pa.array(texts)).to_pylist(), texts):
        assert (counts[40_000], counts[-1]) == (
            len(encode(text[:40_001])),
            len(encode(text)),
        )


def test_byte_level_bpe_supports_encoding_but_not_prefix_counts():
    path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "two  spaces,\n\nand more"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Encoder(read_tokenizer(path)).encode(pa.array([text])).to_pylist() == [
        expected
    ]
    with pytest.raises(ValueError, match="word ends"):
        PrefixCounter(read_tokenizer(path))


def test_token_counts_and_truncation_match_brute_force(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "an extraordinarily international understanding",
        "word",
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "prefix_tokens")
    result = token_counts.with_prefix_tokens(docs).select(
        "doc_id",
        token_counts.token_count().alias("total"),
        token_counts.prefix_token_count(9).alias("early"),
        token_counts.truncate_to_tokens(3).alias("cut"),
    )
    for row, text in zip(collect_sorted_by_id(result), texts, strict=True):
        prefixes = [(text or "")[:end] for end in range(len(text or "") + 1)]
        assert row["total"] == len(encode(text))
        assert row["early"] == len(encode((text or "")[:9]))
        assert (
            row["cut"]
            == [prefix for prefix in prefixes if len(encode(prefix)) <= 3][-1]
        )
    assert token_counts.with_prefix_tokens(make_documents(spark, [])).collect() == []


def test_sample_documents_are_counted_in_one_pass(spark, sample_tables, encode):
    counts_df = queries.token_counts(spark, sample_tables)
    assert get_physical_plan(counts_df).count("ArrowEvalPython") == 1
    docs = collect_sorted_by_id(queries.read_table(spark, sample_tables, "documents"))
    for row, doc in zip(collect_sorted_by_id(counts_df), docs, strict=True):
        text = doc["text"]
        n_tokens = len(encode(doc["text"]))
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), n_tokens)
        assert (
            row["over_limit"]
            == (n_tokens > 2048)
            == (row["chars_within_limit"] < len(text))
        )
        assert len(encode(text[: row["chars_within_limit"]])) <= 2048


def test_prefix_counts_for_combining_marks_match_reference_tokenizer(encode):
    rng = random.Random(1)
    marks = (
        "\u0301\u0302\u0307\u0316\u0323\u0327\u0344\u0345\u093c\u09be\u0f71\u0f73\ufe0f"
    )
    texts = ["".join(rng.choices("aeİωन\u09c7" + 2 * marks, k=12)) for _ in range(1000)]
    counts = PrefixCounter(read_tokenizer()).count(pa.array(texts)).to_pylist()
    assert counts == [
        [len(encode(text[:end])) for end in range(1, 13)] for text in texts
    ]


@pytest.mark.parametrize(
    "mark", ["\N{COMBINING ACUTE ACCENT}", "\N{VARIATION SELECTOR-16}"]
)
def test_long_run_of_combining_marks_takes_linear_time(encode, mark):
    text = "a" + mark * 50_000
    counter = PrefixCounter(read_tokenizer())
    start_time = time.process_time()
    (counts,) = counter.count(pa.array([text])).to_pylist()
    assert time.process_time() - start_time < 10
    assert counts[-1] == len(encode(text))
