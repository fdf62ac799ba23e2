import random
import re
from collections import Counter

from runrate.llm import queries
from runrate.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def counts_by_brute_force(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(8)}
        ),
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "b ", "#\t", "\n", "\r\n"]
    random_texts = ["".join(rng.choices(fragments, k=size)) for size in range(120)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 8,
        "a " * 9,
        f"{prose(1, 60_000)} {prose(1, 20)}",
    ]
    for row, text in zip(
        collect_sorted_by_id(assess_quality(make_documents(spark, texts))),
        texts,
        strict=True,
    ):
        expected = counts_by_brute_force(text)
        assert {name: row[name] for name in expected} == expected


def test_each_rule_flags_only_its_own_violation(spark):
    clean = prose(1, 60)
    lines = [prose(seed, 6) for seed in range(10)]
    violations = {
        "too_short": prose(1, 19),
        "word_length": " ".join(
            word * 3 if len(word) > 4 else word for word in clean.split()
        ),
        "symbols": clean + " a#b#c#d#e#f#g#h",
        "capitals": " ".join(
            word.upper() if len(word) > 4 else word for word in clean.split()
        ),
        "words_without_letters": " ".join([clean, *map(str, range(100, 140))]),
        "stop_words": " ".join(word for word in clean.split() if len(word) > 4),
        "echoed_words": " ".join(f"{word} {word}" for word in clean.split()),
        "repeated_passages": f"{clean} {prose(1, 12)}",
        "repeated_lines": "\n".join([clean, *["menu"] * 4]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    rows = collect_sorted_by_id(
        assess_quality(
            make_documents(spark, [*violations.values(), clean, prose(1, 20)])
        )
    )
    assert [row["broken_rules"] for row in rows] == [[name] for name in violations] + [
        [],
        [],
    ]
    assert [row["kept"] for row in rows] == [False] * len(violations) + [True, True]


def test_ratio_threshold_is_inclusive(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", at_most=0.29)]
    docs = make_documents(spark, ["w " * 71 + "# " * 29, "w " * 70 + "# " * 30])
    assert [
        row["doc_id"] for row in collect_sorted_by_id(filter_by_quality(docs, rules))
    ] == [0]


def test_handles_extra_columns_duplicate_rows_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [prose(1, 30), None]), "kept", "n_words", "report"
    )
    docs = docs.union(docs)
    assessed = collect_sorted_by_id(assess_quality(docs))
    assert [row["n_words"] for row in assessed] == [30, 30, 0, 0]
    assert all(row["report"] == row["odd.name"] == "extra" for row in assessed)
    assert (
        collect_sorted_by_id(filter_by_quality(docs)) == collect_sorted_by_id(docs)[:2]
    )
    assert assess_quality(make_documents(spark, [])).collect() == []


def test_quality_flags_match_labels_without_python_udfs_or_shuffle(
    spark, larger_tables
):
    assessed = queries.quality_rules(spark, larger_tables)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(assessed))
    labelled = collect_sorted_by_id(
        assessed.join(queries.read_table(spark, larger_tables, "labels"), "doc_id")
    )
    for row in labelled:
        too_repetitive = 100 * row["n_repeat_words"] > 30 * row["n_words"]
        assert row["base_failed"] == (row["n_words"] < 20 or too_repetitive)
        assert row["kept"] == (row["quality"] == 1 and not row["base_failed"])
