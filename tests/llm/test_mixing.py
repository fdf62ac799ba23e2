import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from runrate.llm import queries
from runrate.llm.mixing import Mixture, mix, plan_mix
from runrate.llm.prefix_sums import with_exclusive_prefix_sum
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    make_documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

# Documents per source, in code-point order, null last. At ten words each, they total 2,000 words.
SOURCES = {"B": 4, "a": 15, "é": 140, "😀": 40, None: 1}


@pytest.fixture
def docs(spark):
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    rows = [
        (doc_id, prose(doc_id, 10), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return table(
        spark, DOCUMENT_SCHEMA, [*rows, (500, None, None, "a"), (501, " ", None, "B")]
    )


def test_caps_targets_at_three_epochs_and_meets_budgets_exactly(docs, any_size):
    plan = plan_mix(docs, Mixture((5, 2, 1)))
    # Sources "B" and null hit the epoch cap first, then "a". The other 1,400 words are split 1:5.
    assert_rows_equal(
        plan.groupBy("source", "source_size", "target").agg(F.sum("taken")),
        [
            ("B", 40, 120, 120),
            ("a", 150, 450, 450),
            ("é", 1400, 1400 / 6, 233),
            ("😀", 400, 7000 / 6, 1167),
            (None, 10, 30, 30),
        ],
    )
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(plan))


def test_samples_documents_in_key_order_within_each_epoch(docs):
    rows = collect_sorted_by_id(
        plan_mix(docs.repartition(7), Mixture({"😀": 1}, scale=0.2525)), "key"
    )
    assert [row["taken"] for row in rows if row["source"] == "😀"] == [20] * 10 + [
        15
    ] + [10] * 29
    assert not any(row["taken"] for row in rows if row["source"] != "😀")
    assert rows == collect_sorted_by_id(
        plan_mix(docs, Mixture({"😀": 1}, scale=0.2525)), "key"
    )


def test_mix_replicates_full_rows_according_to_plan(docs, any_size):
    mixture, docs = Mixture((5, 2, 1)), with_conflicting_columns(
        docs, "taken", "again", "col"
    )
    plan_rows = plan_mix(docs, mixture).where("size > 0").collect()
    mixed_rows = collect_sorted_by_id(mix(docs, mixture))
    expected_counts = Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in plan_rows}
    )
    assert (
        Counter(row["doc_id"] for row in mixed_rows if row["doc_id"] < 500)
        == expected_counts
    )
    originals = {row["doc_id"]: row for row in collect_sorted_by_id(docs)}
    assert all(row == originals[row["doc_id"]] for row in mixed_rows)


def test_budget_cutoff_can_fall_between_duplicate_rows(spark):
    docs = table(spark, DOCUMENT_SCHEMA, [(None, "two words")] * 100)
    assert mix(docs, Mixture((1,), scale=1.37)).count() == 137


def test_handles_empty_texts_and_empty_input(spark):
    plan = plan_mix(make_documents(spark, [None, ""]), Mixture((1,)))
    assert_rows_equal(
        plan.select("size", "source_size", "target", "taken"), [(0, 0, 0, 0)] * 2
    )
    assert mix(make_documents(spark, []), Mixture((1,))).collect() == []
    with pytest.raises(ValueError):
        Mixture((1, -1))


def test_prefix_sums_accumulate_across_partitions(spark):
    df = spark.range(500).select("id", when(col("id") % 5 > 0, "hot").alias("group"))
    actual = with_exclusive_prefix_sum(
        df, ["group"], ["id"], col("id"), "before"
    ).select("id", "before")
    expected = [
        (n, sum(m for m in range(n) if (m % 5 > 0) == (n % 5 > 0))) for n in range(500)
    ]
    assert_rows_equal(actual, expected)


def test_mixing_sample_documents_preserves_total_word_count(spark, sample_tables):
    rows = collect_sorted_by_id(queries.source_mix(spark, sample_tables))
    texts = [
        doc["text"]
        for doc in collect_sorted_by_id(
            queries.read_table(spark, sample_tables, "documents")
        )
    ]
    assert [row["size"] for row in rows] == [
        len(text.encode().split()) for text in texts
    ]
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    for source, target in targets.items():
        assert (
            abs(sum(row["taken"] for row in rows if row["source"] == source) - target)
            <= 0.5
        )
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in rows)
