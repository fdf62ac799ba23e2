import random
import zlib
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from runrate.llm import language, queries
from runrate.llm.language import (
    CharNgrams,
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    table,
    with_conflicting_columns,
)

# Three synthetic languages.
SYLLABLES = {
    "north": "sk ud fj ör na ke".split(),
    "south": "na ke lo ri ña mi".split(),
    "east": "да ко ми ра ну ле".split(),
}
TRAINING = TrainingConfig(texts_per_language=150, n_shards=2, grams=CharNgrams(bits=14))


def make_examples(seeds: range, n_words: int) -> list[tuple[int, str, str]]:
    return [
        (s, prose(s, n_words, syllables), lang)
        for s in seeds
        for lang, syllables in SYLLABLES.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_examples(range(60), 30),
        (None, None, "north"),
        (1, "unlabelled"),
        (2, "12", "digits"),
    ]
    return train_language_model(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows * 2), "shard"),
        TRAINING,
    )


def test_identifies_language_of_held_out_texts(model):
    assert model.languages == ["east", "north", "south"]
    assert all(
        model.predict(text)[0] == lang
        for _, text, lang in make_examples(range(100, 200), 9)
    )


def test_stronger_l1_penalty_yields_sparser_weights(spark, model):
    high_l1_config = TrainingConfig(n_shards=2, l1=0.3, grams=TRAINING.grams)
    sparse_model = train_language_model(
        table(spark, DOCUMENT_SCHEMA, make_examples(range(60), 30)), high_l1_config
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_temperature_is_near_optimal_on_held_out_noisy_labels(spark):
    rng = random.Random(1)
    noisy_examples = [
        (seed, text, lang if rng.random() < 0.7 else rng.choice(list(SYLLABLES)))
        for seed, text, lang in make_examples(range(1400), 30)
    ]
    config = replace(TRAINING, texts_per_language=1000)
    model = train_language_model(
        table(spark, DOCUMENT_SCHEMA, noisy_examples[:3000]), config
    )
    logits = np.array([model.logits(text) for _, text, _ in noisy_examples[3000:]])
    labels = [model.languages.index(lang) for *_, lang in noisy_examples[3000:]]

    def cross_entropy(temperature: float) -> float:
        scaled = logits / temperature
        return np.mean(
            np.logaddexp.reduce(scaled, axis=1) - scaled[range(len(labels)), labels]
        )

    assert (
        cross_entropy(model.temperature)
        < min(map(cross_entropy, np.arange(0.2, 5, 0.1))) + 0.01
    )
    assert cross_entropy(model.temperature) < cross_entropy(1)


def test_handles_edge_cases_and_scores_long_text_in_full(spark, model):
    long_text = (
        f"{prose(1, 300, SYLLABLES['north'])} {prose(1, 50_000, SYLLABLES['east'])}"
    )
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, long_text]), "score", "lang_pred"
    )
    rows = collect_sorted_by_id(identify_languages(docs, model))
    assert [row["doc_id"] for row in rows if row["lang_pred"] == "und"] == [0, 1, 2, 4]
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert rows[-1]["lang_pred"] == "east"


def test_chunking_preserves_ngram_counts():
    unchunked_counts = CharNgrams().counts(prose(1, 200))
    with mock.patch.object(language, "CHARS_AT_ONCE", 101):
        assert np.array_equal(CharNgrams().counts(prose(1, 200)), unchunked_counts)


def test_trains_on_empty_and_single_language_input(spark):
    assert train_language_model(make_documents(spark, []), TRAINING).predict(
        "word"
    ) == ("und", 0)
    monolingual_model = train_language_model(
        table(spark, DOCUMENT_SCHEMA, [(1, "word", "en")]), TRAINING
    )
    assert monolingual_model.predict("other") == ("en", 1)


def test_identifies_language_of_held_out_sample_documents(spark, larger_tables):
    docs = collect_sorted_by_id(queries.read_table(spark, larger_tables, "documents"))
    rows = collect_sorted_by_id(queries.languages(spark, larger_tables))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(rows, docs)
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97
