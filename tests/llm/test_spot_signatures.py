import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from runrate.llm.spot_signatures import (
    ANCHORS,
    SpotSigs,
    to_hex_string,
    fingerprint,
    cluster_by_fingerprint,
    thresholded_jaccard,
)
from runrate.llm.words import STOP_WORDS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    classes_by_brute_force,
    make_documents,
    replace_random_words,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

TEXTS = st.lists(st.sampled_from("The a of in it cat dog owl , \n".split(" "))).map(
    " ".join
)


def chains(text: str | None, distance: int = 1, length: int = 2) -> set:
    words = re.findall(r"\w+|\n", "\n" + (text or "").lower())
    skip_words = {*STOP_WORDS, *ANCHORS, "\n"}
    word_chains = set()
    for i, word in enumerate(words):
        if word in ANCHORS or word == "\n":
            if content_words := [
                token for token in words[i:] if token not in skip_words
            ]:
                word_chains.add(
                    (word, *content_words[distance - 1 :: distance][:length])
                )
    return word_chains or {word for word in words if word != "\n"}


@given(TEXTS, TEXTS | st.text(), st.integers(1, 3), st.integers(1, 3))
def test_signature_overlap_matches_word_chain_overlap(text_a, text_b, distance, length):
    spot_sigs = SpotSigs(distance=distance, chain=length)
    a, b = (set(spot_sigs.signatures(text)) for text in (text_a, text_b))
    x, y = (chains(text, distance, length) for text in (text_a, text_b))
    assert (len(a), len(b), len(a & b)) == (len(x), len(y), len(x & y))


def test_signatures_are_robust_to_navigation_boilerplate():
    text = prose(1, 200)
    plain, with_boilerplate = map(
        SpotSigs().signatures, (text, f"{'Home News Sport ' * 40}\n{text} Login")
    )
    assert len(set(plain) ^ set(with_boilerplate)) <= 3


@pytest.mark.parametrize("threshold", [0, 0.5, 1])
def test_thresholded_jaccard_matches_brute_force(spark, threshold):
    pairs = [
        (prose(1, 90), replace_random_words(prose(1, size), size, size // 30))
        for size in range(30, 240, 7)
    ]
    pairs += [*zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), (None, "word")]
    pairs_df = table(
        spark, "doc_id long, a string, b string", [(i, *p) for i, p in enumerate(pairs)]
    )
    fingerprints = pairs_df.withColumns({side: fingerprint(side) for side in "ab"})
    scored = fingerprints.withColumns(
        {"near": thresholded_jaccard("a", "b", threshold), "a": to_hex_string("a")}
    )
    for row, pair in zip(collect_sorted_by_id(scored), pairs, strict=True):
        a, b = map(chains, pair)
        expected = len(a & b) / len(a | b) if a | b else 1
        assert row["near"] == pytest.approx(expected if expected >= threshold else 0)
        assert len(row["a"].split()) == len(a)


def test_fingerprint_clustering_matches_brute_force(spark):
    texts = [
        replace_random_words(prose(seed % 4, 60 + seed), seed, seed % 6)
        for seed in range(100)
    ]
    texts += EDGE_CASE_TEXTS * 2
    expected = classes_by_brute_force(list(map(chains, texts)), 0.7)
    assert_rows_equal(
        cluster_by_fingerprint(
            with_conflicting_columns(make_documents(spark, texts)), 0.7
        ),
        expected,
    )
