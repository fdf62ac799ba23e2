import random

import numpy as np
import pytest

from runrate.llm import queries, set_join, sieve
from runrate.llm.components import connected_components
from runrate.llm.near_duplicates import (
    MinHashBanding,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from runrate.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    classes_by_brute_force,
    make_documents,
    replace_random_words,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, tuples


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def assert_matches_brute_force(spark, texts: list[str | None]) -> None:
    expected = classes_by_brute_force(list(map(shingles, texts)), 0.8)
    assert_rows_equal(cluster_near_duplicates(make_documents(spark, texts)), expected)


def test_clusters_and_degrees_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "WORD"]
    texts += [
        replace_random_words(prose(seed % 9, 120), seed, seed % 5) for seed in range(90)
    ]
    # One pair exactly at the similarity threshold and one just below it.
    texts += [prose(20, 104), prose(20, 84), prose(21, 104), prose(21, 83)]
    # A transitive chain of near-duplicates whose endpoints share no shingles.
    words = prose(22, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [prose(23, 30_000), replace_random_words(prose(23, 30_000), 1, 300)]
    random.Random(1).shuffle(texts)
    assert_matches_brute_force(spark, texts)


def test_splitting_large_candidate_groups_into_blocks_preserves_edges(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(set_join, "BLOCK_NODES", 16)
    texts = [
        replace_random_words(prose(1, 150), seed, 1 + seed % 4) for seed in range(200)
    ]
    texts += [prose(1, 150)] * 60
    texts += [f"{prose(2, 80)} {prose(seed, seed % 30)}" for seed in range(100, 160)]
    assert_matches_brute_force(spark, texts)


@pytest.fixture
def compared_nodes(monkeypatch) -> list[int]:
    """Record how many nodes each join assigns to tiles, with a lowered large-group threshold."""
    counts, original_tiles = [], set_join._tiles

    def tiles_spy(nodes):
        counts.append(original_tiles(nodes).count())
        return original_tiles(nodes)

    monkeypatch.setattr(set_join, "BLOCK_NODES", 16)
    monkeypatch.setattr(set_join, "_tiles", tiles_spy)
    return counts


def test_clusters_many_near_identical_texts_without_pairwise_comparisons(
    spark, compared_nodes
):
    assert_matches_brute_force(spark, [f"{prose(1, 200)} page {i}" for i in range(300)])
    assert compared_nodes == [0]


def test_drops_less_similar_variants_without_pairwise_comparisons(
    spark, compared_nodes
):
    texts = [
        *(replace_random_words(prose(1, 200), seed, 4) for seed in range(300)),
        prose(1, 200),
        prose(2, 9),
    ]
    assert_rows_equal(
        drop_near_duplicates(make_documents(spark, texts)).select("doc_id"),
        [(0,), (301,)],
    )
    assert compared_nodes == [0]


@pytest.mark.parametrize("most_keys, most_suspects", [(5000, 5500), (4999, 20_000)])
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, most_keys, most_suspects
):
    monkeypatch.setattr(sieve, "MOST_KEYS", most_keys)
    candidates, non_matches = map(
        tuples, sieve.split_by_bloom_filter(spark.range(20_000), spark.range(5000))
    )
    assert sorted(candidates + non_matches) == [(i,) for i in range(20_000)]
    assert min(non_matches, default=(5000,)) >= (5000,)
    assert len(candidates) <= most_suspects


def test_keeps_one_unmodified_row_per_cluster(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1), "en"),
        (3, replace_random_words(text, 1, 1), "en"),
        (None, text),
    ]
    rows += [(5, other_text), (None, prose(3, 50)), (7, None), (8, None)]
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "digest", "root"
    )
    expected = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [rows[1], *rows[4:]]), "digest", "root"
    )
    assert collect_sorted_by_id(drop_near_duplicates(docs)) == collect_sorted_by_id(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [])


def test_sample_documents_match_reference_sql(spark, sample_tables):
    clusters = queries.near_duplicates(spark, sample_tables)
    assert_matches_sql(clusters, sample_tables, NEAR_DUPLICATE_CLASSES)


def test_minhash_banding_meets_target_recall_at_threshold():
    assert MinHashBanding().bands_and_rows() == (31, 6)
    method = MinHashBanding(recall=0.9).method()

    def compute_buckets(seed: int, n_words: int) -> np.ndarray:
        return method.buckets(method.elements(prose(seed, n_words)))

    shares_bucket = [
        np.isin(compute_buckets(seed, 104), compute_buckets(seed, 84)).any()
        for seed in range(2000)
    ]
    assert 0.88 < np.mean(shares_bucket) < 0.94
    with pytest.raises(ValueError, match="cannot reach"):
        MinHashBanding(max_hashes=2).bands_and_rows()


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(200, leaf) for leaf in range(100, 200)],
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 201)
    ]
    assert_rows_equal(
        connected_components(table(spark, "a long, b long", edges)), expected
    )
