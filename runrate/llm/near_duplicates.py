"""Near-duplicate detection using MinHash LSH and exact n-gram Jaccard similarity.

Signatures only generate candidate pairs, which are verified against the full n-gram sets, so there
are no false positives. A pair exactly at the threshold becomes a candidate with probability
``recall``, and more similar pairs are almost certain to.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from runrate.llm.hashing import distinct, hash_rows, hash_words
from runrate.llm.set_join import (
    SetSimilarityMethod,
    dedupe_by_similarity,
    cluster_by_similarity,
)

SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashBanding:
    """MinHash LSH settings for matching texts with a Jaccard similarity of at least ``threshold``.

    Similarity is computed over shingles of ``n_words`` lowercased words.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    def bands_and_rows(self) -> tuple[int, int]:
        """Return the number of bands and rows per band needed to reach the target recall.

        Uses as many rows per band as possible to minimise false-positive candidates.
        """
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - math.pow(1 - self.threshold**rows, bands) >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    def shingles(self, text: str) -> np.ndarray:
        """Return the distinct hashed word n-grams of the full text.

        A text with fewer than ``n_words`` words yields one n-gram, or none if it has no words.
        """
        words = hash_words(text.lower().encode().split())
        width = max(min(self.n_words, len(words)), 1)
        return distinct(
            hash_rows(words[i : len(words) - width + 1 + i] for i in range(width))
        )

    def method(self) -> SetSimilarityMethod:
        """Build the shingling and band hashing strategy for the set similarity join."""
        bands, rows = self.bands_and_rows()
        seeds = hash_words([b"minhash %d" % i for i in range(bands * rows)])
        multipliers = (seeds.astype(np.uint32) | 1)[:, None]

        def compute_band_hashes(shingles: np.ndarray) -> np.ndarray:
            # On uniform hashes, each odd multiplier acts as a random permutation.
            hashes = shingles.astype(np.uint32)
            starts = range(0, len(shingles), SHINGLE_BATCH_SIZE)
            batch_mins = [
                (multipliers * hashes[i : i + SHINGLE_BATCH_SIZE]).min(axis=1)
                for i in starts
            ]
            signature = np.min(batch_mins, axis=0).reshape(rows, bands)
            return distinct(hash_rows([np.arange(bands, dtype=np.uint64), *signature]))

        return SetSimilarityMethod(self.shingles, compute_band_hashes, self.threshold)


def cluster_near_duplicates(
    docs: DataFrame, banding: MinHashBanding = MinHashBanding()
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text), returning doc_id, class_id and n_links for every row.

    ``n_links`` counts the other rows that meet the similarity threshold, including identical texts
    and duplicate rows. ``class_id`` is the minimum doc_id in the row's connected component. Null,
    empty or blank text has no links and forms a singleton cluster. Ids may be null or duplicated.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    return cluster_by_similarity(docs, banding.method())


def drop_near_duplicates(
    docs: DataFrame, banding: MinHashBanding = MinHashBanding()
) -> DataFrame:
    """Keep one row per cluster, choosing the minimum doc_id and preserving all columns."""
    return dedupe_by_similarity(docs, banding.method())
