"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Stop words are frequent in prose and rare in menus and adverts. Each anchor stop word starts a
signature made of the chain of content words after it. A fingerprint is the set of a text's
signatures, so it captures the prose and ignores most of the surrounding boilerplate.

Sets of very different lengths cannot be similar, so they are partitioned by length and only sets
in the same or adjacent partitions are compared.
"""

import math
import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    floor,
    greatest,
    least,
    log1p,
    lower,
    transform,
    when,
)

from runrate.functions.columns import ColumnOrName
from runrate.llm.batches import make_text_udf
from runrate.llm.hashing import distinct, hash_rows, hash_words
from runrate.llm.set_join import (
    SLACK,
    SetSimilarityMethod,
    jaccard,
    cluster_by_similarity,
)
from runrate.llm.words import STOP_WORDS

# Articles, forms of "to be" and common connectives in English, German, French and Spanish.
ANCHORS = frozenset(
    "a an the is are was of and to "
    "der die das den dem ein eine ist und von zu "
    "le la les un une est de et des "
    "el los las una es que y".split()
)
SIGNATURE_BITS = 48

# Sentinel token that marks the start of a line. No word can contain this byte.
_LINE_START = b"\0"
_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_ASCII_SEPARATORS = bytes(
    byte for byte in range(128) if re.match(r"[^\w\n]", chr(byte))
)
_TO_SPACES = bytes.maketrans(_ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS))


@dataclass(frozen=True)
class SpotSigs:
    """Extracts signatures: an anchor plus ``chain`` content words, taking every ``distance``-th.

    Line starts also act as anchors, so lists and text in other languages still get signatures.
    Chains are truncated at the end of the text.
    """

    anchors: Collection[str] = ANCHORS
    stop_words: Collection[str] = STOP_WORDS
    distance: int = 1
    chain: int = 2

    def signatures(self, text: str | None) -> np.ndarray:
        """Return the text's sorted, distinct signature hashes (empty if it has no words)."""
        word_hashes = hash_words(_words_and_line_starts(text or ""))
        stop_hashes, is_anchor = self._common_words
        lookup_idx = np.searchsorted(stop_hashes, word_hashes) % len(stop_hashes)
        is_stop = stop_hashes[lookup_idx] == word_hashes
        anchor_idx = np.flatnonzero(is_stop & is_anchor[lookup_idx])
        content_idx = np.flatnonzero(~is_stop)
        if not len(content_idx):
            # Without content words there are no chains, so fall back to the stop word hashes.
            return distinct(
                word_hashes[word_hashes != word_hashes[0]] >> (64 - SIGNATURE_BITS)
            )
        anchor_idx = anchor_idx[anchor_idx < content_idx[-1]]
        content_hashes = np.append(word_hashes[content_idx], np.uint64(0))
        chain_starts = np.searchsorted(content_idx, anchor_idx) + self.distance - 1
        chains = (
            content_hashes.take(chain_starts + n * self.distance, mode="clip")
            for n in range(self.chain)
        )
        return distinct(
            hash_rows([word_hashes[anchor_idx], *chains]) >> (64 - SIGNATURE_BITS)
        )

    @cached_property
    def _common_words(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted hashes of all non-content words, and a mask marking the anchors."""
        anchor_hashes = hash_words(
            [_LINE_START, *(word.encode() for word in self.anchors)]
        )
        stop_hashes = np.union1d(
            anchor_hashes, hash_words([word.encode() for word in self.stop_words])
        )
        return stop_hashes, np.isin(stop_hashes, anchor_hashes)


def fingerprint(text: ColumnOrName, spot_sigs: SpotSigs = SpotSigs()) -> Column:
    """Return the full text's signatures as a sorted array (empty for null or empty text)."""
    return make_text_udf(spot_sigs.signatures, "array<long>")(text)


def to_hex_string(signatures: ColumnOrName) -> Column:
    """Format a fingerprint as space-separated hexadecimal signatures."""
    return lower(array_join(transform(signatures, F.hex), " "))


def length_partition(signatures: ColumnOrName, threshold: float) -> Column:
    """Return the length partition, which differs by at most 1 for pairs meeting ``threshold``."""
    return floor(log1p(F.size(signatures)) / _partition_width(threshold))


def thresholded_jaccard(
    left: ColumnOrName, right: ColumnOrName, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    A length filter skips the comparison for pairs that cannot reach the threshold.
    """
    if not threshold:
        return jaccard(left, right)
    partition_gap = F.abs(
        length_partition(left, threshold) - length_partition(right, threshold)
    )
    sizes = (F.size(left), F.size(right))
    cutoff = threshold - SLACK
    may_match = (partition_gap <= 1) & (least(*sizes) >= cutoff * greatest(*sizes))
    return when(
        may_match & (jaccard(left, right) >= cutoff), jaccard(left, right)
    ).otherwise(0.0)


def cluster_by_fingerprint(
    docs: DataFrame, threshold: float = 0.8, spot_sigs: SpotSigs = SpotSigs()
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) by fingerprint; return doc_id, class_id and n_links per row.

    The result is exact. Sets that meet the threshold share a signature in their prefixes (prefix
    filtering), so only the prefix is indexed, in the set's own length partition and the next.
    Texts with no words have no links. Ids may be null or duplicated, and duplicate rows are linked
    to each other. Other columns are ignored, and an empty input returns no rows.
    """
    width = _partition_width(threshold)

    def compute_buckets(signatures: np.ndarray) -> np.ndarray:
        size = len(signatures)
        prefix = signatures[: size - math.ceil((threshold - SLACK) * size) + 1].view(
            np.uint64
        )
        partition = int(math.log1p(size) / width)
        partitions = np.array([partition, partition + 1], np.uint64)
        return distinct(
            hash_rows([np.tile(prefix, 2), np.repeat(partitions, len(prefix))])
        )

    return cluster_by_similarity(
        docs, SetSimilarityMethod(spot_sigs.signatures, compute_buckets, threshold)
    )


def _words_and_line_starts(text: str) -> list[bytes]:
    """Tokenize text into lowercase runs of word characters and line-start sentinels.

    Splitting bytes is much faster than regex matching.
    """
    text = f"\n{text.lower()}"
    normalized = text if text.isascii() else _NON_ASCII_SEPARATOR.sub(" ", text)
    return (
        normalized.encode()
        .translate(_TO_SPACES)
        .replace(b"\n", b" %b " % _LINE_START)
        .split()
    )


def _partition_width(threshold: float) -> float:
    """Return the maximum difference in log length allowed by ``threshold``, plus a margin."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie between 0 and 1")
    return 1e-6 - math.log(threshold)
