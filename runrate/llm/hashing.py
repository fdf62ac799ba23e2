"""64-bit hashes of words and n-grams, deterministic across machines and runs."""

from collections.abc import Iterable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The odd number nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[str] | Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return one hash per row of equal-length unsigned ``columns``. Column order matters."""
    hashes = np.uint64(1)
    for column in columns:
        hashes = (hashes ^ column) * HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the unique ``hashes`` in ascending order, as signed int64 to match Spark's LongType."""
    hashes = np.sort(hashes.view(np.int64))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
