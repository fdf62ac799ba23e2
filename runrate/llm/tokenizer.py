"""Batch encoding with ``tokenizers``, using a cache to avoid re-encoding repeated words."""

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Pre-tokenizer pattern for vocabularies with end-of-word markers. Matches contractions, letters,
# a single digit, or other symbols.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Every slice of texts scans the whole cache, so slices are larger than usual to amortize the cost.
CACHE_BYTES = 56 * 2**20
CACHED_SLICE_BYTES = 4 * 2**20
WORDS_AT_ONCE = 2**16
MOST_CHUNKS = 128

# A digit is always a separate token, regardless of the adjacent characters.
_SEPARATOR = "0"

_SPACE, _LETTER, _PUNCTUATION = 1, 2, 3
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(b" \t\n\v\f\r")] = _SPACE
_BYTE_KINDS[[byte for byte in range(128) if chr(byte).isalpha()]] = _LETTER
_BYTE_KINDS[list(b'!"#$%&()*,-./:;?')] = _PUNCTUATION


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The file only needs to exist on the driver; executors receive its contents with their tasks.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ[TOKENIZER_FOLDER_VARIABLE], DEFAULT_TOKENIZER)
    )
    return file.read_text(encoding="utf-8")


def encodes_word_by_word(config: dict) -> bool:
    """Check whether encoding each word from :func:`split_words` matches encoding the full text."""
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pre_tokenizer = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        normalizers == WORD_NORMALIZERS
        and pre_tokenizer.get("pattern") == {"Regex": WORD_SPLIT}
        and len(split_words(pa.array(added_tokens, pa.string()))[0])
        == len(added_tokens)
        and _SEPARATOR not in "".join(added_tokens)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly before whitespace and between a letter and punctuation.

    Returns a flat array of words and an array of offsets: the index of each text's first word,
    followed by the total word count.
    """
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.string())])
    _, offset_buffer, data = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1)
    byte_classes = _BYTE_KINDS[np.frombuffer(data, np.uint8, text_offsets[-1])]
    left, right = byte_classes[:-1], byte_classes[1:]
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = (left != _SPACE) & (right == _SPACE)
    is_boundary[1:-1] |= (left == _LETTER) & (right == _PUNCTUATION)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    )
    return words, np.searchsorted(word_offsets, text_offsets)


class WordCache:
    """A size-bounded cache of the list of numbers that ``compute`` returns for each word."""

    def __init__(
        self, compute: Callable[[list[str]], pa.ListArray], kind: pa.DataType
    ) -> None:
        self._compute = compute
        self._known = pa.schema(
            {"word": pa.string(), "list": pa.list_(kind)}
        ).empty_table()

    def expand(self, texts: pa.Array) -> pa.ListArray:
        """Return the concatenated per-word lists for each text."""
        words, text_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        lists = self._lists_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(lists.offsets.take(text_offsets), lists.values)

    def _lists_of(self, distinct_words: pa.Array) -> pa.ListArray:
        # Look up the cached words in the input, so the cache needs no hash table of its own.
        positions = pc.index_in(self._known["word"], distinct_words)
        chunks = self._known["list"].filter(positions.is_valid()).chunks
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        for start in range(0, len(misses), WORDS_AT_ONCE):
            words = distinct_words.take(misses[start : start + WORDS_AT_ONCE])
            chunks.append(self._compute(words.tolist()))
            self._remember(pa.table([words, chunks[-1]], schema=self._known.schema))
        combined = pa.chunked_array(chunks, self._known["list"].type).combine_chunks()
        return combined.take(np.argsort(np.append(hits, misses)))

    def _remember(self, new_entries: pa.Table) -> None:
        cache = pa.concat_tables([self._known, new_entries])
        if cache.nbytes > CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half when full.
            cache = cache[: len(cache) // 2]
        self._known = (
            cache.combine_chunks() if cache["word"].num_chunks > MOST_CHUNKS else cache
        )


class Encoder:
    """Encodes texts to the same token ids as ``tokenizers``, without adding special tokens.

    Broadcast the encoder so each worker reuses its cache across tasks.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._word_by_word = encodes_word_by_word(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        if self._word_by_word:
            return self._cache.expand(texts)
        return pa.array(
            [self._ids(text or "") for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, as Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words, pa.int32())

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in separator-delimited batches, then split the token ids by word."""
        lines = (f" {_SEPARATOR} ".join((*batch, "")) for batch in batched(words, 256))
        ids = np.concatenate([self._ids(line) for line in lines], dtype=np.int32)
        separator_idx = np.flatnonzero(ids == self._ids(_SEPARATOR))
        word_ends = separator_idx[
            np.cumsum([word.count(_SEPARATOR) + 1 for word in words]) - 1
        ]
        offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))

    def _ids(self, text: str) -> list[int]:
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids
