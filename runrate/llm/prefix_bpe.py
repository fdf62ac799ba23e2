"""Prefix token counts by dynamic programming, for byte-pair encoding (BPE) with end-of-word suffixes.

A token sequence is a valid encoding if and only if every adjacent pair re-encodes to itself. Each
prefix therefore has exactly one possible last token: the one compatible with the last token of the
prefix before it. Its count is that shorter prefix's count plus one. A word's last token carries an
end-of-word suffix, so each prefix is solved twice: once as mid-word and once as word-final.
"""

import json
import unicodedata
from collections.abc import Callable, Hashable
from functools import cached_property
from itertools import pairwise
from os.path import commonprefix
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from runrate.llm.tokenizer import WordCache, encodes_word_by_word

CONTRACTIONS = frozenset({"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"})
MAX_CACHE_ENTRIES = 2**19
# Words are processed in sorted order and reuse the states of a common prefix up to this length.
SHARED_CHARS = 32
# No code point below this one combines with the preceding character.
FIRST_COMBINING_MARK = "\N{COMBINING GRAVE ACCENT}"


class _BoundedCache(dict):
    """Memoizes a single-argument function, clearing all entries when full."""

    def __init__(self, function: Callable[[Any], Any]) -> None:
        self._function = function

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        return self.setdefault(key, self._function(key))


class _PrefixState(NamedTuple):
    """The state needed to extend a prefix. Its size is bounded by the longest token."""

    tokens: int
    # The character class that would continue the last word, and that word's trailing symbols.
    kind: str | None = None
    symbols: str = ""
    # (last token, count) before each of those symbols and after the last, if the word continues.
    table: tuple[tuple[str, int], ...] = ()
    # The previous state, if it ends in an apostrophe that may still start a contraction.
    apostrophe: Any = None


def _has_same_combining_class(previous: str, mark: str) -> bool:
    """Check for the same nonzero combining class, where ``mark`` cannot reorder or compose."""
    return (
        bool(previous)
        and unicodedata.combining(previous) == unicodedata.combining(mark) > 0
    )


class PrefixCounter:
    """Counts the tokens of all prefixes. Broadcast it so that workers reuse its caches."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        if not (encodes_word_by_word(config) and model.get("end_of_word_suffix")):
            raise ValueError("prefix counts need a byte-pair vocabulary with word ends")
        self._definition = tokenizer_json
        self._end_mark = model["end_of_word_suffix"]
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self._spellings = {
            token.removesuffix(self._end_mark) for token in model["vocab"]
        }
        self._longest = max(map(len, self._spellings))
        self._specials = tuple(token["content"] for token in config["added_tokens"])

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Return the token count after each code point of each text."""
        deltas = self._cache.expand(texts)
        offsets = deltas.offsets.to_numpy()
        counts = deltas.values.to_numpy().astype(np.int32)
        for start, end in pairwise(offsets):
            np.cumsum(counts[start:end], out=counts[start:end])
        return pa.ListArray.from_arrays(offsets, counts)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._steps, pa.int16())

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _normalized(self) -> _BoundedCache:
        return _BoundedCache(self._library.normalizer.normalize_str)

    @cached_property
    def _characters(self) -> _BoundedCache:
        return _BoundedCache(self._describe)

    @cached_property
    def _may_follow(self) -> _BoundedCache:
        return _BoundedCache(self._stay_apart)

    def _steps(self, words: list[str]) -> pa.ListArray:
        """Return the token count delta for each character of each word."""
        deltas = {}
        previous = ""
        states = [_PrefixState(0)]
        for word in sorted(words):
            can_reuse = len(word) <= SHARED_CHARS and max(word) < FIRST_COMBINING_MARK
            del states[len(commonprefix((previous, word))) + 1 if can_reuse else 1 :]
            counts = self._counts(word, states)
            deltas[word], previous = [b - a for a, b in pairwise(counts)], word
        return pa.array([deltas[word] for word in words], pa.list_(pa.int16()))

    def _counts(self, word: str, states: list[_PrefixState]) -> list[int]:
        """Return the token count of every prefix of ``word``, resuming from cached ``states``."""
        counts = [state.tokens for state in states]
        state = before_cluster = states[-1]
        cluster = norm_char = ""
        for char in word[len(counts) - 1 :]:
            added = self._normalized[char]
            if char >= FIRST_COMBINING_MARK and _has_same_combining_class(
                norm_char, char
            ):
                cluster += char
            elif char >= FIRST_COMBINING_MARK and (
                joined := self._joined(cluster, char)
            ):
                # A combining mark may change the preceding characters, which are then reprocessed.
                old, new = joined
                state = state if new.startswith(old) else before_cluster
                cluster = cluster + char
                added = new.removeprefix(old)
            else:
                cluster, before_cluster = char, state
            for norm_char in added:
                state = self._read(state, norm_char)
            if word.endswith(self._specials, 0, len(counts)):
                special = next(
                    s for s in self._specials if word.endswith(s, 0, len(counts))
                )
                state = before_cluster = _PrefixState(counts[-len(special)] + 1)
                cluster = ""
            counts.append(state.tokens)
            if len(states) <= SHARED_CHARS:
                states.append(state)
        return counts

    def _joined(self, cluster: str, char: str) -> tuple[str, str] | None:
        """Normalize ``cluster`` without and with ``char``; return None if they do not combine."""
        normalize = self._library.normalizer.normalize_str
        old = normalize(cluster)
        new = normalize(cluster + char)
        may_reorder = unicodedata.combining(unicodedata.normalize("NFD", char)[0]) > 0
        return (
            (old, new) if may_reorder or new != old + self._normalized[char] else None
        )

    def _read(self, state: _PrefixState, char: str) -> _PrefixState:
        """Return the state after consuming one normalized character."""
        kind, symbols = self._characters[char]
        if state.apostrophe and f"'{state.symbols}{char}" in CONTRACTIONS:
            return self._extend("'", state.apostrophe.table, state.symbols + char, None)
        if kind and kind == state.kind:
            return self._extend(state.symbols, state.table, symbols, kind)
        if state.symbols + char in CONTRACTIONS:
            return self._extend("'", state.table, char, None)
        apostrophe = state if state.symbols == "'" and symbols else None
        return self._extend("", (("", state.tokens),), symbols, kind, apostrophe)

    def _extend(
        self,
        symbols: str,
        table: tuple,
        new_symbols: str,
        kind: str | None,
        apostrophe: Any = None,
    ) -> _PrefixState:
        """Extend a word by applying one step of the recurrence for each of ``new_symbols``."""
        vocab = self._spellings
        is_valid_pair = self._may_follow
        n_tokens = table[-1][1]
        for symbol in new_symbols:
            symbols = (symbols + symbol)[-self._longest :]
            table = table[-self._longest :]
            continuation = n_tokens = None
            for start in range(len(symbols) - 1, -1, -1):
                if (token := symbols[start:]) in vocab:
                    prev_token, count = table[start]
                    if not continuation and is_valid_pair[prev_token, token, ""]:
                        continuation = token, count + 1
                    if (
                        not n_tokens
                        and is_valid_pair[prev_token, token, self._end_mark]
                    ):
                        n_tokens = count + 1
                    if continuation and n_tokens:
                        break
            table += (continuation,)
        return _PrefixState(n_tokens, kind, symbols, table, apostrophe)

    def _stay_apart(self, pair_with_suffix: tuple[str, str, str]) -> bool:
        """Return whether a token pair re-encodes to itself. The left token may be empty."""
        left, right, suffix = pair_with_suffix
        parts = [*left, *right[:-1], right[-1] + suffix]
        no_merge_rank = len(self._ranks)
        while ranks := [
            self._ranks.get(pair, no_merge_rank) for pair in pairwise(parts)
        ]:
            if (min_rank := min(ranks)) == no_merge_rank:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right + suffix] if left else [right + suffix])

    def _describe(self, char: str) -> tuple[str | None, str]:
        """Return a character's pre-tokenizer class, if any, and its byte-level symbols."""
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        symbols = "".join(part for part, _ in pre_tokenize(char))
        kinds = (
            kind
            for kind in ("x", "!")
            if symbols and len(pre_tokenize(kind + char)) == 1
        )
        return next(kinds, None), symbols
