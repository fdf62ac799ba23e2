"""Keyed pseudonymization of PII that preserves type, format, script and gender.

Each value belongs to a finite domain, such as numbers of a given length, names of one gender and
script, or words of one shape. The key defines a secret cyclic permutation of that domain, and a
value's surrogate is its successor in the cycle. No value maps to itself, and the mapping is
deterministic and one-to-one across all documents without a shared lookup table.
"""

import hashlib
import math
import re
import string
import unicodedata
from collections.abc import Sequence

from runrate.llm.person_names import (
    ALPHABETS,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    PARTICLES,
    STREET_TYPES,
)

FEISTEL_ROUNDS = 8
# Longer values are permuted in chunks of this many characters to keep the integers small.
STRETCH = 64

# Access token prefixes of well-known services.
TOKEN_PREFIX = r"gh[opsu]_|github_pat_|glpat-|sk-|[rs]k_(?:live|test)_|xox[bp]-"

NAME_POOLS = {
    name: pool for pool in map(str.split, GIVEN_NAMES.values()) for name in pool
}

_ALPHABET_OF = {char: alphabet for alphabet in ALPHABETS for char in alphabet}
# Left unchanged because they do not round-trip through uppercase.
_FIXED_LETTERS = "ßς"
# In a secret, hexadecimal digits stay hexadecimal.
_SECRET_ALPHABETS = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
)
_SECRET_ALPHABET_OF = {
    char: alphabet for alphabet in _SECRET_ALPHABETS for char in alphabet
}
_SECRET_PREFIX = re.compile(rf"aiza|akia|eyj|{TOKEN_PREFIX}|")
_STREET_WORDS = {
    *PARTICLES,
    *(kind.lower() for kinds in STREET_TYPES.values() for kind in kinds),
}
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


class SurrogateGenerator:
    """Generates surrogates, with one method per entity type.

    Each method takes and returns a value in lowercase canonical form.
    """

    def __init__(self, key: str | bytes) -> None:
        if not key:
            raise ValueError("surrogates need a secret key")
        self._key = hashlib.sha256(
            key.encode() if isinstance(key, str) else key
        ).digest()

    def name(self, word: str) -> str:
        """Replace a given name, preserving gender and script. Other words keep shape and suffix."""
        if word in NAME_POOLS:
            return self._next([word], [NAME_POOLS[word]])[0]
        suffix = _gendered_ending(word)
        stem = word.removesuffix(suffix)
        alphabets = [
            _ALPHABET_OF.get(char) or _unicode_neighbours(char) for char in stem
        ]
        while True:
            stem = "".join(self._next(stem, alphabets))
            if (
                stem + suffix not in NAME_POOLS
                and _gendered_ending(stem + suffix) == suffix
            ):
                return stem + suffix

    def email(self, address: str) -> str:
        """Replace each word before the TLD as a name, to match the owner's surrogate name."""
        body, dot, tld = address.rpartition(".")
        return (
            re.sub(r"[^\W\d_]+|\d+", lambda match: self.name(match[0]), body)
            + dot
            + tld
        )

    def street(self, address: str) -> str:
        """Replace the street name and house number, preserving the street type."""

        def replace_word(match: re.Match) -> str:
            if (word := match[0]) in _STREET_WORDS:
                return word
            if word[0] in string.digits:
                return self.digits(word)
            street_type = next(filter(word.endswith, STREET_TYPES["de"]), "")
            return self.name(word.removesuffix(street_type)) + street_type

        return re.sub(r"[^\W\d_]+|[0-9]+", replace_word, address)

    def digits(self, number: str) -> str:
        """Return a number of the same length, with a leading zero only if the input had one."""
        leading_digits = "0" if number[0] == "0" else string.digits[1:]
        return "".join(
            self._next(number, [leading_digits, *[string.digits] * (len(number) - 1)])
        )

    def card(self, number: str) -> str:
        """Replace a card number, preserving its network digit and Luhn validity."""
        body = number[0] + self.digits(number[1:-1])
        return body + str((luhn_sum(number) - luhn_sum(body + "0")) % 10)

    def iban(self, account: str) -> str:
        """Return an IBAN with the same country code and valid check digits."""
        country = account[:2]
        bban = self.secret(account[4:])
        return f"{country}{98 - iban_remainder(country + '00' + bban):02}{bban}"

    def ipv4(self, address: str) -> str:
        """Return a valid IPv4 address with the same number of digits in each octet."""
        octets = [int(octet) for octet in address.split(".")]
        ranges = [_OCTETS_BY_DIGITS[len(str(octet))] for octet in octets]
        return ".".join(map(str, self._next(octets, ranges)))

    def secret(self, value: str) -> str:
        """Replace a secret, preserving its vendor prefix, length and character classes."""
        prefix = _SECRET_PREFIX.match(value)[0]
        body = value.removeprefix(prefix)
        return prefix + "".join(
            self._next(body, [_SECRET_ALPHABET_OF.get(c, c) for c in body])
        )

    def _next(self, items: Sequence, domains: Sequence[Sequence]) -> list:
        """Return the successor of ``items`` in the keyed cycle, given one domain per item."""
        successor = []
        for start in range(0, len(items), STRETCH):
            chunk_domains = domains[start : start + STRETCH]
            rank = 0
            for item, domain in zip(items[start : start + STRETCH], chunk_domains):
                rank = rank * len(domain) + domain.index(item)
            size = math.prod(map(len, chunk_domains))
            rounds = range(FEISTEL_ROUNDS)
            cycle_position = self._shuffle(rank, size, rounds)
            rank = self._shuffle((cycle_position + 1) % size, size, rounds[::-1])
            for domain in chunk_domains:
                size //= len(domain)
                successor.append(domain[rank // size % len(domain)])
        return successor

    def _shuffle(self, value: int, size: int, rounds: range) -> int:
        """Apply a keyed Feistel permutation of ``range(size)``. Reverse ``rounds`` to invert it."""
        modulus = math.isqrt(size - 1) + 1
        while True:
            left, right = divmod(value, modulus)
            for round_idx in rounds:
                digest = hashlib.blake2b(
                    b"%x %x %x" % (size, round_idx, right), key=self._key
                ).digest()
                left, right = right, (int.from_bytes(digest) - left) % modulus
            if (value := right * modulus + left) < size:
                return value


def luhn_sum(number: str) -> int:
    """Return the Luhn checksum of a card number, which is 0 if the number is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10


def iban_remainder(account: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def _gendered_ending(word: str) -> str:
    return next(
        (suffix for suffix in GENDERED_ENDINGS if word[2:].endswith(suffix)), ""
    )


def _unicode_neighbours(char: str) -> str:
    """Build a fallback alphabet for other scripts from nearby code points of the same category."""
    if not char.isalnum() or char in _FIXED_LETTERS:
        return char
    start = ord(char) // 32 * 32
    category = unicodedata.category(char)
    same_category = (
        c
        for c in map(chr, range(start, start + 32))
        if unicodedata.category(c) == category
    )
    return "".join(
        c for c in same_category if c not in _ALPHABET_OF and c not in _FIXED_LETTERS
    )
