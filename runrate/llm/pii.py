"""Pseudonymize PII and credentials with realistic surrogates, so that text still reads naturally.

Detectors find secrets, account, card, phone and social security numbers, email, network and street
addresses, and person names. :mod:`runrate.llm.surrogates` generates a keyed surrogate of the same
type for each. Processing is row by row, needs no shuffle and is deterministic across task retries.
"""

import ipaddress
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame

from runrate.functions.columns import ColumnOrName
from runrate.llm.batches import make_text_udf
from runrate.llm.person_names import INTRODUCTIONS, PARTICLES, STREET_TYPES, TITLES
from runrate.llm.surrogates import (
    NAME_POOLS,
    TOKEN_PREFIX,
    SurrogateGenerator,
    iban_remainder,
    luhn_sum,
)

MAX_SURROGATE_ATTEMPTS = 100


class Detector(NamedTuple):
    """Detects one entity type. Only texts that match the ``cue`` prefilter are searched.

    Characters matching ``significant`` form the value; the rest are formatting and are preserved.
    A match that fails validation is retried with up to ``spare_words`` trailing words removed.
    """

    kind: str
    cue: str
    pattern: str
    significant: str
    draw: Callable[[SurrogateGenerator, str], str]
    accepts: Callable[[str], bool] = bool
    spare_words: int = 0


class Mention(NamedTuple):
    """The span of a detected entity and its normalized value (lowercase, without formatting)."""

    start: int
    end: int
    value: str
    detector: Detector


def _is_card(digits: str) -> bool:
    """Accept any 16 digits to catch typos; other lengths need a valid prefix and Luhn checksum."""
    return len(digits) == 16 or digits[0] in "3456" and luhn_sum(digits) == 0


def _is_iban(account: str) -> bool:
    return len(account) >= 15 and iban_remainder(account) == 1


def _is_unmasked(secret: str) -> bool:
    """Reject already masked values, such as a string of asterisks, since they leak nothing."""
    return regex.search("[0-9a-z]", secret) is not None


def _is_ipv6(address: str) -> bool:
    try:
        return ipaddress.IPv6Address(address).packed[0] != 0 and len(address) > 8
    except ValueError:
        return False


_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_SECRET_LABEL = r"(?i:token|secret|passw(?:or)?d|(?:api|access|private|secret)[_-]?key)"
_PASSWORD_CHAR = r"[\w+/=!@#$%^&*?-]"
_CAPITALIZED = r"(?:\p{Lu}')?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_PARTICLES = rf"(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
_STREET = {
    language: f"(?:{'|'.join(kinds)})" for language, kinds in STREET_TYPES.items()
}
_PROPER_NAME = rf"(?: {_PARTICLES}{_CAPITALIZED}){{1,3}}"
_HOUSE_NUMBER = r"(?<![\w.,-])[1-9][0-9]{0,3}[A-Za-z]?(?!\w|[.,][0-9])"

# In order of precedence: each detector's matches are masked before the next one runs.
DETECTORS = (
    Detector(
        "secret",
        "PRIVATE KEY",
        r"PRIVATE KEY-----\K[0-9A-Za-z+/=\s\\]++(?=-----END)",
        r"(?<!\\)[0-9A-Za-z]",
        SurrogateGenerator.secret,
    ),
    Detector(
        "secret",
        "@",
        r"://[^\s/:@]*+:\K[^\s/@]++(?=@)",
        ".",
        SurrogateGenerator.secret,
        _is_unmasked,
    ),
    Detector(
        "secret",
        "[=:]",
        rf"(?i:passw(?:or)?d)[\"']? *+[=:] *+(?:([\"'])\K{_PASSWORD_CHAR}{{8,}}+(?=\1)"
        rf"|\K(?={_PASSWORD_CHAR}{{0,64}}[0-9]){_PASSWORD_CHAR}{{8,}}+)",
        ".",
        SurrogateGenerator.secret,
        _is_unmasked,
    ),
    Detector(
        "email",
        "@",
        r"(?<![\w.+%-])(?:[\w.+%-]++')?[\w.+%-]++@(?:[\w-]++\.){1,127}\p{L}{2,}+",
        ".",
        SurrogateGenerator.email,
    ),
    Detector(
        "secret",
        "eyJ",
        r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
        ".",
        SurrogateGenerator.secret,
    ),
    Detector(
        "secret",
        "Bearer ",
        r"\bBearer \K(?=[\w+/=-]{0,64}[0-9])[\w+/=-]{16,}+",
        ".",
        SurrogateGenerator.secret,
    ),
    Detector(
        "secret",
        "[=:]",
        rf"{_SECRET_LABEL}[\"']? *+[=:] *+"
        r"(?:[\"']\K[\w+/.=-]{8,}+|\K(?=[\w+/=-]{0,64}[0-9])[\w+/=-]{8,}+)",
        ".",
        SurrogateGenerator.secret,
    ),
    Detector(
        "secret",
        "[0-9_-]|AKIA|AIza",
        rf"\b(?:AKIA[0-9A-Z]{{16}}\b|(?:AIza|{TOKEN_PREFIX})[0-9A-Za-z_-]{{20,}}+)",
        ".",
        SurrogateGenerator.secret,
    ),
    Detector(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b",
        r"\w",
        SurrogateGenerator.iban,
        _is_iban,
        spare_words=3,
    ),
    Detector(
        "ip_address",
        "[0-9]",
        rf"(?<!\w|[0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.[0-9])",
        ".",
        SurrogateGenerator.ipv4,
    ),
    Detector(
        "ip_address",
        "[=:]",
        r"(?<![\w:])(?i:[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){2,7})(?![\w:])",
        ".",
        SurrogateGenerator.secret,
        _is_ipv6,
    ),
    Detector(
        "mac_address",
        "[=:]",
        r"(?<![\w:])(?i:[0-9a-f]{2}(?::[0-9a-f]{2}){5})(?![\w:])",
        ".",
        SurrogateGenerator.secret,
    ),
    Detector(
        "phone",
        "[0-9]",
        r"(?<!\w)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)",
        "[0-9]",
        SurrogateGenerator.digits,
    ),
    Detector(
        "card",
        "[0-9]",
        r"(?<![\w+]|[0-9]\.)(?:[0-9]{13,19}|[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
        r"|[0-9]{6}\1[0-9]{5}))(?!\w)",
        "[0-9]",
        SurrogateGenerator.card,
        _is_card,
    ),
    Detector(
        "phone",
        "[0-9]",
        r"(?<!\w)\+(?:[17]|[0-9]{3}(?=[ .-])|[0-9]{2})[ .-]?"
        r"\K\(?[0-9](?:\)?[ .-]?[0-9]){6,11}(?!\w)",
        "[0-9]",
        SurrogateGenerator.digits,
    ),
    Detector(
        "national_id",
        "[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "[0-9]",
        SurrogateGenerator.digits,
    ),
    # Without its leading zero, a national number has the same value as its international form.
    Detector(
        "phone",
        "[0-9]",
        r"\b(?i:t[eé]l|tel[eé]fono?|(?:t[eé]l[eé])?phone|mobile?|móvil|fax)[.:]{0,2} *+"
        r"\(?0?\K(?![0-9]{4}-[0-9]{2}-)[1-9](?:\)?[ ./-]?[0-9]){6,11}(?!\w)"
        r"|(?<!\w|[0-9][ .,-])0\K[1-9](?:(?:[ .][0-9]{2}){4}|[0-9]{1,2} [0-9]{3,4} [0-9]{4})"
        r"(?!\w|[ .][0-9])",
        "[0-9]",
        SurrogateGenerator.digits,
    ),
    Detector(
        "street_address",
        "[0-9]",
        rf"{_HOUSE_NUMBER}(?:{_PROPER_NAME} {_STREET['en']}\b|,? {_STREET['fr']}{_PROPER_NAME})"
        rf"|\b(?:\p{{Lu}}\p{{Ll}}++(?<={_STREET['de']})|{_STREET['es']}{_PROPER_NAME},?) {_HOUSE_NUMBER}",
        ".",
        SurrogateGenerator.street,
    ),
)

_TITLE = "|".join(TITLES)
_PERSON_DETECTOR = Detector(
    "person",
    rf"\p{{Lu}}\p{{Ll}}++ {_PARTICLES}\p{{Lu}}|\.(?<=\b(?:{_TITLE})\.)",
    rf"\b(?:(?:{_TITLE})\.? ){{0,3}}+{_CAPITALIZED}"
    rf"(?: (?:\p{{Lu}}\. )?{_PARTICLES}{_CAPITALIZED})*+",
    ".",
    SurrogateGenerator.name,
)
_INTRODUCED_NAME = rf"\b(?i:{'|'.join(INTRODUCTIONS)})\K{_PROPER_NAME}"


def replace_pii(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Replace PII throughout ``text`` with surrogates and add ``entities`` (kind, start, end).

    A value maps to the same surrogate regardless of formatting, and partial names are replaced
    consistently with the full name. Anyone with ``key`` can reverse the mapping, so keep it secret.
    Null text stays null, with no entities. An existing ``entities`` column is overwritten,
    duplicate rows are preserved, and empty input returns no rows.
    """
    pseudonymized = pseudonymize_column("text", key)
    return docs.withColumns(
        {name: pseudonymized[name] for name in ("text", "entities")}
    )


def pseudonymize_column(text: ColumnOrName, key: str | bytes) -> Column:
    """Pseudonymize any column as in :func:`replace_pii`; return a struct of text and entities."""
    generator = SurrogateGenerator(key)
    return_type = (
        "struct<text string, entities array<struct<kind string, start int, end int>>>"
    )
    return make_text_udf(lambda value: pseudonymize(value, generator), return_type)(
        text
    )


def pseudonymize(
    text: str | None, generator: SurrogateGenerator
) -> tuple[str | None, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the spans of its surrogates, in code points."""
    if not text:
        return text, []
    mentions = find_mentions(text)
    surrogates = _assign_surrogates(mentions, generator)
    segments = []
    entities = []
    read_pos = 0
    write_pos = 0
    for start, end, value, detector in mentions:
        surrogate = _apply_original_format(surrogates[value], text[start:end], detector)
        write_pos += start - read_pos
        segments += text[read_pos:start], surrogate
        entities.append((detector.kind, write_pos, write_pos + len(surrogate)))
        read_pos = end
        write_pos = write_pos + len(surrogate)
    return "".join([*segments, text[read_pos:]]), entities


def find_mentions(text: str) -> list[Mention]:
    """Return all detected PII mentions, non-overlapping and sorted by position."""
    mentions = []
    cue_hits = {
        cue: regex.search(cue, text) for cue in {detector.cue for detector in DETECTORS}
    }
    for detector in DETECTORS:
        if cue_hits[detector.cue]:
            text = _detect_and_mask(detector, text, mentions)
    if names := set(_find_name_parts(text)):
        words = (
            m
            for m in regex.finditer(r"\b\p{Lu}\p{L}++", text)
            if _lower_preserving_length(m[0]) in names
        )
        mentions += [
            Mention(*word.span(), _lower_preserving_length(word[0]), _PERSON_DETECTOR)
            for word in words
        ]
    return sorted(mentions)


def _detect_and_mask(detector: Detector, text: str, mentions: list[Mention]) -> str:
    """Append the detector's matches to ``mentions`` and return the text with them masked."""

    def record_and_mask(match: regex.Match) -> str:
        for n_dropped in range(detector.spare_words + 1):
            candidate = match[0].rsplit(" ", n_dropped)[0]
            start = match.start()
            value = _lower_preserving_length(
                "".join(regex.findall(detector.significant, candidate))
            )
            if detector.accepts(value):
                mentions.append(Mention(start, start + len(candidate), value, detector))
                return "\0" * len(candidate) + match[0][len(candidate) :]
        return match[0]

    return regex.sub(detector.pattern, record_and_mask, text)


def _find_name_parts(text: str) -> Iterator[str]:
    """Yield parts of names that follow an introduction or title, or start at a known given name."""
    # Only a phrase's first letter may vary in case, so a substring check rules out most texts.
    if any(phrase[1:] in text for phrase in INTRODUCTIONS):
        for name in regex.findall(_INTRODUCED_NAME, text):
            parts = regex.findall(r"\p{Lu}\p{L}+", name)
            yield from (
                _lower_preserving_length(part) for part in parts if part not in TITLES
            )
    if not regex.search(_PERSON_DETECTOR.cue, text):
        return
    for candidate in regex.findall(_PERSON_DETECTOR.pattern, text):
        words = [
            word for word in candidate.replace(".", "").split() if word not in PARTICLES
        ]
        for index, word in enumerate(words[:-1]):
            start = index + (word in TITLES)
            if (
                word in TITLES
                or word.lower() in NAME_POOLS
                and word != words[index + 1]
            ):
                name = " ".join(
                    part for part in words[start : start + 3] if part not in TITLES
                )
                yield from regex.findall(r"\p{L}{2,}", _lower_preserving_length(name))


def _assign_surrogates(
    mentions: list[Mention], generator: SurrogateGenerator
) -> dict[str, str]:
    """Map each value to a surrogate that collides with no detected value or other surrogate."""
    surrogates = {}
    used = {mention.value for mention in mentions}
    for mention in mentions:
        if mention.value not in surrogates:
            unused = (
                c for c in _generate_candidates(mention, generator) if c not in used
            )
            surrogates[mention.value] = next(unused)
            used.add(surrogates[mention.value])
    return surrogates


def _generate_candidates(
    mention: Mention, generator: SurrogateGenerator
) -> Iterator[str]:
    """Yield surrogates by cycle walking, then numbered fallbacks in case they all collide."""
    value = mention.value
    for _ in range(MAX_SURROGATE_ATTEMPTS):
        yield (value := mention.detector.draw(generator, value))
    yield from (f"{mention.detector.kind}{number}" for number in count(1))


def _apply_original_format(value: str, original: str, detector: Detector) -> str:
    """Apply the separators and capitalization of ``original`` to ``value``."""
    if detector.kind == _PERSON_DETECTOR.kind:
        return value.upper() if original.isupper() else value.capitalize()
    if len(value) != len(regex.findall(detector.significant, original)):
        return value
    chars = iter(value)
    return regex.sub(
        detector.significant,
        lambda match: next(chars).upper() if match[0].isupper() else next(chars),
        original,
    )


def _lower_preserving_length(text: str) -> str:
    """Lowercase ``text`` without changing its length."""
    return text.replace("İ", "I").lower()
