"""All names, addresses, numbers and credentials in these tests are synthetic."""

import ipaddress
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runrate.llm import queries
from runrate.llm.person_names import GIVEN_NAMES
from runrate.llm.pii import pseudonymize, replace_pii
from runrate.llm.surrogates import SurrogateGenerator, iban_remainder, luhn_sum
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

SURROGATES = SurrogateGenerator("a key for the tests")


def extract_surrogates(
    text: str, generator: SurrogateGenerator = SURROGATES
) -> list[str]:
    replaced, entities = pseudonymize(text, generator)
    return [replaced[start:end] for _, start, end in entities]


@pytest.mark.parametrize(
    "kind, original, form",
    [
        (
            "email",
            "Jo.Doe42@mail.example.com",
            r"[A-Z]\w\.[A-Z]\w\w\d\d@\w{4}\.\w{7}\.com",
        ),
        ("phone", "+1 (202) 555-0143", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
        ("phone", "+44 20 7946 0958", r"\+44 \d\d \d{4} \d{4}"),
        ("card", "4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
        ("card", "378282246310005", r"3\d{14}"),
        ("iban", "DE89 3704 0044 0532 0130 00", r"DE\d\d( \d{4}){4} \d\d"),
        ("national_id", "078-05-1120", r"0\d\d-\d\d-\d{4}"),
        ("ip_address", "192.0.2.17", r"\d{3}\.\d\.\d\.\d\d"),
        ("ip_address", "2001:db8::8a2e:7334", r"\d{4}:[a-f]{2}\d::[0-9a-f]{4}:\d{4}"),
        ("secret", 'TOKEN = "00ff00ff00ff00ff"', r'TOKEN = "[0-9a-f]{16}"'),
        ("secret", "AKIA" + "TEST0000" * 2, r"AKIA[0-9A-Z]{16}"),
        ("secret", "sk_test_" + "made0up0" * 3, r"sk_test_\w{24}"),
        ("secret", "Bearer " + "Made0Up0" * 3, r"Bearer ([A-Z]\w{3}\d[A-Z]\w\d){3}"),
        ("secret", "eyJmade0up0.made0up0.made0up0", r"eyJ\w{8}\.\w{8}\.\w{8}"),
        (
            "secret",
            "sql://admin:madeup@localhost/db",
            r"sql://admin:[a-z]{6}@localhost/db",
        ),
        ("secret", 'password = "m@de!up#1"', r'password = "\w@\w\w!\w\w#\d"'),
        (
            "secret",
            "PRIVATE KEY-----\nMade+Up0\n-----END",
            r"PRIVATE KEY-+\n\w{4}\+\w{3}\n-+END",
        ),
        ("email", "o'made%up@example.com", r"[aeiu]'\w{4}%\w\w@\w{7}\.com"),
        ("mac_address", "00:00:5E:00:53:AF", r"([0-9A-F]{2}:){5}[A-F]{2}"),
        ("phone", "Tel. 030 23125000", r"Tel\. 0\d\d \d{8}"),
        ("phone", "01 99 00 12 34", r"0\d( \d\d){4}"),
        ("street_address", "12 Old Sample Street", r"\d\d [A-Z]\w\w [A-Z]\w{5} Street"),
        ("street_address", "Musterstraße 7a", r"[A-Z]\w{5}straße \d[a-z]"),
        ("street_address", "3, rue de la Fable", r"\d, rue de la [A-Z]\w{4}"),
        ("street_address", "Calle del Ejemplo, 45", r"Calle del [A-Z]\w{5}o, \d\d"),
    ],
)
def test_surrogate_preserves_entity_type_and_format(kind, original, form):
    replaced, entities = pseudonymize(f"😀 see {original}!! now", SURROGATES)
    assert [entity[0] for entity in entities] == [kind]
    assert re.fullmatch(f"😀 see {form}!! now", replaced)
    assert original not in replaced


def test_checksums_and_ranges_stay_valid():
    card, account, address = extract_surrogates(
        "4111111111111111, GB82WEST12345698765432, 255.0.10.199"
    )
    assert luhn_sum(card) == 0
    assert iban_remainder(account) == 1
    assert ipaddress.IPv4Address(address)


@pytest.mark.parametrize(
    "account", ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332"]
)
@pytest.mark.parametrize("rest", [" BIC", " 2024 EUR"])
def test_iban_boundary_is_determined_by_checksum(account, rest):
    replaced, entities = pseudonymize(account + rest, SURROGATES)
    assert entities == [("iban", 0, len(account))]
    assert replaced.endswith(rest) and account not in replaced


def test_detects_names_with_particles_and_after_introductions():
    assert len(extract_surrogates("by Peter van der Muster")) == 2
    assert " van der " in pseudonymize("by Peter van der Muster", SURROGATES)[0]
    _, surname, second_mention = extract_surrogates(
        "My name is Xavo Okaro. Call me Okaro."
    )
    assert surname == second_mention != "Okaro"


@pytest.mark.parametrize(
    "scrap", ["b.", "a'", "eyJ-", "://a:", "password=", "1 Ab ", "Ab de "]
)
def test_repetitive_text_takes_linear_time(scrap):
    start_time = time.process_time()
    pseudonymize("a@" + scrap * (400_000 // len(scrap)), SURROGATES)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "name, script, gender, surname_form",
    [
        ("Mary Smith", "latin", "female", "[A-Z][a-z]{4}"),
        ("Peter Kowalski", "latin", "male", "[A-Z][a-z]{4}ski"),
        ("Ольга Петрова", "cyrillic", "female", "[А-Я][а-яё]{3}ова"),
        ("Νίκος Παππάς", "greek", "male", "[Α-Ω][ά-ώ]{5}"),
    ],
)
def test_name_surrogates_preserve_gender_and_script(name, script, gender, surname_form):
    given_name, surname = extract_surrogates(f"by {name}.")
    assert given_name.lower() in GIVEN_NAMES[script, gender].split()
    assert re.fullmatch(surname_form, surname)
    assert not {given_name, surname} & set(name.split())


def test_all_mentions_of_an_entity_map_to_same_surrogate():
    text = (
        "Mary Smith (mary.smith@example.com) wrote. Ms. Smith, or SMITH, signs as Mary."
    )
    given_name, surname, email, *later_mentions = extract_surrogates(text)
    assert email.startswith(f"{given_name}.{surname}@".lower())
    assert later_mentions == [surname, surname.upper(), given_name]
    phones = extract_surrogates("+1 (202) 555-0143") + extract_surrogates(
        "Another text: 202.555.0143"
    )
    assert len({re.sub(r"\D", "", phone) for phone in phones}) == 1
    assert extract_surrogates("+44 20 7946 0958") == extract_surrogates("020 7946 0958")


def test_surrogates_are_unique_and_differ_from_originals():
    numbers = [f"{number:03}" for number in range(1000)]
    words = [
        a + b + c + d for a in "jlm" for b in "aeiou" for c in "nrs" for d in "aeiou"
    ]
    for values, generate in ((numbers, SURROGATES.digits), (words, SURROGATES.name)):
        surrogates = list(map(generate, values))
        assert len(set(surrogates)) == len(values)
        assert all(old != new for old, new in zip(values, surrogates))


def test_surrogate_is_regenerated_on_collision_with_input_text():
    (default_surrogate,) = extract_surrogates("192.0.2.17")
    surrogates = extract_surrogates(f"192.0.2.17 and {default_surrogate}")
    assert len({"192.0.2.17", default_surrogate, *surrogates}) == 4


def test_surrogates_stay_unique_when_name_pool_is_exhausted():
    names = GIVEN_NAMES["greek", "female"].title().split()
    surrogates = extract_surrogates(", ".join(f"{name} Παππά" for name in names))[::2]
    assert len({*names, *surrogates}) == 2 * len(names)


def test_surrogates_depend_on_the_key():
    assert extract_surrogates("202-555-0143") != extract_surrogates(
        "202-555-0143", SurrogateGenerator("another")
    )
    with pytest.raises(ValueError):
        SurrogateGenerator("")


def test_text_without_pii_is_unchanged():
    text = (
        "The General Public License, version 3.1.4.1.5 of 2024-01-31 at 12:30:45, costs 1,299.00. "
        "Pi is 3.1415926535897932, std::vector has @override, and the password: forgotten. "
        'Set password = "********" or password = "${FROM_ENV}" at https://example.com:8080/a. '
        "Wall Street fell 3 points, by fax 2024-01-31."
    )
    assert pseudonymize(text, SURROGATES) == (text, [])


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["Dr. ", "Mary ", "@x.com", "+1", "555", " ", "-"]) | st.text()
    )
)
def test_arbitrary_text_yields_valid_entity_spans(fragments):
    replaced, entities = pseudonymize("".join(fragments), SURROGATES)
    assert all(0 <= start < end <= len(replaced) for _, start, end in entities)


def test_handles_nulls_long_texts_extra_columns_and_empty_input(spark):
    long_text = f"{prose(1, 100_000)} {'a.' * 50_000} 192.0.2.17"
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, long_text, long_text]), "entities"
    )
    *edge_case_rows, first, second = collect_sorted_by_id(replace_pii(docs, "key"))
    assert [(row["text"], row["entities"]) for row in edge_case_rows] == [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    assert first["text"] == second["text"] != long_text
    assert first["entities"] == [
        {"kind": "ip_address", "start": len(long_text) - 10, "end": len(long_text)}
    ]
    assert replace_pii(make_documents(spark, []), "key").collect() == []


def test_replaces_only_pii_in_sample_documents(spark, larger_tables):
    pii_pattern = re.compile(
        r"\S+@\S+com|\(\d{3}\) 555-\d{4}|\b\d{16}\b|\d+(?:\.\d+){3}|\b[0-9a-fA-F]{40}\b"
    )
    replaced = queries.pseudonymized_texts(spark, larger_tables)
    assert get_physical_plan(replaced).count("ArrowEvalPython") == 1
    docs = collect_sorted_by_id(queries.read_table(spark, larger_tables, "documents"))
    for row, doc in zip(collect_sorted_by_id(replaced), docs, strict=True):
        pii_values = pii_pattern.findall(doc["text"])
        assert row["n_entities"] == len(pii_values)
        assert not any(value in row["text"] for value in pii_values)
        assert pii_values or row["text"] == doc["text"]
