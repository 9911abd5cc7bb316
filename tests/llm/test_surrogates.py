"""Test pseudonymisation of personal data. All people, addresses, numbers and keys are fictional."""

import ipaddress
import re

import pytest

from jobsift.llm.personal_data import GIVEN_NAMES
from jobsift.llm.surrogates import pseudonymise_corpus, replace_personal_data
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_no_python,
    documents,
)
from tests.support import assert_rows, table_rows

TEXTS = {
    "names": "Mary Quillfeather met Dr. Zorn-Abel. Later Quillfeather and Mary wrote to John Quillfeather.",
    "cyrillic": "Это Ольга Примерова и Иван Примеров.",
    "email": "🙂 Write to Jo.Doe7@Mail.example.com or jo.doe7@mail.example.com!",
    "phone": "Call +1 (202) 555-0143, 202.555.0143 or 202.555.0144.",
    "card": "4111 1111 1111 1111 is 4111111111111111",
    "others": "From 192.0.2.17 to DE00 1234 5678 9012 3456 78 for 000-12-3456",
    "network": "Host 2001:db8::8a2e:7334 (2001:DB8::8A2E:7334), 2001:db8:0:1:2:3:4:5c and MAC:00:00:5e:00:53:af.",
    "again": LONG_TEXT + " jo.doe7@mail.example.com",
    "titles": "Dear Dr. Prof",
    "code": "At 12:30:45 face::add printed the digest 16:27:ac:a5:76:28:2d:36.",
    "clean": "Version 1.2.3.4.5 of 2024-01-15 cost 1,204 dollars. Mary had a lamb in New York.",
}
CORPUS_PATTERN = (
    r"[\w.]+@[\w.]+\.com|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b(?:\d+\.){3}\d+\b"
)


def shape(text):
    return re.sub(
        r"\d",
        "9",
        re.sub(r"[^\W\d]", lambda match: "A" if match[0].isupper() else "a", text),
    )


def replaced(spark, key):
    rows = replace_personal_data(
        documents(spark, list(enumerate(TEXTS.values()))), key
    ).collect()
    return {list(TEXTS)[row.doc_id]: row for row in rows}


def surrogates(row):
    return [row.text[span.start : span.end] for span in row.surrogates]


@pytest.fixture(scope="module")
def result(spark):
    return replaced(spark, "test key")


def test_names_preserve_gender_script_and_coreference(result):
    (
        female_name,
        surname,
        doctor_surname,
        repeated_surname,
        repeated_female_name,
        male_name,
        male_surname,
    ) = surrogates(result["names"])
    assert (female_name, surname, surname) == (
        repeated_female_name,
        repeated_surname,
        male_surname,
    )
    assert (
        female_name in GIVEN_NAMES["latin female"].split()
        and male_name in GIVEN_NAMES["latin male"].split()
    )
    assert (
        shape(doctor_surname) == "Aaaa-Aaaa"
        and f"met Dr. {doctor_surname}. Later" in result["names"].text
    )
    assert not re.search(r"Mary\b|John|Quillfeather|Zorn", result["names"].text)
    (
        cyrillic_female_name,
        cyrillic_female_surname,
        cyrillic_male_name,
        cyrillic_male_surname,
    ) = surrogates(result["cyrillic"])
    assert (
        cyrillic_female_name in GIVEN_NAMES["cyrillic female"].split()
        and cyrillic_male_name in GIVEN_NAMES["cyrillic male"].split()
    )
    assert re.fullmatch("[А-Я][а-я]{5}ова", cyrillic_female_surname) and re.fullmatch(
        "[А-Я][а-я]{5}ов", cyrillic_male_surname
    )


@pytest.mark.parametrize("name", ["email", "phone", "card", "others", "network"])
def test_replaces_values_and_preserves_format(result, name):
    assert shape(result[name].text) == shape(TEXTS[name])
    assert len(result[name].surrogates) > 1 and not any(
        value in TEXTS[name] for value in surrogates(result[name])
    )


def test_surrogates_are_consistent_across_formats_and_documents(result):
    mixed_case_email, lowercase_email = surrogates(result["email"])
    assert mixed_case_email.lower() == lowercase_email and lowercase_email.endswith(
        ".com"
    )
    assert result["again"].text == f"{LONG_TEXT} {lowercase_email}"
    international_number, national_number, other_number = (
        re.sub(r"\D", "", number) for number in surrogates(result["phone"])
    )
    assert (
        international_number == "1" + national_number
        and other_number != national_number
    )


@pytest.mark.parametrize("name", ["titles", "code", "clean"])
def test_text_resembling_personal_data_is_unchanged(result, name):
    assert (result[name].text, result[name].surrogates) == (TEXTS[name], [])


def test_surrogates_are_valid_for_their_type(result):
    formatted_card, card_digits = surrogates(result["card"])
    assert formatted_card.replace(" ", "") == card_digits and card_digits[0] == "4"
    assert (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )
    ip_address, iban, _ = surrogates(result["others"])
    assert [span.kind for span in result["others"].surrogates] == ["ip", "iban", "ssn"]
    assert all(int(octet) < 256 for octet in ip_address.split("."))
    iban = iban.replace(" ", "")
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def test_network_addresses_stay_valid_and_distinct(result):
    compressed_ipv6, uppercase_ipv6, full_ipv6, mac_address = surrogates(
        result["network"]
    )
    assert (
        ipaddress.IPv6Address(compressed_ipv6)
        == ipaddress.IPv6Address(uppercase_ipv6)
        != ipaddress.IPv6Address(full_ipv6)
    )
    assert re.fullmatch("00(:[0-9a-f]{2}){5}", mac_address)


def test_supports_custom_given_name_lists(spark):
    names = {"finnish female": "Aino Päivi", "finnish male": "Eero Väinö"}
    docs_df = documents(spark, [(1, "Aino Esimerkki and Väinö Esimerkki")])
    female_name, female_surname, male_name, male_surname = surrogates(
        replace_personal_data(docs_df, "test key", given_names=names).first()
    )
    assert (female_name, male_name) == (
        "Päivi",
        "Eero",
    ) and female_surname == male_surname != "Esimerkki"


@pytest.mark.parametrize(
    "names", [{}, {"a": "Aino"}, {"a": "Aino Kim", "b": "Eero Kim"}, {"a": "Aino .*"}]
)
def test_rejects_invalid_given_name_lists(spark, names):
    with pytest.raises(ValueError, match="given name"):
        replace_personal_data(documents(spark, []), given_names=names)


def test_surrogates_are_deterministic_and_key_dependent(spark, result):
    assert replaced(spark, "test key") == result
    assert surrogates(replaced(spark, "another key")["card"]) != surrogates(
        result["card"]
    )


def test_surrogates_do_not_collide_in_small_value_space(spark):
    names = [consonant + vowel for consonant in "BCDFGHJKLMNP" for vowel in "aeiou"]
    rows = replace_personal_data(
        documents(spark, [(1, f"Mr. {name}") for name in names]), "test key"
    ).collect()
    surrogate_names = {surrogates(row)[0] for row in rows}
    assert len(surrogate_names) == len(names) and surrogate_names.isdisjoint(names)


def test_pseudonymise_corpus_replaces_only_personal_data(spark, sample_dir):
    result_df = pseudonymise_corpus(spark, sample_dir)
    assert_no_python(result_df)
    output_by_id = dict(result_df.select("doc_id", "text").collect())
    replacements = set()
    for row in table_rows(sample_dir, "documents"):
        assert re.split(CORPUS_PATTERN, output_by_id[row["doc_id"]]) == re.split(
            CORPUS_PATTERN, row["text"]
        )
        replacements |= set(
            zip(
                *(
                    re.findall(CORPUS_PATTERN, text)
                    for text in (row["text"], output_by_id[row["doc_id"]])
                )
            )
        )
    original_values, surrogate_values = map(set, zip(*replacements))
    assert len(original_values) == len(surrogate_values) == len(
        replacements
    ) and original_values.isdisjoint(surrogate_values)


def test_edge_case_rows_pass_through(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, *[(None, "192.0.2.17")] * 2],
        [*CONFLICTING_COLUMNS, "surrogates"],
    )
    result_df = replace_personal_data(docs_df.selectExpr("*", "-1L AS n_chars")).cache()
    assert_rows(
        result_df.filter("n_chars < 0"),
        [(*row, *CONFLICTING_COLUMNS, [], -1) for row in EDGE_CASE_ROWS],
    )
    assert_rows(
        result_df.filter("n_chars > 0").drop("text"),
        [(None, *CONFLICTING_COLUMNS, [("ip", 0, 10)], 10)] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, [])).collect() == []
