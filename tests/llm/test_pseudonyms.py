"""All card numbers, accounts, phone numbers and addresses here are synthetic test data."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from greentally.llm import jobs
from greentally.llm.pseudonyms import feistel_encrypt, pseudonymise
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)

CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "3782-822463-10005",
    "4222222222222",
]
IBANS = [
    "DE89370400440532013000",
    "DE89 3704 0044 0532 0130 00",
    "GB82WEST12345698765432",
]
PHONES = ["+1 (316) 555-0121", "316-555-0121", "+13165550121", "+44 20 7946 0958"]
DATES = {"2024-02-29": "%Y-%m-%d", "02/29/2024": "%m/%d/%Y", "29.02.2024": "%d.%m.%Y"}
OTHERS = [
    "123-45-6789",
    "192.0.2.17",
    "Jo.doe80@mail2.example.com",
    "1900-01-01",
    "2099-12-31",
]
VALID = [*CARDS, *IBANS, *PHONES, *DATES, *OTHERS]
INVALID = [
    "4111111111111112",
    "x4111111111111111",
    "0.4111111111111111",
    "DE88370400440532013000",
    "666-45-6789",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-29",
    "version 3. CC BY-NC 4.0, @home, 12345",
]
SENTENCE = "Mail {}, call {} (or pay with {}) from\n{}."
SENTENCE_VALUES = [OTHERS[2], PHONES[0], CARDS[0], OTHERS[1]]
LONG_TEXT = "filler 1 " * 50_000
TEXTS = [
    *VALID,
    *INVALID,
    *EDGE_CASE_TEXTS,
    SENTENCE.format(*SENTENCE_VALUES),
    LONG_TEXT + CARDS[0],
    *CARDS,
]


@pytest.fixture(scope="module")
def rows(spark):
    return collect_by_id(
        pseudonymise(with_conflicting_columns(documents(spark, TEXTS)), "test key")
    )


@pytest.fixture(scope="module")
def new(rows):
    return {text: rows[doc_id].text for doc_id, text in enumerate(TEXTS)}


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn(number):
    reversed_digits = enumerate(map(int, reversed(digits(number))))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in reversed_digits) % 10
        == 0
    )


def test_replaces_valid_values_and_preserves_format(new, rows):
    for doc_id, value in enumerate(VALID):
        assert new[value] != value and shape(new[value]) == shape(value)
        assert rows[doc_id].n_pseudonyms == 1


def test_pseudonyms_pass_format_validation(new):
    for card in CARDS:
        assert passes_luhn(new[card]) and new[card][0] == card[0]
    for iban in (new[value].replace(" ", "") for value in IBANS):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert max(map(int, new["192.0.2.17"].split("."))) <= 255
    assert 1900 <= date.fromisoformat(new["2099-12-31"]).year <= 2099


def test_pseudonyms_are_consistent_across_documents_and_formats(new, rows):
    assert digits(new[CARDS[0]]) == digits(new[CARDS[1]])
    assert digits(new[IBANS[0]]) == digits(new[IBANS[1]])
    assert len({digits(new[phone])[-10:] for phone in PHONES[:3]}) == 1
    assert (
        len({datetime.strptime(new[date_str], fmt) for date_str, fmt in DATES.items()})
        == 1
    )
    assert new[SENTENCE.format(*SENTENCE_VALUES)] == SENTENCE.format(
        *map(new.get, SENTENCE_VALUES)
    )
    assert (
        new[LONG_TEXT + CARDS[0]]
        == LONG_TEXT + rows[0].text
        == LONG_TEXT + new[CARDS[0]]
    )


def test_invalid_values_and_edge_case_texts_are_unchanged(rows):
    for text in INVALID + EDGE_CASE_TEXTS:
        row = rows[TEXTS.index(text)]
        assert (row.text, row.n_pseudonyms, row.score) == (text, 0, "extra")


def test_feistel_network_is_key_dependent_permutation(spark):
    symbols = F.expr(
        "array(named_struct('value', int(id % 7), 'radix', 7),"
        " named_struct('value', int(id div 7 % 10), 'radix', 10),"
        " named_struct('value', int(id div 70), 'radix', 3))"
    )
    encrypted_df = spark.range(210).select(
        *(feistel_encrypt(symbols, key, F.lit("kind")) for key in "ab")
    )
    ciphertexts_a, ciphertexts_b = zip(*encrypted_df.collect())
    domain = [[a, b, c] for a in range(7) for b in range(10) for c in range(3)]
    assert sorted(ciphertexts_a) == sorted(ciphertexts_b) == domain
    assert sum(a == b for a, b in zip(ciphertexts_a, ciphertexts_b)) < 10


def test_empty_table_and_missing_key(spark):
    assert pseudonymise(documents(spark, []), "test key").collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymise(documents(spark, []), "")


def test_replaces_pii_in_sample_documents_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    result_df = jobs.pseudonymised_documents(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+com|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    results_by_id = collect_by_id(result_df)
    n_replaced = 0
    for doc in jobs.read_corpus_table(spark, sample_dir).collect():
        for value in pii_pattern.findall(doc.text):
            is_pii = passes_luhn(value) or not value.isdigit()
            assert (value not in results_by_id[doc.doc_id].text) == is_pii
            n_replaced += is_pii
        assert shape(results_by_id[doc.doc_id].text) == shape(doc.text)
    assert n_replaced > 20
