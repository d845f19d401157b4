"""Tests for text functions. All email addresses, names and URLs are synthetic."""

import string
from itertools import product

from tests.support.columns import apply_to_texts
from weekbeat.functions.text import (
    greeting,
    is_valid_address,
    name_key,
    sheet_document_id,
)

LETTERS = set(string.ascii_letters)
ALPHANUMERIC = LETTERS | set(string.digits)


def is_valid_email_reference(address: str) -> bool:
    local_part, _, host = address.partition("@")
    domain, _, suffix = host.rpartition(".")
    return (
        local_part[:1] in ALPHANUMERIC | {"_"}
        and set(local_part) <= ALPHANUMERIC | set("._%+-")
        and set() < set(domain) <= ALPHANUMERIC | set(".-")
        and len(suffix) >= 2
        and set(suffix) <= LETTERS | {"|"}
        and suffix[-1] in LETTERS
    )


def test_email_validation_matches_reference_for_all_combinations(spark):
    local_parts = ["a", "_", "A.b+c%-", ".a", "-a", "", " a", "é", "a@b", "x" * 50_000]
    domains = ["b", "b.c-d", ".", "", "b_c"]
    suffixes = ["test", "TE", "t", "c|m", "|m", "te|", "t3", "test\n", "test ", ""]
    addresses = [
        "{}@{}.{}".format(*parts) for parts in product(local_parts, domains, suffixes)
    ]
    expected = {
        address: is_valid_email_reference(address) for address in [*addresses, ""]
    }

    assert apply_to_texts(spark, is_valid_address, [*expected, None]) == {
        **expected,
        None: None,
    }


def test_greeting_uses_default_for_missing_name(spark):
    expected = {
        "Ann": "Hello Ann,",
        " ": "Hello  ,",
        "": "Hello there,",
        None: "Hello there,",
    }

    assert apply_to_texts(spark, greeting, expected) == expected


def test_sheet_document_id_extracts_sixth_url_segment(spark):
    expected = {
        "https://sheets.example.test/spreadsheets/d/A%20b/edit": "A%20b",
        "/////": "",
        "https://sheets.example.test/spreadsheets/d": None,
        None: None,
    }

    assert apply_to_texts(spark, sheet_document_id, expected) == expected


def test_name_key_normalizes_only_ascii_case_and_whitespace(spark):
    expected = {"\t Moss \r\n GLACIER ": "moss glacier", "É A": "É a", " \n": ""}

    assert apply_to_texts(spark, name_key, expected) == expected
