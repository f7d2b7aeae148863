"""Tests for the cleansing rules, using hand-written expected values."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartferry.functions import contacts, phones
from cartferry.functions.text import title_case
from cartferry.operators import cleansing
from cartferry.settings import DEFAULT_SETTINGS


@pytest.fixture
def assert_gives(frame):
    """Return a helper that asserts a rule maps each input to its expected output."""

    def check(rule, cases: dict) -> None:
        input_df = frame("text string", [{"text": text} for text in cases])
        assert dict(input_df.select("text", rule(F.col("text"))).collect()) == cases

    return check


def test_normalize_email_lowercases_and_trims_only_spaces(assert_gives):
    assert_gives(
        contacts.normalize_email,
        {
            " Ann@Mail.EXAMPLE ": "ann@mail.example",
            "\tÉ b\n": "\té b\n",
            "  ": "",
            None: None,
        },
    )


def test_recase_first_name(assert_gives):
    unchanged = {name: name for name in ("tav", "MARY ANN", "JEAN-LUC", "", None)}
    assert_gives(
        contacts.recase_first_name, {"TAVO": "Tavo", "TOË": "Toë", **unchanged}
    )


def test_recase_first_name_supports_character_length(assert_gives):
    assert_gives(
        lambda name: contacts.recase_first_name(name, F.length), {"TOË": "TOË"}
    )


def test_recase_last_name(assert_gives):
    unchanged = {
        name: name for name in ("NG", "McDONALD", "MACK", "o'NEIL", "O`NEIL", "DE LURO")
    }
    recased = {"LEE": "Lee", "DeLuro": "Deluro", "D'ORVA": "D'orva", "éMAC": "Émac"}
    assert_gives(contacts.recase_last_name, recased | unchanged)


def test_address_lines_splits_street_into_two_lines(assert_gives):
    assert_gives(
        lambda street: F.array(*contacts.address_lines(street).values()),
        {
            "a": ["a", ""],
            "a\nb\nc": ["a", "b"],
            "a\nA ": ["a", ""],
            "a\r\n a": ["a\r", " a"],
            "\nb": ["", "b"],
            None: ["", ""],
        },
    )


def test_clean_company_removes_double_quotes(assert_gives):
    assert_gives(contacts.clean_company, {' "Al\'s" ': " Al's ", None: ""})


def test_title_case_starts_a_word_after_any_non_letter(assert_gives):
    texts = ["1ST AVE", "o'vel st", "p.o. box 5a", "ÉTÉ-SUD\nул. ДОН", "カミa", " ", ""]
    assert_gives(title_case, {text: text.title() for text in texts} | {None: None})


def test_identifying_digits(assert_gives):
    null_cases = dict.fromkeys(
        ["555-555-5555", "+1 290 555 0143", "２905550143", "", None]
    )
    assert_gives(
        phones.identifying_digits, {"(290) 555-0143": "2905550143", **null_cases}
    )


def get_cleaned_phones(frame, raw_phones, settings=DEFAULT_SETTINGS) -> dict:
    input_df = frame("typed string", [{"typed": phone} for phone in raw_phones])
    cleaned_df = cleansing.with_clean_phone(input_df, "typed", settings)
    return dict(cleaned_df.select("typed", "clean_phone").collect())


def test_with_clean_phone_normalizes_phone_numbers(frame):
    cases = {
        "(290) 555-0143": "290-555-0143",
        "290.555.0143 Ext. 12": "290-555-0143;ext=12",
        "2905550143X7": "290-555-0143;ext=7",
        "2905550143 extension 9": "290-555-0143;ext=ension 9",
        "2905550143 x1 x2": "290-555-0143;ext=2",
        "290-555-0143;": "290-555-0143",
        "+1 290 555 0143": "+1 290 555 0143",
        "555-555-5555 x3": "",
        "N/A": "",
        "12345": "",
        "555-123-45": "555--12-3-45",
        "x12": ";ext=12",
        None: None,
    }
    assert get_cleaned_phones(frame, cases) == cases


@pytest.mark.parametrize(
    ("blocklist", "expected"), [((), "290-555-0100"), (("2905550100",), "")]
)
def test_phone_blocklist_is_configurable(frame, blocklist, expected):
    settings = replace(DEFAULT_SETTINGS, phone_blocklist=blocklist)
    assert get_cleaned_phones(frame, ["290 555 0100", "n/a"], settings) == {
        "290 555 0100": expected,
        "n/a": "n/a",
    }
