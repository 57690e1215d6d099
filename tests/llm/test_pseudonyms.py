"""Tests for the Feistel cipher and PII pseudonymisation. All keys, numbers and addresses are synthetic."""

import ipaddress
import re
import unicodedata
from datetime import datetime

import pytest

from solvelake.llm.feistel import FeistelCipher
from solvelake.llm.pseudonyms import _pseudonymise_text, pseudonymise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)

KEY = b"made-up key"
PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "ada.l+news@mail3.example.com": "email",
    "JOSÉ.78@EXAMPLE.ORG": "email",
    "2024-02-29": "date",
    "AKIA" + "MADEUP0000TEST00": "secret",
}


def pseudonymize_text(text: str, key: bytes = KEY) -> str:
    return _pseudonymise_text(text, FeistelCipher(key))[0]


def shape(text: str) -> str:
    return "".join(
        unicodedata.category(char) if char.isalnum() else char for char in text
    )


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_cipher_is_permutation_without_fixed_points(size):
    permuted = [
        FeistelCipher(KEY).permute(value, size, "tweak") for value in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert all(output != value for value, output in enumerate(permuted))


def test_cipher_output_satisfies_predicate():
    permuted = [
        FeistelCipher(KEY).permute(value, 300, "tweak", lambda x: x % 3 == 0)
        for value in range(0, 300, 3)
    ]
    assert sorted(permuted) == list(range(0, 300, 3))


@pytest.mark.parametrize("value, kind", PII_TYPE_BY_VALUE.items())
def test_pseudonyms_preserve_format(value, kind):
    text, replacements = _pseudonymise_text(f"See {value}.", FeistelCipher(KEY))
    assert replacements == [(kind, 4, 4 + len(value))]
    assert value not in text and shape(text) == shape(f"See {value}.")
    assert (
        pseudonymize_text(value)
        == text[4:-1]
        != pseudonymize_text(value, b"another made-up key")
    )


def test_pseudonyms_pass_validation():
    card_digits = [int(digit) for digit in pseudonymize_text("4111111111111111")]
    assert (
        card_digits[0] == 4
        and (
            sum(card_digits[1::2])
            + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[::2])
        )
        % 10
        == 0
    )
    iban = pseudonymize_text("DE89370400440532013000")
    assert iban[:2] == "DE" and int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    assert ipaddress.ip_address(pseudonymize_text("192.0.2.1")) != ipaddress.ip_address(
        "192.0.2.1"
    )
    assert (
        re.fullmatch("[0-9a-f]{40}", token := pseudonymize_text("00ff" * 10))
        and token != "00ff" * 10
    )


def test_pseudonyms_are_consistent_across_formats():
    assert digits(pseudonymize_text("4111-1111-1111-1111")) == pseudonymize_text(
        "4111111111111111"
    )
    assert digits(pseudonymize_text("+1 (202) 555-0143"))[1:] == digits(
        pseudonymize_text("202.555.0143")
    )
    assert pseudonymize_text("ADA@EXAMPLE.COM").lower() == pseudonymize_text(
        "ada@example.com"
    )
    date_formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%B %d, %Y",
        "%d %b %Y",
        "%Y-%m-%dT00:00",
    ]
    dates = {
        datetime.strptime(pseudonymize_text(datetime(1987, 3, 14).strftime(fmt)), fmt)
        for fmt in date_formats
    }
    assert len(dates) == 1 and dates != {datetime(1987, 3, 14)}


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE00370400440532013000",
        "666-45-6789",
        "300.1.2.3",
        "1.2.3.4.5",
        "2023-02-29",
        "1492-10-12",
    ]
    + [
        "version 2.0 of 1999",
        "0.4111111111111111",
        "id4111111111111111",
        "a@b",
        "1" * 40,
    ],
)
def test_invalid_values_are_left_unchanged(text):
    assert _pseudonymise_text(text, FeistelCipher(KEY)) == (text, [])


def test_pseudonymises_corpus_with_edge_case_rows(spark):
    pii_text = "Mail ada@example.com\nfrom 192.0.2.1 on 1 May 2001"
    long_text = generate_prose("long", 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, pii_text),
        (20, pii_text),
        (None, pii_text),
        (21, f"{long_text} {pii_text}"),
        (22, "7" * 100_000),
    ]
    result_rows = pseudonymise(
        add_conflicting_columns(documents(spark, rows), "clean_text", "replacements"),
        KEY,
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert row.clean_text == (row.text or "").replace(
            pii_text, pseudonymize_text(pii_text)
        )
        actual_pseudonyms = [
            row.clean_text[span.start : span.end] for span in row.replacements
        ]
        pii_values = (
            ["ada@example.com", "192.0.2.1", "1 May 2001"]
            if pii_text in (row.text or "")
            else []
        )
        assert actual_pseudonyms == [pseudonymize_text(value) for value in pii_values]
