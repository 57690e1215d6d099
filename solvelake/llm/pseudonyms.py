"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each value is first validated with a checksum, range or calendar check, then mapped to another valid
value of the same format by a keyed permutation. For a given key, the mapping is deterministic across
documents and runs, and distinct values never collide. No lookup table or shuffle is needed.
"""

from __future__ import annotations

import re
import string
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from solvelake.llm import corpus
from solvelake.llm.feistel import DIGITS, LETTERS_AND_DIGITS, FeistelCipher

MONTHS = "January February March April May June July August September October November December".split()
_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
_YEAR_FIRST = ("year", "month", "day")
_MONTH_FIRST = ("month", "day", "year")
_DAY_FIRST = ("day", "month", "year")
_MONTH_PATTERN = (
    "(?i:" + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTHS) + ")"
)

# Regex for each kind of PII, in priority order: if several could match, the earlier one is tried first.
PATTERNS = {
    "email": r"\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}",
    "iban": r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
    "secret": r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|[0-9a-f]{32,128}|[0-9A-F]{32,128}",
    "ip_address": r"(?<![0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}",
    "date": (
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}"
        rf"|{_MONTH_PATTERN} [0-9]{{1,2}}, [0-9]{{4}}|[0-9]{{1,2}} {_MONTH_PATTERN} [0-9]{{4}}"
    ),
    "card": r"(?<![0-9]\.)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": (
        r"(?:\+?1[ .-]|\+1)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+1(?:[ .-]?[0-9]){10}|\+[2-9](?:[ .-]?[0-9]){7,14}"
    ),
}

_PII_REGEXES = {
    kind: re.compile(rf"(?<!\w)(?:{pattern})(?:(?=T[0-9])|(?!\w|\.[0-9]))")
    for kind, pattern in PATTERNS.items()
}
_ANY_PII_REGEX = re.compile(rf"(?<!\w)(?:{'|'.join(PATTERNS.values())})")
# Every PII value contains one of these substrings, so lines without any can be skipped.
_PREFILTER_SUBSTRINGS = (*string.digits, "@", "_", "AKIA", "ASIA")
_RESULT_SCHEMA = (
    "clean_text string, replacements array<struct<kind:string, start:int, end:int>>"
)


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Add `clean_text` and `replacements`, which lists the `kind` and half-open character range of each pseudonym.

    The supported kinds are the keys of `PATTERNS`. Card numbers keep their first digit and pass the Luhn
    check, IBANs keep their country code and have valid check digits, and phone numbers keep their country
    code. Dates from 1900 to 2099 map to another date, consistently across formats. Email addresses keep
    their top-level domain. Values that fail validation are left unchanged. Null text becomes an empty
    string, and long texts are not truncated. All rows are preserved, including duplicates, and existing
    columns with the output names are replaced.

    Anyone with `key` can reverse the mapping. Names and postal addresses are not detected.
    """
    return corpus.with_struct_fields(
        docs,
        corpus.make_text_udf(
            partial(_pseudonymise_text, cipher=FeistelCipher(key)), _RESULT_SCHEMA
        )(corpus.text()),
    )


def _pseudonymise_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    parts = []
    replacements = []
    last_end = 0
    shift = 0
    for start, stop in _find_candidate_lines(text):
        while candidate := _ANY_PII_REGEX.search(text, start, stop):
            pos = candidate.start()
            start = candidate.start() + 1
            for kind, pattern in _PII_REGEXES.items():
                if (match := pattern.match(text, pos)) and (
                    pseudonym := _PSEUDONYMISERS[kind](match[0], cipher)
                ):
                    parts += [text[last_end:pos], pseudonym]
                    replacements.append(
                        (kind, pos + shift, pos + shift + len(pseudonym))
                    )
                    shift += len(pseudonym) - len(match[0])
                    last_end = start = match.end()
                    break
    return "".join([*parts, text[last_end:]]), replacements


def _find_candidate_lines(text: str) -> list[tuple[int, int]]:
    line_spans = set()
    for substring in _PREFILTER_SUBSTRINGS:
        stop = 0
        while (pos := text.find(substring, stop)) >= 0:
            stop = text.find("\n", pos) % (len(text) + 1)
            line_spans.add((text.rfind("\n", 0, pos) + 1, stop))
    return sorted(line_spans)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _apply_layout(chars: str, layout: str) -> str:
    """Replace the alphanumeric characters of `layout` with `chars`, preserving separators."""
    char_iter = iter(chars)
    return "".join(next(char_iter) if char.isalnum() else char for char in layout)


def _luhn_check_digit(payload: str) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - pos % 2), 10))
            for pos, digit in enumerate(reversed(payload))
        )
        % 10
    )


def _pseudonymise_card(value: str, cipher: FeistelCipher) -> str | None:
    digits = _extract_digits(value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + cipher.permute_text(digits[1:-1], DIGITS, f"card {digits[0]}")
    return _apply_layout(payload + _luhn_check_digit(payload), value)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in f'{account}{country}00')) % 97:02d}"


def _pseudonymise_iban(value: str, cipher: FeistelCipher) -> str | None:
    country = value[:2]
    account = value[4:].replace(" ", "")
    if _iban_check_digits(country, account) != value[2:4]:
        return None
    account = cipher.permute_text(account, LETTERS_AND_DIGITS, f"iban {country}")
    return _apply_layout(
        country + _iban_check_digits(country, account) + account, value
    )


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _pseudonymise_ssn(value: str, cipher: FeistelCipher) -> str | None:
    return (
        cipher.permute_text(value, DIGITS, "ssn", _is_ssn) if _is_ssn(value) else None
    )


def _pseudonymise_phone(value: str, cipher: FeistelCipher) -> str:
    digits = _extract_digits(value)
    prefix_len = 2 if re.match(r"\+[2-9]", value) else len(digits) - 10
    return _apply_layout(
        digits[:prefix_len] + cipher.permute_text(digits[prefix_len:], DIGITS, "phone"),
        value,
    )


def _pseudonymise_ip_address(value: str, cipher: FeistelCipher) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    if max(octets) > 255:
        return None
    return ".".join(
        map(
            str,
            cipher.permute(
                int.from_bytes(bytes(octets), "big"), 1 << 32, "ip"
            ).to_bytes(4, "big"),
        )
    )


def _pseudonymise_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a date. Dashes imply year first; slashes imply month first unless the first field exceeds 12."""
    fields = re.findall(r"\w+", value)
    month_first = fields[0].isalpha() or ("/" in value and int(fields[0]) <= 12)
    field_order = (
        _YEAR_FIRST if "-" in value else _MONTH_FIRST if month_first else _DAY_FIRST
    )
    month_abbrs = [name[:3].lower() for name in MONTHS]
    try:
        numbers = [
            int(field) if field.isdigit() else month_abbrs.index(field[:3].lower()) + 1
            for field in fields
        ]
        ordinal = date(**dict(zip(field_order, numbers))).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= ordinal <= _LAST_DAY:
        return None
    permuted = date.fromordinal(
        _FIRST_DAY
        + cipher.permute(ordinal - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date")
    )
    if "/" in value:
        field_order = _MONTH_FIRST
    formatted_fields = (
        _format_date_field(getattr(permuted, attr), field)
        for attr, field in zip(field_order, fields)
    )
    return re.sub(r"\w+", lambda _: next(formatted_fields), value)


def _format_date_field(number: int, field: str) -> str:
    if field.isdigit():
        return str(number).zfill(len(field))
    name = MONTHS[number - 1] if field.title() in MONTHS else MONTHS[number - 1][:3]
    return name.upper() if field.isupper() else name


def _pseudonymise_email(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymise an email address case-insensitively. Non-ASCII letters stay in their block of 128 code points."""
    address, _, tld = value.rpartition(".")
    lowered = address.lower()
    blocks = {
        ord(char) >> 7 for char in lowered if char.isalnum() and not char.isascii()
    }
    block_chars = (map(chr, range(block << 7, block + 1 << 7)) for block in blocks)
    non_ascii_alphabets = (
        "".join(char for char in block if _is_plain_letter(char))
        for block in block_chars
    )
    permuted = cipher.permute_text(
        lowered, (string.digits, string.ascii_lowercase, *non_ascii_alphabets), "email"
    )
    return f"{permuted.upper() if address.isupper() else permuted}.{tld}"


def _is_plain_letter(char: str) -> bool:
    return char.isalpha() and char.upper().lower() == char


def _pseudonymise_secret(value: str, cipher: FeistelCipher) -> str | None:
    if value.isdigit():
        return None
    if all(char in string.hexdigits for char in value):
        permuted = cipher.permute_text(
            value.lower(), (string.hexdigits[:16],), "secret"
        )
        return permuted.upper() if value.isupper() else permuted
    return value[:4] + cipher.permute_text(value[4:], LETTERS_AND_DIGITS, "secret")


_PSEUDONYMISERS = {
    "email": _pseudonymise_email,
    "iban": _pseudonymise_iban,
    "secret": _pseudonymise_secret,
    "ip_address": _pseudonymise_ip_address,
    "date": _pseudonymise_date,
    "card": _pseudonymise_card,
    "ssn": _pseudonymise_ssn,
    "phone": _pseudonymise_phone,
}
