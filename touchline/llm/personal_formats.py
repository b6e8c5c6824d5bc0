"""Personal data (PII) formats: the pattern, replaceable fields and validation rule for each kind of value."""

from __future__ import annotations

import calendar
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

MONTHS = "January February March April May June July August September October November December".split()

_YEARS = [str(year) for year in range(1900, 2100)]
_OCTETS = {
    width: [str(octet) for octet in range(256) if len(str(octet)) == width]
    for width in (1, 2, 3)
}
_ALPHABETS = {
    char: alphabet
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    for char in alphabet
}
_START = r"(?<![0-9A-Za-z+])(?<![0-9][.-])"
_END = r"(?![.-]?[0-9])"
# A word character, excluding scripts written without spaces, where words can directly adjoin an email address.
_SPACED_SCRIPT = r"[^\W\u0e00-\u0eff\u2e80-\ud7ff\uf900-\uffef]"

# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW",
    31: "MT",
}
# International phone number prefixes by typical digit count. Most other numbers have 12 digits.
_PHONE_LENGTHS = {
    10: "45 47 65",
    11: "7 27 31 32 33 34 36 41 46 48 51 56 61 66 84",
    13: "23 43 49 54 55 62 86 88",
}


class Field(NamedTuple):
    """A replaceable span of text and its allowed values."""

    start: int
    end: int
    choices: Sequence[str]


@dataclass(frozen=True)
class Format:
    """One textual format for a kind of value. Texts that do not contain ``mark`` can be skipped.

    ``grade`` scores a complete value, given each field's index into its choices: 0 if it is invalid, and higher when
    the end of the match is more likely to be correct. Values are permuted within their grade. Formats of the same
    kind list their fields in the same order, so a value gets the same pseudonym in all of them.
    """

    kind: str
    pattern: str
    fields: Callable[[re.Match], list[Field]]
    grade: Callable[[str, list[int]], int] = lambda value, chosen: 1
    mark: str = ""


def _alphanumeric_fields(match: re.Match) -> list[Field]:
    """Return one field per letter or digit in the ``private`` group, each restricted to its own alphabet."""
    return [
        Field(pos, pos + 1, _ALPHABETS.get(char) or _infer_alphabet(char))
        for pos, char in enumerate(match["private"], match.start("private"))
        if char.isalnum()
    ]


def _infer_alphabet(char: str) -> str:
    """Return the characters in the same block of 128 code points and the same Unicode category as ``char``."""
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    return "".join(
        other
        for other in block
        if unicodedata.category(other) == unicodedata.category(char)
    )


def _nanp_phone_fields(match: re.Match) -> list[Field]:
    """Return the digit fields, preserving whether the area code and exchange start with a valid digit (2 to 9)."""
    fields = _alphanumeric_fields(match)
    for i in (0, 3):
        fields[i] = fields[i]._replace(
            choices="01" if match.string[fields[i].start] < "2" else "23456789"
        )
    return fields


def _octet_fields(match: re.Match) -> list[Field]:
    return [
        Field(*match.span(group), _OCTETS[len(match[group])]) for group in range(1, 5)
    ]


def _date_fields(match: re.Match) -> list[Field]:
    """Return the year field, followed by the month and day fields with the smaller value first.

    A day of 12 or less could also be a month, so it stays in that range. The pseudonym of 05/03/2001 is therefore
    consistent whether the date is read as 5 March or as 3 May.
    """
    has_month_name = match["month"] in MONTHS
    is_padded = (
        match["day"].startswith("0")
        if has_month_name
        else len(match["day"]) == len(match["month"]) == 2
    )

    def numeric_choices(group: str, count: int) -> list[str]:
        return [
            str(number).zfill(2 * (is_padded or match[group].startswith("0")))
            for number in range(1, count + 1)
        ]

    month = MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    day = int(match["day"])
    choices = {
        "month": MONTHS if has_month_name else numeric_choices("month", 12),
        "day": numeric_choices("day", 12 if day <= 12 else 31),
    }
    fields = [
        Field(*match.span(group), group_choices)
        for group, group_choices in choices.items()
    ]
    return [
        Field(*match.span("year"), _YEARS),
        *(fields if month <= day else reversed(fields)),
    ]


def _date_grade(value: str, chosen: list[int]) -> int:
    """Return 1 if day and month are equal, 2 if they could be swapped, 3 for a valid day above 12, and 0 otherwise."""
    year, smaller, larger = chosen
    if larger < 12:
        return (smaller <= larger) + (smaller < larger)
    return 3 * (larger < calendar.monthrange(int(_YEARS[year]), smaller + 1)[1])


def _passes_luhn(value: str, chosen: list[int]) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_non_card_account(value: str, chosen: list[int]) -> bool:
    is_card = value[0] in "23456" and _passes_luhn(value, chosen)
    return not is_card and not all(
        "1000" <= group < "2100" for group in re.findall("[0-9]{4}", value)
    )


def _iban_grade(value: str, chosen: list[int]) -> int:
    """Return 1 for a valid checksum, 2 if the length also matches the country, and 0 for an invalid IBAN."""
    rearranged = (value[4:] + value[:4]).replace(" ", "")
    is_valid = (
        15 <= len(rearranged) <= 34
        and int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
    )
    return is_valid * (1 + (value[:2] in _IBAN_LENGTHS.get(len(rearranged), "")))


def _phone_grade(value: str, chosen: list[int]) -> int:
    """Return 2 if the number has the typical digit count for its prefix or one fewer, and 1 otherwise."""
    digits = re.sub(r"\(0\)|[^0-9]", "", value)
    typical_length = next(
        (
            count
            for count, prefixes in _PHONE_LENGTHS.items()
            if digits.startswith(tuple(prefixes.split()))
        ),
        12,
    )
    return 1 + (typical_length - 1 <= len(digits) <= typical_length)


def _is_valid_ssn(value: str, chosen: list[int]) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _date_format(layout: str) -> Format:
    subpatterns = {
        "Y": "(?P<year>[0-9]{4})",
        "M": "(?P<month>[0-9]{1,2})",
        "D": "(?P<day>[0-9]{1,2})",
    }
    subpatterns["N"] = f"(?P<month>{'|'.join(MONTHS)})"
    pattern = _START + "".join(subpatterns.get(char, char) for char in layout) + _END
    return Format("date", pattern, _date_fields, _date_grade, "/" * ("/" in layout))


def _email_format(char_class: str) -> Format:
    private_pattern = (
        rf"(?:{char_class}|[.%+-]){{1,64}}+@(?:(?:{char_class}|-){{1,63}}+\.){{1,8}}"
    )
    return Format(
        "email",
        rf"(?=[\w.%+-]{{1,64}}+@)(?P<private>{private_pattern})[^\W\d_]{{2}}{char_class}*",
        _alphanumeric_fields,
        mark="@",
    )


def _grouped_card_format(first_digit_pattern: str) -> Format:
    return Format(
        "card",
        _START
        + first_digit_pattern
        + r"(?P<private>[0-9]{3}(?:[ -][0-9]{4}){3})"
        + _END,
        _alphanumeric_fields,
        _passes_luhn,
    )


FORMATS = (
    _email_format(_SPACED_SCRIPT),
    _email_format(r"\w"),
    Format(
        "iban",
        _START + r"[A-Z]{2}(?P<private>[0-9]{2}[A-Z0-9]{11,30})\b",
        _alphanumeric_fields,
        _iban_grade,
    ),
    Format(
        "iban",
        _START + r"[A-Z]{2}(?P<private>[0-9]{2}(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{1,4})\b",
        _alphanumeric_fields,
        _iban_grade,
    ),
    Format(
        "card",
        _START + r"[2-6](?P<private>[0-9]{12,18})(?![A-Za-z]*[0-9])",
        _alphanumeric_fields,
        _passes_luhn,
    ),
    # A year followed by three groups of a card number passes the Luhn check 10% of the time, so try "20" prefixes second.
    _grouped_card_format("(?!20)[2-6]"),
    _grouped_card_format("2(?=0)"),
    Format(
        "card",
        _START + r"3(?P<private>[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5})" + _END,
        _alphanumeric_fields,
        _passes_luhn,
    ),
    Format(
        "ssn",
        _START + r"(?P<private>[0-9]{3}-[0-9]{2}-[0-9]{4})" + _END,
        _alphanumeric_fields,
        _is_valid_ssn,
    ),
    Format(
        "ipv4",
        r"(?<![0-9A-Za-z])(?<![0-9]\.)"
        + r"\.".join(["([0-9]{1,3})"] * 4)
        + r"(?!\.?[0-9])",
        _octet_fields,
    ),
    _date_format("Y-M-D"),
    _date_format("Y/M/D"),
    _date_format("D[.]M[.]Y"),
    _date_format("M/D/Y"),
    _date_format("D/M/Y"),
    _date_format("N D,? Y"),
    _date_format("D N Y"),
    Format(
        "phone",
        r"\+1[ .-]?(?P<private>\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4})(?![0-9])",
        _nanp_phone_fields,
    ),
    Format(
        "phone",
        _START
        + r"(?:1[.-])?(?P<private>(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4})"
        + _END,
        _nanp_phone_fields,
    ),
    Format(
        "phone",
        _START
        + r"\+[2-9] ?[0-9](?: ?\([0-9]\))?(?P<private>(?:[ ()-]{0,2}[0-9]){6,13})(?![0-9])",
        _alphanumeric_fields,
        _phone_grade,
        "+",
    ),
)

# Also match 16-digit numbers that are neither a valid card nor four years: mistyped cards, customer or account numbers.
# They are permuted among themselves, so none maps to a valid card number or collides with a card's pseudonym.
HIGH_RECALL_FORMATS = (
    *FORMATS,
    Format(
        "account",
        _START + r"(?P<private>[0-9]{16})(?![A-Za-z]*[0-9])" + _END,
        _alphanumeric_fields,
        _is_non_card_account,
    ),
    Format(
        "account",
        _START
        + r"(?<![0-9] )(?P<private>[0-9]{4}(?:[ -][0-9]{4}){3})(?! [0-9])"
        + _END,
        _alphanumeric_fields,
        _is_non_card_account,
    ),
)
