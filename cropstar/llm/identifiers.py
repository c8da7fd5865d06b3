"""PII identifier types: detection patterns, validation and format-preserving pseudonymization.

Each pseudonymizer takes the matched text and returns a valid value in the same format, or None if the input is invalid.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_letters, ascii_lowercase, digits

from cropstar.llm.feistel import KeyedPermutation

_ALPHANUMERIC = re.compile(r"[0-9A-Za-z]")
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH = "(?i:{})".format("|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTHS))
_DAY = r"\d\d?(?i:st|nd|rd|th)?"
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def _normalize_alphanumeric(text: str) -> str:
    """Strip formatting and return only the letters and digits, lowercased."""
    return "".join(_ALPHANUMERIC.findall(text)).lower()


def _apply_layout(template: str, characters: Iterable[str]) -> str:
    """Replace the letters and digits of ``template`` with ``characters``, preserving case and separators."""
    replacements = iter(characters)
    return _ALPHANUMERIC.sub(
        lambda m: next(replacements).upper() if m[0].isupper() else next(replacements),
        template,
    )


def _permute_characters(
    characters: str, permutation: KeyedPermutation, tweak: str
) -> str:
    """Apply the keyed permutation, mapping digits to digits and letters to letters."""
    alphabets = [digits if char.isdigit() else ascii_lowercase for char in characters]
    return "".join(permutation.of_fields(characters, alphabets, tweak))


def _luhn_digit(payload: str) -> str:
    weighted_digits = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted_digits) % 10)


def _pseudonymize_card(text: str, permutation: KeyedPermutation) -> str | None:
    number = _normalize_alphanumeric(text)
    if number[0] not in "23456" or number[-1] != _luhn_digit(number[:-1]):
        return None
    payload = number[0] + _permute_characters(
        number[1:-1], permutation, f"card {number[0]}"
    )
    return _apply_layout(text, payload + _luhn_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _pseudonymize_iban(text: str, permutation: KeyedPermutation) -> str | None:
    iban = _normalize_alphanumeric(text)
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if len(iban) < 15 or check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_characters(account, permutation, f"iban {country}")
    return _apply_layout(text, country + _iban_check_digits(country, account) + account)


def _pseudonymize_ssn(text: str, permutation: KeyedPermutation) -> str | None:
    fields = [int(part) for part in text.split("-")]
    if not all(value in domain for value, domain in zip(fields, _SSN_FIELDS)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *permutation.of_fields(fields, _SSN_FIELDS, "ssn")
    )


def _pseudonymize_phone(text: str, permutation: KeyedPermutation) -> str | None:
    number = _normalize_alphanumeric(text)
    if text.startswith("+") and number[0] != "1":
        # Preserve the country code, which is at most three digits long.
        return _apply_layout(
            text,
            number[:3]
            + _permute_characters(number[3:], permutation, f"phone {number[:3]}"),
        )
    # North American area codes and exchanges don't start with 0 or 1. A plus sign or parentheses still identify
    # such a value as a phone number, and its pseudonym stays invalid in the same way.
    prefix, national = number[:-10], number[-10:]
    if national[0] in "01" and not any(symbol in text for symbol in "+("):
        return None
    area_alphabet, exchange_alphabet = (
        digits[:2] if national[i] in "01" else digits[2:] for i in (0, 3)
    )
    alphabets = [area_alphabet, digits, digits, exchange_alphabet, *[digits] * 6]
    return _apply_layout(
        text, [*prefix, *permutation.of_fields(national, alphabets, "phone 1")]
    )


def _pseudonymize_ipv4(text: str, permutation: KeyedPermutation) -> str | None:
    octets, domains = zip(
        *((int(part), _OCTETS[len(part)]) for part in text.split("."))
    )
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, permutation.of_fields(octets, domains, "ipv4")))


def _pseudonymize_email(text: str, permutation: KeyedPermutation) -> str | None:
    prefix, _, tld = text.rpartition(".")
    value = _normalize_alphanumeric(prefix)
    return (
        f"{_apply_layout(prefix, _permute_characters(value, permutation, 'email'))}.{tld}"
        if value
        else None
    )


def _parse_date_fields(text: str) -> dict[str, str]:
    """Return year, month and day in input order. Ambiguous dates with slashes or hyphens are parsed month-first."""
    parts = re.findall(r"\w+", text)
    month_first = (
        parts[0].isalpha() or re.match(r"\d+[/-]\d", text) and int(parts[0]) <= 12
    )
    field_order = (
        "year month day"
        if len(parts[2]) < 4
        else "month day year" if month_first else "day month year"
    )
    return dict(zip(field_order.split(), parts))


def _match_case(template: str, word: str) -> str:
    return (
        word.upper()
        if template.isupper()
        else word.lower() if template.islower() else word
    )


def _format_date_fields(fields: dict[str, str], new_date: date) -> Iterable[str]:
    """Format ``new_date`` with the order, zero padding, month style and ordinal style of ``fields``."""
    parts = fields.values()
    month = fields["month"]
    day = fields["day"]
    is_padded = any(part.startswith("0") for part in parts) or all(
        part.isdigit() and len(part) > 1 for part in parts
    )
    formatted = {
        name: str(getattr(new_date, name)).zfill(2 if is_padded else 1)
        for name in fields
    }
    if month.isalpha():
        formatted["month"] = _match_case(
            month,
            _MONTHS[new_date.month - 1][: None if month.title() in _MONTHS else 3],
        )
    if not day.isdigit():
        formatted["day"] += _match_case(day, _ORDINAL_SUFFIXES.get(new_date.day, "th"))
    return formatted.values()


def _pseudonymize_date(text: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymize a date, preserving whether its day exceeds 12 so the result parses consistently in every format."""
    fields = _parse_date_fields(text)
    raw_month = fields["month"]
    day = int(fields["day"].rstrip(ascii_letters))
    month = (
        int(raw_month)
        if raw_month.isdigit()
        else 1 + [name[:3] for name in _MONTHS].index(raw_month[:3].title())
    )
    try:
        index = _DAYS.index(date(int(fields["year"]), month, day).toordinal())
    except ValueError:
        return None
    while True:
        index = permutation.of_index(index, len(_DAYS), "date")
        new_date = date.fromordinal(_DAYS[index])
        if (new_date.day > 12) == (day > 12):
            replacements = iter(_format_date_fields(fields, new_date))
            return re.sub(r"\w+", lambda _: next(replacements), text)


def _build_number_pattern(*patterns: str) -> str:
    """Build a regex matching any of ``patterns``, except within a longer word or a decimal number."""
    return rf"(?<![\w+])(?<!\d\.)(?:{'|'.join(patterns)})(?:(?=T\d\d:)|(?!\w|\.\d))"


# PII type -> (pattern for ``re.ASCII``, pseudonymizer). If several match at one position, the first valid one is used.
KINDS: dict[str, tuple[str, Callable[[str, KeyedPermutation], str | None]]] = {
    "email": (
        r"(?<![\w%+À-ɏ-])[\w%+À-ɏ-][\w.%+À-ɏ-]{0,63}+@(?:[\wÀ-ɏ-]{1,63}+\.){1,6}[A-Za-z]{2,24}\b",
        _pseudonymize_email,
    ),
    "iban": (
        _build_number_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    "card": (
        _build_number_pattern(
            r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymize_card,
    ),
    "ssn": (_build_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    "ipv4": (_build_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4),
    "date": (
        _build_number_pattern(
            r"\d{4}(?:-\d\d?-\d\d?|/\d\d?/\d\d?|\.\d\d\.\d\d)",
            r"\d\d?(?:-\d\d?-|/\d\d?/|\.\d\d?\.)\d{4}",
            rf"\d\d?-{_MONTH}-\d{{4}}",
            rf"{_DAY} {_MONTH}[.,]? \d{{4}}",
            rf"{_MONTH}\.? {_DAY},? \d{{4}}",
        ),
        _pseudonymize_date,
    ),
    "phone": (
        _build_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+1 ?\d{10}",
            # Variable length, so avoid consuming the leading digits of a following date or number.
            r"\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}(?!-\d|/\d+/\d)",
        ),
        _pseudonymize_phone,
    ),
}
