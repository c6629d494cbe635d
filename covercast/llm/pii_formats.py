"""Detection patterns, validation and format-preserving permutations for each type of PII and secret."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_lowercase, digits
from typing import NamedTuple

from covercast.llm.feistel import FeistelCipher

MONTHS = "January February March April May June July August September October November December".split()
DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_HEX = "0123456789abcdef"
# Longer values are permuted in blocks, because big-integer arithmetic takes quadratic time.
_BLOCK_CHARACTERS = 256


class PiiFormat(NamedTuple):
    """A PII format. ``pseudonym`` returns the replacement for the ``value`` group, or None if validation fails.

    ``has_open_end`` means that the pattern may capture a short trailing word or number as part of the value.
    """

    kind: str
    pattern: re.Pattern
    pseudonym: Callable[[re.Match, FeistelCipher], str | None]
    has_open_end: bool


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit for a card number payload."""
    total = sum(
        sum(divmod(int(digit) * (2 - pos % 2), 10))
        for pos, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02}"


def _extract_alphanumerics(value: str) -> str:
    return re.sub("[^0-9A-Za-z]", "", value)


def _apply_layout(layout: str, characters: Iterable[str]) -> str:
    """Replace the ASCII letters and digits in ``layout`` in order, preserving separators and capitalization."""
    char_iter = iter(characters)
    return re.sub(
        "[0-9A-Za-z]",
        lambda m: next(char_iter).upper() if m[0].isupper() else next(char_iter),
        layout,
    )


def _permute_alphanumerics(
    value: str,
    cipher: FeistelCipher,
    tweak: str,
    is_valid: Callable[[str], object] = lambda _: True,
    alphabets: tuple[str, ...] = (digits, ascii_lowercase),
) -> str | None:
    """Permute letters and digits within their alphabets, cycle-walking until the result is valid."""
    if not is_valid(value):
        return None
    while True:
        plaintext = _extract_alphanumerics(value).lower()
        permuted = []
        for start in range(0, len(plaintext), _BLOCK_CHARACTERS):
            block = plaintext[start : start + _BLOCK_CHARACTERS]
            domains = [
                next(alphabet for alphabet in alphabets if char in alphabet)
                for char in block
            ]
            permuted += cipher.permute_items(block, domains, f"{tweak} {start}")
        value = _apply_layout(value, permuted)
        if is_valid(value):
            return value


def _pseudonymize_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    number = _extract_alphanumerics(match["value"])
    if luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_alphanumerics(
        number[1:-1], cipher, f"card {number[0]}"
    )
    return _apply_layout(match["value"], payload + luhn_check_digit(payload))


def _pseudonymize_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    number = _extract_alphanumerics(match["value"])
    country, account = number[:2], number[4:]
    if len(account) < 11 or iban_check_digits(country, account) != number[2:4]:
        return None
    account = _permute_alphanumerics(account, cipher, f"iban {country}")
    return _apply_layout(
        match["value"], country + iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    return _permute_alphanumerics(
        match["value"],
        cipher,
        "ssn",
        re.compile("(?!000|666|9)...-(?!00)..-(?!0000)").match,
    )


def _pseudonymize_north_american_phone(
    match: re.Match, cipher: FeistelCipher
) -> str | None:
    return _permute_alphanumerics(
        match["value"], cipher, "phone", re.compile(r"\D*[2-9]\d\d\D*[2-9]").match
    )


def _pseudonymize_international_phone(
    match: re.Match, cipher: FeistelCipher
) -> str | None:
    num_digits = len(_extract_alphanumerics(match[0]))
    return (
        _permute_alphanumerics(match["value"], cipher, "international phone")
        if 8 <= num_digits <= 15
        else None
    )


def _pseudonymize_ipv4(match: re.Match, cipher: FeistelCipher) -> str | None:
    octets = match["value"].split(".")
    numbers = list(map(int, octets))
    domains = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    if any(number not in domain for number, domain in zip(numbers, domains)):
        return None
    return ".".join(map(str, cipher.permute_items(numbers, domains, "ipv4")))


def _pseudonymize_ipv6(match: re.Match, cipher: FeistelCipher) -> str | None:
    try:
        ipaddress.IPv6Address(match["value"])
    except ValueError:
        return None
    return _permute_alphanumerics(
        match["value"], cipher, "ipv6", alphabets=(digits, _HEX[10:])
    )


def _pseudonymize_email(match: re.Match, cipher: FeistelCipher) -> str:
    mailbox, domain = match["value"].split("@")
    host, tld = domain.rsplit(".", 1)
    return f"{_permute_alphanumerics(mailbox, cipher, 'mailbox')}@{_permute_alphanumerics(host, cipher, 'host')}.{tld}"


def _pseudonymize_secret(match: re.Match, cipher: FeistelCipher) -> str | None:
    def has_non_hex_chars(value: str) -> bool:
        return bool(_extract_alphanumerics(value).lower().strip(_HEX))

    if has_non_hex_chars(match["value"]):
        return _permute_alphanumerics(
            match["value"], cipher, "secret", has_non_hex_chars
        )
    return _permute_alphanumerics(
        match["value"],
        cipher,
        "hex secret",
        _extract_alphanumerics,
        (digits, _HEX[10:]),
    )


def _pseudonymize_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    has_month_name = match["month"].isalpha()
    month = (
        [name[:3] for name in MONTHS].index(match["month"][:3]) + 1
        if has_month_name
        else int(match["month"])
    )
    try:
        day_index = DAYS.index(
            date(int(match["year"]), month, int(match["day"])).toordinal()
        )
    except ValueError:
        return None
    new_date = date.fromordinal(DAYS[cipher.permute(day_index, len(DAYS), "date")])
    if has_month_name:
        width = 1 + match["day"].startswith("0")
        new_month = MONTHS[new_date.month - 1][
            : None if match["month"] in MONTHS else 3
        ]
    else:
        width = min(len(match["day"]), len(match["month"]))
        new_month = f"{new_date.month:0{width}}"
    parts = {
        "year": str(new_date.year),
        "month": new_month,
        "day": f"{new_date.day:0{width}}",
    }
    ordered_parts = (parts[name] for name in sorted(parts, key=match.start))
    return re.sub(r"\w+", lambda _: next(ordered_parts), match["value"])


def _build_format(
    kind: str,
    pseudonym: Callable,
    value: str,
    before: str = r"(?<!\w)",
    after: str = r"(?!\w)",
    open_end: bool = False,
) -> PiiFormat:
    return PiiFormat(
        kind,
        re.compile(f"{before}(?P<value>{value}){after}", re.ASCII),
        pseudonym,
        open_end,
    )


_NUMBER_START = r"(?<!\w)(?<!\d[.-])"
_NUMBER_END = r"(?!\w|[.-]\d)"
_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join([*MONTHS, *(name[:3] for name in MONTHS)])})"
_KEY_PREFIXES = r"(?<!\w)(?:gh[pousr]_|github_pat_|glpat-|[sr]k_(?:live|test)_|sk-|xox[abprs]-|hf_|npm_|AIza|eyJ)"
_SECRET_NAMES = (
    r"(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']? ?"
)
_UNQUOTED = r"[^\s\"']"
_ASSIGNMENT = rf"(?:= ?[\"']?|: ?[\"']|: ?(?={_UNQUOTED}*\d))"

# When matches overlap, the format listed first takes precedence.
FORMATS = (
    _build_format(
        "email",
        _pseudonymize_email,
        r"(?u:[\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,})",
        r"(?u:(?<![\w.%+-]))",
        "",
    ),
    _build_format("secret", _pseudonymize_secret, "[0-9A-Z]{16}", r"(?<!\w)A[KS]IA"),
    _build_format(
        "secret", _pseudonymize_secret, r"[\w-]{16,}(?:\.[\w-]{8,})*", _KEY_PREFIXES, ""
    ),
    _build_format(
        "secret",
        _pseudonymize_secret,
        f"{_UNQUOTED}{{6,}}",
        _SECRET_NAMES + _ASSIGNMENT,
        "",
    ),
    _build_format(
        "iban",
        _pseudonymize_iban,
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)",
        open_end=True,
    ),
    _build_format(
        "card",
        _pseudonymize_card,
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _NUMBER_START,
        _NUMBER_END,
    ),
    _build_format(
        "ssn", _pseudonymize_ssn, r"\d{3}-\d\d-\d{4}", _NUMBER_START, _NUMBER_END
    ),
    _build_format(
        "ip",
        _pseudonymize_ipv4,
        r"\d{1,3}(?:\.\d{1,3}){3}",
        r"(?<!\w)(?<!\d\.)",
        r"(?!\w|\.\d)",
    ),
    _build_format(
        "ip",
        _pseudonymize_ipv6,
        "(?i:[0-9a-f]{4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4})",
        r"(?<![\w:])",
    ),
    _build_format(
        "phone",
        _pseudonymize_north_american_phone,
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        after=_NUMBER_END,
    ),
    _build_format(
        "phone",
        _pseudonymize_north_american_phone,
        r"\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}",
        r"(?<!\w)\+1[ .-]?",
        _NUMBER_END,
    ),
    _build_format(
        "date",
        _pseudonymize_date,
        f"{_YEAR}[-/]{_MONTH}[-/]{_DAY}",
        after=r"(?![^\WT])",
    ),
    _build_format("date", _pseudonymize_date, f"{_MONTH}/{_DAY}/{_YEAR}"),
    _build_format(
        "date", _pseudonymize_date, rf"{_DAY}[./-]{_MONTH}[./-]{_YEAR}", _NUMBER_START
    ),
    _build_format("date", _pseudonymize_date, f"{_DAY} {_MONTH_NAME},? {_YEAR}"),
    _build_format("date", _pseudonymize_date, rf"{_MONTH_NAME}\.? {_DAY},? {_YEAR}"),
    _build_format(
        "phone",
        _pseudonymize_international_phone,
        r"(?:[ .()-]{0,2}\d){6,13}",
        r"(?<!\w)\+[1-9]\d?",
    ),
)
# Every format contains one of these characters or keywords, so lines without any can be skipped.
PREFILTER_PATTERN = re.compile("[0-9@=:_-]")
PREFILTER_KEYWORDS = ("AKIA", "ASIA", "AIza", "eyJ")
