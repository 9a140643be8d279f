"""Parsers that expand an anchor match into a candidate PII span and validate it.

Each parser takes the text, the anchor's start and end, and ``min_start``: the end of its previous
candidate, which bounds backward expansion. It returns the parsed candidate, or None if there is
none. Invalid candidates still advance ``min_start``, so each character is scanned only a few
times and substrings of a rejected number are never retried.
"""

from ipaddress import IPv6Address
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

_DIGITS = frozenset(digits)
_ALPHANUMERIC = frozenset(ascii_letters + digits)
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | set("-")
_URL_USERINFO_CHARS = _ALPHANUMERIC | set("-._~%!$&'()*+,;=:")
_PHONE_CHARS = _DIGITS | set(" ().-")
_IBAN_CHARS = frozenset(ascii_uppercase + digits)
_IPV6_CHARS = frozenset(hexdigits + ":.")
_KEYWORD_SUFFIXES = ("", " id", " no", " number")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.")


class Candidate(NamedTuple):
    start: int
    end: int
    valid: bool


def email(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> Candidate | None:
    """Parse an email address: a local part, an at-sign and a domain of two or more labels."""
    start = _skip_back(text, anchor_start, min_start, _EMAIL_LOCAL_CHARS)
    end, n_labels = _read_groups(text, anchor_end, _DOMAIN_LABEL_CHARS, ".")
    return (
        Candidate(start, end, True) if start < anchor_start and n_labels > 1 else None
    )


def ipv4(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> Candidate | None:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    start = _skip_back(text, anchor_start, min_start, _DIGITS)
    end, n_octets = _read_groups(text, start, _DIGITS, ".", most=4)
    if n_octets < 4:
        return None
    octets = (part.lstrip("0").zfill(3) for part in text[start:end].split("."))
    return Candidate(
        start, end, all(len(octet) == 3 and octet <= "255" for octet in octets)
    )


def card(text: str, start: int, anchor_end: int, min_start: int) -> Candidate:
    """Parse a Luhn-valid card number of 14 to 19 digits, allowing single spaces or hyphens."""
    end, _ = _read_groups(text, start, _DIGITS, " -")
    number = _extract_digits(text[start:end])
    return Candidate(start, end, 14 <= len(number) <= 19 and _passes_luhn(number))


def phone(text: str, anchor_start: int, anchor_end: int, min_start: int) -> Candidate:
    """Parse a phone number: a plus sign and 10 to 15 digits, allowing common separators."""
    end = _last_digit_end(text, anchor_end, _PHONE_CHARS)
    return Candidate(
        anchor_start, end, 10 <= len(_extract_digits(text[anchor_start:end])) <= 15
    )


def local_phone(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> Candidate | None:
    """Parse 7 to 15 digits without a country code, following a keyword such as ``tel:``."""
    if (start := _find_value_after_keyword(text, anchor_start, anchor_end)) is None:
        return None
    end = _last_digit_end(text, start, _PHONE_CHARS)
    return Candidate(start, end, 7 <= len(_extract_digits(text[start:end])) <= 15)


def url_login(
    text: str, anchor_start: int, start: int, min_start: int
) -> Candidate | None:
    """Parse the username and optional password between a URL's scheme and host."""
    end = _skip(text, start, _URL_USERINFO_CHARS)
    return (
        Candidate(start, end, True)
        if start < end and text.startswith("@", end)
        else None
    )


def ipv6(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> Candidate | None:
    """Parse an IPv6 address that follows a keyword or is the host of a URL."""
    if (start := _find_value_after_keyword(text, anchor_start, anchor_end)) is None:
        return None
    address = text[start : _skip(text, start, _IPV6_CHARS)].rstrip(".")
    try:
        IPv6Address(address)
    except ValueError:
        return None
    return Candidate(start, start + len(address), True)


def iban(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> Candidate | None:
    """Parse the longest IBAN after a keyword: 15 to 34 characters that pass the mod-97 check."""
    if (start := _find_value_after_keyword(text, anchor_start, anchor_end)) is None:
        return None
    end, _ = _read_groups(text, start, _IBAN_CHARS, " ", most=9)
    while end > start:
        code = text[start:end].replace(" ", "")
        if 15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97
                == 1
            ):
                return Candidate(start, end, True)
        end = text.rfind(" ", start, end)
    return None


def social_security(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> Candidate | None:
    """Parse a nine-digit SSN after a keyword and validate its area, group and serial numbers."""
    if (start := _find_value_after_keyword(text, anchor_start, anchor_end)) is None:
        return None
    end, _ = _read_groups(text, start, _DIGITS, " -", most=3)
    number = _extract_digits(text[start:end])
    area = number[:3]
    group = number[3:5]
    serial = number[5:]
    is_issuable = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return Candidate(start, end, len(number) == 9 and is_issuable)


def account(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> Candidate | None:
    """Parse an identifier after a keyword: at most 34 characters, with at least six digits."""
    if (start := _find_value_after_keyword(text, anchor_start, anchor_end)) is None:
        return None
    end, _ = _read_groups(text, start, _ALPHANUMERIC, "-")
    return Candidate(
        start, end, end - start <= 34 and len(_extract_digits(text[start:end])) >= 6
    )


def _find_value_after_keyword(
    text: str, keyword_start: int, keyword_end: int
) -> int | None:
    """Return the value's start offset, or None if the keyword is part of a longer word."""
    lookahead = text[keyword_end : keyword_end + 10].lower()
    keyword_end += max(
        len(suffix) for suffix in _KEYWORD_SUFFIXES if lookahead.startswith(suffix)
    )
    ends_mid_word = (
        text[keyword_end - 1].isalnum()
        and text[keyword_end : keyword_end + 1].isalnum()
    )
    return (
        None
        if ends_mid_word or text[keyword_start - 1 : keyword_start].isalnum()
        else _skip(text, keyword_end, _KEYWORD_SEPARATORS)
    )


def _skip(text: str, position: int, allowed: frozenset[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _skip_back(
    text: str, position: int, min_position: int, allowed: frozenset[str]
) -> int:
    while position > min_position and text[position - 1] in allowed:
        position -= 1
    return position


def _last_digit_end(text: str, position: int, allowed: frozenset[str]) -> int:
    return _skip_back(text, _skip(text, position, allowed), position, allowed - _DIGITS)


def _read_groups(
    text: str,
    start: int,
    allowed: frozenset[str],
    separators: str,
    most: int | None = None,
) -> tuple[int, int]:
    """Return the end offset and count of allowed-character runs joined by single separators."""
    end, n_groups = start, 0
    while n_groups != most and (run_end := _skip(text, start, allowed)) > start:
        end = run_end
        n_groups = n_groups + 1
        start = run_end + 1
        if end == len(text) or text[end] not in separators:
            break
    return end, n_groups


def _extract_digits(value: str) -> str:
    return "".join(char for char in value if char in _DIGITS)


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0
