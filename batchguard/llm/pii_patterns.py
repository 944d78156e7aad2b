"""Regex-based detection of PII in standard formats, running in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII entity at character offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost regex matches that pass validation, ordered by kind and then position.

    Invalid matches are discarded entirely, and matches of different kinds may overlap.
    """
    rules = (
        ("ip", _IP, is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    return list(_find_emails(text)) + [
        Span(kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def extract_digits(value: str) -> str:
    return _NON_DIGIT.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by card numbers."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def is_ip(value: str) -> bool:
    """Return whether ``value`` has four IPv4 octets, each at most 255."""
    octets = [octet.lstrip("0") for octet in _NON_DIGIT.split(value)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain; a forward scan is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()
