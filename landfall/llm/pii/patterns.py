"""Regex detection of well-formed email addresses, IPv4 addresses, card numbers and international phone numbers."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "ssn", "secret")

_LOCAL_PART_CHAR = r"[A-Za-z0-9._%+-]"
_EMAIL = rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# The lookbehinds do not affect the matches. They stop the search from restarting at every character of a long run.
EMAIL_HERE = re.compile(_EMAIL)
EMAIL = re.compile(rf"(?<!{_LOCAL_PART_CHAR}){_EMAIL}")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A range of text in code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def is_card(value: str) -> bool:
    """Return whether a value has 12 to 19 digits that pass the Luhn check."""
    digits = extract_digits(value)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        12 <= len(digits) <= 19
        and sum(number // 10 + number % 10 for number in weighted) % 10 == 0
    )


def is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while text.find("@", position) >= 0 and (
        match := EMAIL_HERE.match(text, position) or EMAIL.search(text, position)
    ):
        position = match.end()
        yield match


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each base kind, excluding those that fail validation."""
    spans = [Span("email", *match.span()) for match in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", IP, is_ip),
        ("card", CARD, is_card),
        ("phone", PHONE, is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sort_spans(spans)
