"""High-confidence PII detection using regular expressions and validation rules."""

from __future__ import annotations

import re
from typing import NamedTuple

VALIDATED_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *VALIDATED_KINDS,
    "address",
    "birth_date",
    "iban",
    "name",
    "national_id",
    "secret",
)


class Span(NamedTuple):
    """A labelled text span. ``start`` and ``end`` are code point offsets, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_validated_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each PII kind and return those that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, required_substring, pattern, is_valid in _RULES
        if required_substring in text
        for match in pattern.finditer(text)
        if match["rest"] and is_valid(match[0])
    ]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(text: str) -> bool:
    return 16 <= len(_digits(text)) <= 19 and passes_luhn(_digits(text))


def _is_phone(text: str) -> bool:
    return 8 <= len(_digits(text)) <= 15


# Where ``rest`` is optional, a prefix that does not lead to a full match is consumed once instead of being retried
# from each of its characters. This finds the same matches in linear time.
_RULES = (
    (
        "email",
        "@",
        re.compile(
            r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
        ),
        bool,
    ),
    ("ip", ".", re.compile(r"[0-9]++(?P<rest>(?:\.[0-9]++){3})?"), _is_ip),
    ("card", "", re.compile(r"[0-9](?P<rest>(?:[ -]?[0-9])++)"), _is_card),
    ("phone", "+", re.compile(r"\+[0-9](?P<rest>[ ().0-9-]+[0-9])"), _is_phone),
)
