"""Personal data spans, rule-based detection of the four kinds that need no model, and redaction."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "birth_date", "address", "secret")

# The lookbehinds only skip start positions that cannot match, which keeps the search linear in the text length.
_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_HERE = re.compile(_EMAIL)
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A span of personal data. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def extract_digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def find_base_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers.

    Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped, not retried.
    """
    matches_by_kind = {
        "email": _find_emails(text) if "@" in text else (),
        "ip": (
            match
            for match in _IP.finditer(text)
            if all(map(_is_valid_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card(extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(extract_digits(match[0])) <= 15
        ),
    }
    return sort_spans(
        Span(kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL_HERE.match(text, position) or _NEXT_EMAIL.search(
        text, position
    ):
        yield match
        position = match.end()


def _is_valid_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans merge and use the first span's kind."""
    parts, position = [], 0
    for span in sort_spans(spans):
        if span.start >= position:
            parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
