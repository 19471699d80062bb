"""Generate candidate personal data spans and extract their format and context features.

The generators optimize for recall only: their spans overlap, and most are false positives. Every pattern is
bounded or possessive, so matching is linear in the text length.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

from txguard.llm.kernels.boosting import N_LEVELS
from txguard.llm.personal_data.spans import KINDS, Span, extract_digits, passes_luhn

PREFILTER_PATTERN = r"[0-9@:=]|(?i:[\[({](at|dot)[\])}]| dot )|[A-Z][A-Za-z_+/-]{9}[A-Z][A-Za-z_+/-]{5}|[A-Za-z_+/-]{28}"
"""A line without a match has no span of any kind. This check is far cheaper than candidate generation."""

_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way|Court"
_GENERATORS = (
    (
        "email",
        re.compile(
            rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}"
        ),
    ),
    (
        "ip",
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
    ),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ),
    (
        "address",
        re.compile(
            rf"\b[0-9]{{1,5}} (?:[A-Z]\w{{1,20}} ){{0,3}}(?i:{_STREET_SUFFIXES})\b"
        ),
    ),
    ("secret", re.compile(r"""[:=] ?["']?(?P<value>[^\s"',;]{6,}+)""")),
    ("secret", re.compile(r"[A-Za-z0-9_+/-]{20,}+={0,2}")),
)

_DIGIT_RUN = re.compile(r"[(+]?[0-9]++(?:(?:\) ?|[ ./-]\(?|\()[0-9]++)*+")
_DIGIT_GROUP = re.compile(r"[(+]?[0-9]+")
_MAX_GROUPS = 6
_DIGIT_COUNTS = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "national_id": range(9, 10),
    "birth_date": range(6, 9),
}

# Keywords that indicate each kind of personal data, in English, German, French and Spanish, plus keywords that
# indicate non-sensitive values.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write to", "courriel", "correo"),
    "card": ("card", "visa", "mastercard", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social security", "passport", "tax id"),
    "birth_date": ("born", "birth", "dob", "geboren", "naissance", "nacimiento"),
    "secret": (
        "password",
        "passwd",
        "secret",
        "token",
        "key",
        "bearer",
        "passwort",
        "mot de passe",
        "contraseña",
    ),
    "harmless": (
        "order",
        "invoice",
        "version",
        "isbn",
        "commit",
        "checksum",
        "total",
        "build",
        "serial",
        "date",
    ),
}
_KEYWORD_PATTERNS = {
    kind: re.compile(rf"(?<![a-z])(?:{'|'.join(keywords)})(?![a-z])")
    for kind, keywords in CONTEXT_KEYWORDS.items()
}
_KEY_PREFIX = re.compile(r"AKIA|ASIA|AIza|gh[opsu]_|[ps]k[-_]|xox[abp]-|eyJ")
_DATE = re.compile(
    r"[0-9]{1,2}([./-])[0-9]{1,2}\1(?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\2[0-9]{1,2}"
)
_CONTEXT_CHARS = 32


def generate_candidates(line: str) -> Iterator[tuple[int, Span]]:
    """Yield a ``(generator_id, span)`` pair for each candidate in the line."""
    for generator_id, (kind, pattern) in enumerate(_GENERATORS):
        for match in pattern.finditer(line):
            yield generator_id, Span(kind, *match.span(match.lastgroup or 0))
    # A run may contain several adjacent numbers, so consider every contiguous range of its digit groups.
    for run in _DIGIT_RUN.finditer(line):
        groups = list(_DIGIT_GROUP.finditer(line, *run.span()))
        for i, first in enumerate(groups):
            n_digits = 0
            for last in groups[i : i + _MAX_GROUPS]:
                n_digits += len(last[0].lstrip("(+"))
                for generator_id, (kind, valid_counts) in enumerate(
                    _DIGIT_COUNTS.items(), len(_GENERATORS)
                ):
                    if n_digits in valid_counts:
                        yield generator_id, Span(kind, first.start(), last.end())


def extract_features(line: str, generator_id: int, span: Span) -> bytes:
    """Return the candidate's feature vector, encoded as one byte per feature."""
    before = line[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = line[span.end : span.end + 2]
    features = (
        generator_id,
        KINDS.index(span.kind),
        *_extract_format_features(line[span.start : span.end]),
        *_extract_context_features(span, before, after),
    )
    return bytes(min(int(feature), N_LEVELS - 1) for feature in features)


def _extract_format_features(value: str) -> Iterator[float]:
    digits = extract_digits(value)
    char_classes = [_character_class(character) for character in value]
    class_runs = [
        (char_class, len(list(run))) for char_class, run in groupby(char_classes)
    ]
    group_lengths = [
        length
        for char_class, length in class_runs
        if char_class == _character_class("0")
    ] or [0]
    yield from (
        len(value),
        len(digits),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
    )
    yield from (
        10 * char_classes.count(_character_class(sample)) / len(value)
        for sample in "0aA"
    )
    yield from map(value.count, " -./:(@")
    yield 10 * len(class_runs) / len(value)
    yield 8 * -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )
    yield int(digits[:1] or 10)
    yield from (passes_luhn(digits), _passes_mod_97(value.replace(" ", "")))
    yield from (bool(_KEY_PREFIX.match(value)), bool(_DATE.fullmatch(value)))
    yield len(re.findall(r"(?i)[\[({]at[\])}]|\bdot\b", value))


def _extract_context_features(span: Span, before: str, after: str) -> Iterator[int]:
    yield from map(_character_class, (before[-2:-1], before[-1:], after[:1], after[1:]))
    for kind in (span.kind, "harmless"):
        keyword_matches = (
            list(_KEYWORD_PATTERNS[kind].finditer(before.lower()))
            if kind in CONTEXT_KEYWORDS
            else []
        )
        yield (
            max(len(before) - keyword_matches[-1].end(), 0)
            if keyword_matches
            else _CONTEXT_CHARS
        )


def _character_class(character: str) -> int:
    """Return 0 for whitespace or empty, 1 for delimiters, 2 for other symbols, 3 for uppercase, 4 for lowercase, 5 for digits."""
    if not character.strip():
        return 0
    if not character.isalnum():
        return 1 if character in "\"'<>[],;" else 2
    return 5 if character.isdigit() else 3 if character.isupper() else 4


def _passes_mod_97(value: str) -> bool:
    if not (15 <= len(value) <= 34 and value.isascii() and value.isalnum()):
        return False
    return (
        int("".join(str(int(character, 36)) for character in value[4:] + value[:4]))
        % 97
        == 1
    )
