"""Generate labelled training lines by embedding synthetic personal data and hard negatives in corpus words.

Template syntax: ``#`` is any digit, ``N`` a digit from 2 to 9, ``^`` a Base32 character, ``%`` a hexadecimal digit,
``*`` any letter or digit, and ``~`` a corpus word; ``<n>`` repeats the preceding symbol n times.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from txguard.llm.personal_data.candidates import CONTEXT_KEYWORDS
from txguard.llm.personal_data.spans import Span, extract_digits, passes_luhn

_TEMPLATE_SYMBOLS = {
    "#": string.digits,
    "N": "23456789",
    "^": string.ascii_uppercase + "234567",
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_PLAIN_CARD_TEMPLATES = ("4#<15>", "5#<15>", "3#<14>")
_DATE_TEMPLATES = (
    "0N/1#/19##",
    "1#.0N.19##",
    "19##-0N-2#",
    "200#-0N-1#",
    "N/N/201#",
    "202#-0N-0N",
)

# Templates that count as personal data regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~## at ~ dot net",
        "~[at]~[dot]co[dot]uk",
        "~ {at} ~.de",
    ),
    "ip": (
        "2%<3>:%<3>:%<4>:%<4>:%<4>:%<4>:%<3>:%<4>",
        "2%<3>:%<3>::%<4>:%<3>:%<4>",
        "%%:%%:%%:%%:%%:%%",
    ),
    "card": (
        "4###.####.####.####",
        "5###/####/####/####",
        "4### #### #### ####",
        "5###-####-####-####",
        *_PLAIN_CARD_TEMPLATES,
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N## #<7>",
        "0N# #### ####",
    ),
    "iban": (
        "DE00#<18>",
        "DE00 #### #### #### #### ##",
        "FR00 #### #### #### #### #### ###",
        "GB00^<4>#<14>",
    ),
    "national_id": ("N##-##-####",),
    "address": (
        "N## Oak Street",
        "N# Long Hill Road",
        "N### Elm Ave",
        "N Mill Lane",
        "N## Park Drive",
    ),
    "secret": ("AKIA^<16>", "ghp_*<36>", "sk-*<32>", "xoxb-#<11>-*<24>", "AIza*<35>"),
}
# Templates that count as personal data only after a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("N#<9>", "N##-####", "N## ### ###"),
    "national_id": ("N#<8>",),
    "birth_date": _DATE_TEMPLATES,
    "secret": (
        "%<18>",
        "%<32>",
        "%<40>",
        "%<64>",
        "*<10>",
        "*<24>",
        "~###!",
        "%<8>-%<4>-%<4>-%<4>-%<12>",
    ),
}
_NEGATIVE_TEMPLATES = (
    *_DATE_TEMPLATES,
    *(
        "N.#.##",
        "N.##.####",
        "1#:N#:N#",
        "202#-0N-1# 1#:N#:N#",
        "19##-20##",
        "978-#-##-#<6>-#",
        "1#<12>",
        "1#<9>",
    ),
    *(
        "N ### ###",
        "N.###.###",
        "N#<3>.##",
        "N.#<7>",
        "0.#<9>",
        "N#.#<6>",
        "N# N# N# N# N#",
        "19## 19## 20## 20##",
    ),
    *(
        "N N N N N N N N",
        "N#<4> N#<4>",
        "N#<5>",
        "N#<4>-####",
        "AB## ^<4> ^<4> ^<4>",
        "SK#<14>",
        "N way",
        "N# road",
    ),
    *(*_PLAIN_CARD_TEMPLATES, "N#<15>", "N#<12>", "N#<18>"),
    *("N### #### #### ####", "4###-####-####-####", "N###.####.####.####"),
    *(
        "~ at ~.com",
        "~::~",
        "~: ~",
        "~=~",
        "~~~~~~",
        "~-~-~-~-~",
        "~_~_~_~",
        "https://~.org/~/~/####",
        "/~/~/~/~#",
    ),
)
# Unrelated numbers that may appear next to a value.
_ADJACENT_NUMBER_TEMPLATES = ("N", "N#", "N##", "20##", "N.##", "1#.N#.N.1##")
# Opening and closing delimiters for a value that follows a keyword.
_KEYWORD_DELIMITERS = ((" ", ""), (": ", ""), ("=", ""), (' = "', '"'), (" is ", ""))


def make_example(words: Sequence[str], seed: int) -> tuple[str, list[Span]]:
    """Generate one line of text and its personal data spans (at most one)."""
    rng = Random(seed)
    templates = rng.choices(
        [
            _UNAMBIGUOUS_TEMPLATES,
            _AMBIGUOUS_TEMPLATES,
            {"harmless": _NEGATIVE_TEMPLATES},
        ],
        [3, 4, 3],
    )[0]
    kind = rng.choice(list(templates))
    value = _with_check_digits(
        kind, _fill_template(rng.choice(templates[kind]), words, rng)
    )
    has_context = kind in CONTEXT_KEYWORDS and rng.random() < 0.5
    keyword = rng.choice(
        CONTEXT_KEYWORDS[kind]
        if has_context
        else ["", "", rng.choice(words), rng.choice(CONTEXT_KEYWORDS["harmless"])]
    )
    opening, closing = rng.choice(_KEYWORD_DELIMITERS) if keyword else ("", "")

    def sample_words() -> list[str]:
        return rng.choices(words, k=rng.randrange(6))

    def sample_adjacent_number() -> list[str]:
        return [_fill_template(rng.choice(_ADJACENT_NUMBER_TEMPLATES), words, rng)] * (
            rng.random() < 0.15
        )

    prefix = " ".join(
        [
            *sample_words(),
            *sample_adjacent_number(),
            rng.choice([keyword, keyword.title(), keyword.upper()]) + opening,
        ]
    )
    suffix = " ".join(
        [
            closing + rng.choice(["", "", ".", ","]),
            *sample_adjacent_number(),
            *sample_words(),
        ]
    )
    is_personal_data = templates is _UNAMBIGUOUS_TEMPLATES or (
        templates is _AMBIGUOUS_TEMPLATES and has_context
    )
    if kind == "harmless":
        value = rng.choice([value, value, value.upper(), value.capitalize()])
    return (
        prefix + value + suffix,
        [Span(kind, len(prefix), len(prefix) + len(value))] * is_personal_data,
    )


def _fill_template(template: str, words: Sequence[str], rng: Random) -> str:
    symbols = {**_TEMPLATE_SYMBOLS, "~": words}
    expanded = re.sub(
        r"(.)<([0-9]+)>", lambda match: match[1] * int(match[2]), template
    )
    return "".join(
        rng.choice(symbols[symbol]) if symbol in symbols else symbol
        for symbol in expanded
    )


def _with_check_digits(kind: str, value: str) -> str:
    """Set check digits so that cards and IBANs are valid and long harmless numbers fail the Luhn check."""
    if kind == "card" or (
        kind == "harmless" and re.fullmatch(r"[0-9][0-9 .-]{10,}[0-9]", value)
    ):
        candidates = (
            value[:-1] + check_digit for check_digit in value[-1] + string.digits
        )
        return next(
            candidate
            for candidate in candidates
            if passes_luhn(extract_digits(candidate)) == (kind == "card")
        )
    if kind == "iban":
        number = "".join(
            str(int(character, 36))
            for character in (value[4:] + value[:4]).replace(" ", "")
        )
        return f"{value[:2]}{98 - int(number) % 97:02}{value[4:]}"
    return value
