"""SQL expressions for parsing URLs and raw HTML. They accept any input and run in time linear in its length."""

from txguard.functions.scalars import literal

_HOST = r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#@]*+@)?+([^/?#:\s]{1,253}?)\.?(?:[/?#:\s]|\z)"
_DOMAIN = r"([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.(?=[a-z]{2}\z))?[^.]++)\z"
_SUFFIX = r"\.([^.0-9][^.]*+)\z"

_LANGUAGE_CODE = r"""\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])"""
_LANGUAGE_DECLARATIONS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_CODE}",
    rf"(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale))[^<>]*?\scontent{_LANGUAGE_CODE}",
)
_INVISIBLE = r"(?is)<(?:(script|style|nav|footer|aside)\b.*?(?:</\1\s*+>|\z)|!--.*?(?:-->|\z)|[a-z/!?][^<>]*+>?)|&#?\w{1,8};"
_ACCENTED_LETTER = r"&([A-Za-z])(?:acute|cedil|circ|grave|tilde|uml);"


def _regexp_extract_or_null(text: str, pattern: str) -> str:
    return f"nullif(regexp_extract({text}, {literal(pattern)}, 1), '')"


def extract_host(url: str) -> str:
    """Extract the lowercase host without user info, port or trailing dot, or null if there is no host."""
    return _regexp_extract_or_null(f"lower({url})", _HOST)


def extract_domain(host: str) -> str:
    """Extract the domain: the host's last two labels, or three for a suffix such as ``co.uk``."""
    return f"coalesce({_regexp_extract_or_null(host, _DOMAIN)}, {host})"


def extract_tld(host: str) -> str:
    """Extract the top-level domain, or an empty string for a single-label host or an IP address."""
    return f"coalesce({_regexp_extract_or_null(host, _SUFFIX)}, '')"


def extract_declared_language(html: str) -> str:
    """Extract the language code, without its region, from the ``html`` element, falling back to a ``meta`` element."""
    return f"lower(coalesce({', '.join(_regexp_extract_or_null(html, pattern) for pattern in _LANGUAGE_DECLARATIONS)}))"


def extract_visible_text(html: str) -> str:
    """Strip tags, comments, scripts, menus and footers. Entities for accented letters become unaccented letters."""
    unaccented = f"regexp_replace(coalesce({html}, ''), {literal(_ACCENTED_LETTER)}, {literal('$1')})"
    return f"regexp_replace({unaccented}, {literal(_INVISIBLE)}, ' ')"
