"""Rewrite the rare JSON bodies that Spark's parser would reject or alter, so that it can parse them losslessly.

Spark normalises numbers, reorders keys, and fails to parse a body containing a very long number. In the rewritten
body, such numbers and any non-string, non-null values of text fields become strings holding their JSON text. Each
document also gets an extra member that maps each of its keys to the original ``"key":value`` text.
"""

import json
import re
from typing import Any, NamedTuple

import pyarrow as pa

LOSSY_NUMBER = r"-?(?:[0-9.]{36}|[0-9.]{17,}+[eE]|[0-9.]++[eE][+-]?[0-9]{3})"
"""Matches the prefix of a number that may not fit losslessly in either a decimal or a double."""


class _Number(NamedTuple):
    text: str


class VerbatimJsonRewriter(NamedTuple):
    """Rewrites JSON bodies with an array of documents at ``path``, each optionally nested under ``wrapper``."""

    path: list[str]
    wrapper: list[str]
    text_keys: frozenset[str]
    verbatim_key: str

    def rewrite(self, bodies: pa.Array) -> pa.Array:
        """Rewrite each body, returning null for null or malformed JSON. Empty strings pass through unchanged."""
        if bodies.null_count == len(bodies):
            return bodies
        return pa.array(
            [body and self._rewritten(body) for body in bodies.to_pylist()], bodies.type
        )

    def _rewritten(self, body: str) -> str | None:
        try:
            parsed = json.loads(
                body,
                parse_int=_Number,
                parse_float=_Number,
                parse_constant=_reject_json_constant,
            )
            elements = _get_nested(parsed, self.path, None)
            for element in elements if isinstance(elements, list) else ():
                if isinstance(
                    document := _get_nested(element, self.wrapper, element), dict
                ):
                    self._preserve(document)
            return (
                _as_json(parsed, quote_lossy=True)
                .encode(errors="backslashreplace")
                .decode()
            )
        except (ValueError, RecursionError):
            return None

    def _preserve(self, document: dict) -> None:
        members = {key: _as_json({key: value})[1:-1] for key, value in document.items()}
        for key in self.text_keys & document.keys():
            if not isinstance(document[key], str | None):
                document[key] = _as_json(document[key])
        document[self.verbatim_key] = members


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _get_nested(value: Any, keys: list[str], default: Any) -> Any:
    for key in keys:
        if not isinstance(value, dict) or key not in value:
            return default
        value = value[key]
    return value


def _as_json(value: Any, quote_lossy: bool = False) -> str:
    if isinstance(value, _Number):
        return (
            f'"{value.text}"'
            if quote_lossy and re.match(LOSSY_NUMBER, value.text)
            else value.text
        )
    if isinstance(value, list):
        return "[" + ",".join(_as_json(item, quote_lossy) for item in value) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_as_json(key)}:{_as_json(item, quote_lossy)}"
                for key, item in value.items()
            )
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)
