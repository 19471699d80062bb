"""Strict JSON parsing into Spark's VARIANT type, and typed access to the result."""

from collections.abc import Iterable
from uuid import uuid4

from txguard.functions.scalars import quoted

# Random suffixes keep these markers unguessable, so no payload can contain them.
_END_SENTINEL = f"end{uuid4().hex}"
VERBATIM_KEY = f"verbatim{uuid4().hex}"


def parse_json(text: str) -> str:
    """Parse JSON into the first element of a variant array. Validate the result with :func:`is_well_formed`.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the input in an
    array that ends with a sentinel forces it to consume the whole string.
    """
    return f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""


def is_well_formed(parsed: str) -> str:
    """Check that the input to :func:`parse_json` was exactly one JSON value."""
    return f"({text_at(parsed, '$[1]')} <=> '{_END_SENTINEL}')"


def value_at(variant: str, path: str) -> str:
    """Extract the variant at a path. Only a missing path gives SQL null; a JSON null is kept as a value."""
    return f"try_variant_get({variant}, '{path}')"


def text_at(variant: str, path: str) -> str:
    """Extract the string at a path, serializing non-string values as JSON."""
    return f"try_variant_get({variant}, '{path}', 'string')"


def boolean_at(variant: str, path: str) -> str:
    """Extract the JSON boolean at a path. Return null for other types, even if they could be cast."""
    return f"CASE to_json({value_at(variant, path)}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def array_at(variant: str, path: str) -> str:
    """Extract the array at a path, or return null if the value is not an array."""
    return f"try_variant_get({variant}, '{path}', 'array<variant>')"


def is_object(variant: str) -> str:
    """Check whether the value is a JSON object, the only type that can be cast to a struct."""
    return f"(try_cast({variant} AS struct<_: boolean>) IS NOT NULL)"


def members(variant: str) -> str:
    """Cast a JSON object to a map of variants. Return null for non-objects."""
    return f"try_cast({variant} AS map<string, variant>)"


def to_string_map(variant: str) -> str:
    """Cast a JSON object to a string map, serializing non-string values as JSON. Return null for non-objects."""
    return f"try_cast({variant} AS map<string, string>)"


def to_string_struct(variant: str, keys: Iterable[str]) -> str:
    """Cast a JSON object to a string struct of the given case-sensitive keys. Cheaper than :func:`to_string_map`."""
    return f"try_cast({variant} AS struct<{', '.join(f'{quoted(key)}: string' for key in keys)}>)"


def verbatim_members(variant: str) -> str:
    """Map each key to its raw ``"key":value`` text.

    Return null unless the document was rewritten by :mod:`txguard.kernels.verbatim`.
    """
    return f"try_variant_get({variant}, '$.{VERBATIM_KEY}', 'map<string, string>')"


def verbatim_json(member_map: str) -> str:
    """Rebuild a JSON object string from a map of :func:`verbatim_members` entries."""
    return f"concat('{{', array_join(map_values({member_map}), ','), '}}')"


def json_type(variant: str, verbatim_member: str) -> str:
    """Classify a value as ``text``, ``number``, ``boolean``, ``nested`` or ``null``.

    The member's raw text, if available, takes precedence over the variant's schema.
    """
    type_mapping = "'STRI', 'text', 'BOOL', 'boolean', 'OBJE', 'nested', 'ARRA', 'nested', 'VOID', 'null', 'number'"
    last_char = f"right({verbatim_member}, 1)"
    return (
        f"CASE WHEN {last_char} IN (']', '}}') THEN 'nested' WHEN {last_char} BETWEEN '0' AND '9' THEN 'number' "
        f"ELSE decode(left(schema_of_variant({variant}), 4), {type_mapping}) END"
    )
