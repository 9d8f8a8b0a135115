"""Strict JSON checks: is a text one valid JSON value, and of which type?

``json_kind`` answers this within Spark's own expressions.  The other helpers walk
documents of any shape with Python's strict decoder, on batches inside executors.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def _reject_constant(name: str):
    raise ValueError(f"not a JSON value: {name}")


def kind(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    if isinstance(value, _Number):
        return "number"
    return "string"


class _Number(str):
    """Marks number tokens, which the decoder would otherwise return as str."""


_TYPED_DECODER = json.JSONDecoder(
    parse_constant=_reject_constant, parse_int=_Number, parse_float=_Number
)


def decode(text: str | None):
    """Decode strictly, keeping numbers as marked text; raises on invalid JSON."""
    return _TYPED_DECODER.decode(text)


def json_kind_of(text: str | None) -> str | None:
    """JSON type of the document's root, or None when the text is not valid JSON.

    One value with JSON white space around it; repeated members are allowed;
    NaN and Infinity are not JSON.
    """
    if text is None:
        return None
    try:
        return kind(decode(text))
    except (ValueError, RecursionError):
        return None


def json_kind(text: Column) -> Column:
    """Root JSON type ('object', 'array', ...) or null for text that is not JSON.

    Spark's parser stops after the first value, so text behind it would pass.  Within brackets that
    text makes a second element or an error, unless it closes the brackets itself, which then fails within braces.
    Repeated members are allowed (by a session setting of ``cumulus.configure``).
    """
    elements = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).cast("array<variant>")
    one_value = (F.size(elements) == 1) & F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()
    start = F.left(F.ltrim(text, F.lit(" \t\n\r")), F.lit(1))
    kinds = {"{": "object", "[": "array", '"': "string", "t": "boolean", "f": "boolean", "n": "null"}
    kind = F.lit("number")
    for first, name in kinds.items():
        kind = F.when(start == first, name).otherwise(kind)
    return F.when(one_value, kind)


def walk_paths(value, path: str = "$"):
    """Yield (path, json_type) for every value of a decoded document."""
    yield path, kind(value)
    if isinstance(value, dict):
        for name, member in value.items():
            yield from walk_paths(member, f"{path}.{name}")
    elif isinstance(value, list):
        for element in value:
            yield from walk_paths(element, f"{path}[*]")


class _PairsHook:
    """Object hook that keeps repeated members, which dict() would collapse."""

    def __call__(self, pairs):
        return _Members(pairs)


class _Members(list):
    def items(self):
        return iter(self)


_PATH_DECODER = json.JSONDecoder(
    parse_constant=_reject_constant,
    parse_int=_Number,
    parse_float=_Number,
    object_pairs_hook=_PairsHook(),
)


def _kind_members(value) -> str:
    if isinstance(value, _Members):
        return "object"
    return kind(value)


def _walk_members(value, path: str = "$"):
    yield path, _kind_members(value)
    if isinstance(value, _Members):
        for name, member in value:
            yield from _walk_members(member, f"{path}.{name}")
    elif isinstance(value, list):
        for element in value:
            yield from _walk_members(element, f"{path}[*]")


def document_paths(text: str | None) -> set[tuple[str, str]]:
    """Distinct (path, json_type) pairs of one document; ('$', 'invalid') if not JSON."""
    if text is None:
        return {("$", "invalid")}
    try:
        value = _PATH_DECODER.decode(text)
    except (ValueError, RecursionError):
        return {("$", "invalid")}
    return set(_walk_members(value))


def value_at(value, steps):
    """Follow member names and array indexes; a sentinel when absent."""
    for step in steps:
        if isinstance(step, int):
            if not isinstance(value, list) or len(value) <= step:
                return ABSENT
            value = value[step]
        else:
            if not isinstance(value, _Members):
                return ABSENT
            found = ABSENT
            for name, member in value:
                if name == step:
                    found = member
            if found is ABSENT:
                return ABSENT
            value = found
    return value


ABSENT = object()


def types_at(text: str | None, paths: dict[str, tuple]) -> dict[str, str] | None:
    """JSON type at each named path ('absent' when missing); None if not JSON."""
    if text is None:
        return None
    try:
        value = _PATH_DECODER.decode(text)
    except (ValueError, RecursionError):
        return None
    out = {}
    for label, steps in paths.items():
        found = value_at(value, steps)
        out[label] = "absent" if found is ABSENT else _kind_members(found)
    return out
