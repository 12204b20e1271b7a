"""Strict JSON parsing at any length or depth, for rare bodies that exceed JVM parser limits."""

import json
import math
import re
from collections.abc import Collection

NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_VALUE_RE = re.compile(
    rf"{_WHITESPACE_PATTERN}({_STRING_PATTERN}|{NUMBER_PATTERN}|true|false|null|[\[{{]){_WHITESPACE_PATTERN}"
)
_KEY_RE = re.compile(rf"{_WHITESPACE_PATTERN}({_STRING_PATTERN}){_WHITESPACE_PATTERN}:")
_SEPARATOR_RE = re.compile(rf"([,\]}}]){_WHITESPACE_PATTERN}")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def abridged(body: str, keys: Collection[str]) -> str | None:
    """Return a JSON object with only these keys, or None unless the body is one valid object.

    Finite numbers, quoted or not, are kept. Other values become null; missing keys are omitted.
    """
    fields = _parse_top_level_fields(body)
    if fields is None:
        return None
    return json.dumps(
        {key: _parse_finite_number(fields[key]) for key in keys if key in fields}
    )


def _parse_top_level_fields(body: str) -> dict[str, str] | None:
    """Map each top-level key to its last value's first token, using a stack to avoid recursion."""
    fields, stack, pos = {}, [], 0
    while True:
        key = _KEY_RE.match(body, pos) if stack[-1:] == ["}"] else None
        value = _VALUE_RE.match(body, key.end() if key else pos)
        if (
            not value
            or (stack[-1:] == ["}"] and not key)
            or not (stack or value[1] == "{")
        ):
            return None
        if len(stack) == 1:
            fields[json.loads(key[1])] = value[1]
        pos = value.end()
        if value[1] in _CLOSING_BRACKETS:
            stack.append(_CLOSING_BRACKETS[value[1]])
            if not body.startswith(stack[-1], pos):
                continue
        while (separator := _SEPARATOR_RE.match(body, pos)) and separator[1] == stack[
            -1
        ]:
            stack.pop()
            pos = separator.end()
            if not stack:
                return fields if pos == len(body) else None
        if not separator or separator[1] != ",":
            return None
        pos = separator.end()


def _parse_finite_number(token: str) -> float | None:
    text = json.loads(token) if token.startswith('"') else token
    number = float(text) if re.fullmatch(NUMBER_PATTERN, text) else math.nan
    return number if math.isfinite(number) else None
