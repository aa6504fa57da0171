"""Column expressions for strict JSON validation and parsing.

Spark's parser rejects nesting of about 1,000 levels and very long member names, and converts
numbers that overflow a double to "Infinity". ``parse_members`` has no such limits and is meant
only as a fallback for those inputs.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    map_contains_key,
    sha2,
)

# Spark's defaults accept some invalid JSON and reject very long strings and numbers.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

# Shorter inputs cannot hit the parser's limits on nesting depth or name length.
_MIN_OVER_LIMIT_LENGTH = 1900

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<value>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
      | (?P<mark>.))""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_START_TOKENS = frozenset({"string", "value", "{", "["})


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Null input returns false.

    Spark ignores anything after the first value. To detect trailing content, the text is wrapped
    in an array followed by a sentinel, which must parse as the second element. The sentinel is the
    text's own checksum, so the text cannot contain it.
    """
    sentinel = sha2(text, 256)
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    items = from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    return coalesce(get(items, 1) == sentinel, lit(False))


def has_member(text: Column, name: str) -> Column:
    """Check whether the JSON text is an object with a top-level member named exactly ``name``."""
    members = from_json(text, "map<string, string>", _STRICT_JSON_OPTIONS)
    return coalesce(map_contains_key(members, name), lit(False))


def get_member_text(text: Column, name: str) -> Column:
    """Extract the last top-level member named ``name``.

    Strings are decoded, JSON null becomes null, and other values are returned as compact JSON.
    """
    return from_json(text, f"`{name}` string", _STRICT_JSON_OPTIONS)[name]


def may_hit_parser_limit(text: Column, is_rejected: Column, member: Column) -> Column:
    """Check whether a Spark parser limit may have caused a rejection or altered a member value."""
    overflowed = member.contains('Infinity"')
    return coalesce(
        is_rejected & (length(text) >= _MIN_OVER_LIMIT_LENGTH) | overflowed, lit(False)
    )


def parse_members(text: str) -> dict[str, str] | None:
    """Return each top-level member as compact JSON, or None if the text is not valid JSON.

    Uses an explicit bracket stack because the standard library's parser is recursive.
    """
    members = {}
    value_tokens = []
    bracket_stack = []
    expected = _VALUE_START_TOKENS
    for match in _TOKEN_PATTERN.finditer(text.rstrip(" \t\r\n")):
        token = match[match.lastgroup]
        kind = token if match.lastgroup == "mark" else match.lastgroup
        kind = "name" if kind == "string" and "name" in expected else kind
        if kind not in expected:
            return None
        if len(bracket_stack) > 1 or kind in _VALUE_START_TOKENS:
            value_tokens.append(token)
        elif kind == "name":
            value_tokens = members[json.loads(token)] = []
        if kind in ("{", "["):
            bracket_stack.append("}" if kind == "{" else "]")
            expected = {"name", "}"} if kind == "{" else {*_VALUE_START_TOKENS, "]"}
        elif kind == "name":
            expected = {":"}
        elif kind in (":", ","):
            expected = (
                {"name"}
                if (kind, bracket_stack[-1]) == (",", "}")
                else _VALUE_START_TOKENS
            )
        else:
            if kind in ("}", "]"):
                bracket_stack.pop()
            expected = {",", bracket_stack[-1]} if bracket_stack else set()
    return (
        None
        if expected
        else {name: "".join(tokens) for name, tokens in members.items()}
    )
