"""Lossless fallback parser for the rare JSON objects that Spark's parser rejects or alters.

Spark rejects an entire object if it exceeds a limit on number length, field name length or nesting
depth, and normalizes numbers such as ``1e3``. This parser has no limits and preserves numeric
literals.
"""

import json
import re
from collections.abc import Collection

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import MapType, StringType

# Matches the contents of a JSON string literal, excluding the quotes.
STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+'

_NON_STRING_SCALAR = (
    r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"
)
_TOKEN = re.compile(rf'("{STRING_BODY}")|({_NON_STRING_SCALAR})|([^ \t\n\r])')
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_VALUE_START_TOKENS = ("scalar", "{", "[")


def parse_exact_fields(text: Column, keep_json: Collection[str] = ()) -> Column:
    """Parse top-level fields into a map, or null if the text is null or not a single JSON object.

    Strings are unquoted and JSON nulls become SQL nulls, except for fields listed in ``keep_json``.
    Other values are returned as compact JSON. This is a Python UDF, so pass null for rows that
    Spark's parser handles correctly, and call ``ship_library`` first.
    """

    def parse_entries(document: str) -> list[tuple[str, str | None]] | None:
        if (fields := split_object(document)) is None:
            return None
        return [
            (name, v if name in keep_json else _as_text(v))
            for name, v in fields.items()
        ]

    @arrow_udf(MapType(StringType(), StringType()))
    def parse_fields_udf(texts: pa.Array) -> pa.Array:
        entries = map(parse_entries, texts.drop_null().to_pylist())
        indices = pc.subtract(pc.cumulative_sum(texts.is_valid().cast(pa.int32())), 1)
        parsed_maps = pa.array(entries, pa.map_(pa.string(), pa.string()))
        return parsed_maps.take(pc.if_else(texts.is_valid(), indices, None))

    return parse_fields_udf(text)


def split_object(text: str) -> dict[str, str] | None:
    """Return each top-level field as compact JSON, keeping the last value for duplicate keys."""
    fields, value_tokens, bracket_stack, allowed_tokens = {}, [], [], ("{",)
    for match in _TOKEN.finditer(text):
        string, scalar, symbol = match.groups()
        token_type = symbol or (
            "name" if string and "name" in allowed_tokens else "scalar"
        )
        if token_type not in allowed_tokens:
            return None
        if len(bracket_stack) == 1 and token_type == "name":
            fields[_as_text(string)] = value_tokens = []
        elif (
            len(bracket_stack) > 1
            or bracket_stack
            and token_type in _VALUE_START_TOKENS
        ):
            value_tokens.append(
                scalar or symbol or json.dumps(_as_text(string), ensure_ascii=False)
            )

        if token_type in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token_type])
        elif token_type in _CLOSING_BRACKETS.values():
            bracket_stack.pop()
        allowed_tokens = (
            _allowed_next_tokens(token_type, bracket_stack[-1]) if bracket_stack else ()
        )
    return (
        None
        if allowed_tokens
        else {name: "".join(value_tokens) for name, value_tokens in fields.items()}
    )


def _allowed_next_tokens(token_type: str, closing_bracket: str) -> tuple[str, ...]:
    member_start_tokens = ("name",) if closing_bracket == "}" else _VALUE_START_TOKENS
    if token_type in _CLOSING_BRACKETS:
        return (*member_start_tokens, closing_bracket)
    return {",": member_start_tokens, "name": (":",), ":": _VALUE_START_TOKENS}.get(
        token_type, (",", closing_bracket)
    )


def _as_text(value: str) -> str | None:
    """Convert a JSON value to a string or None. Unpaired surrogates become ``?``, matching Spark."""
    if value.startswith('"'):
        return json.loads(value).encode(errors="replace").decode()
    return None if value == "null" else value
