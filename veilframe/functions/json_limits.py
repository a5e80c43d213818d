"""Fallback normalization for JSON documents that Spark's parser rejects.

Spark rejects an entire valid document over one duplicate key, oversized number or key, or deeply
nested value. These are rewritten so that one unsupported value doesn't lose the whole document.
"""

import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Both are safely below Spark's parser limits. The depth is also within Python's recursion limit.
MAX_NUMBER_CHARS = 900
MAX_DEPTH = 200

# Maximum key and string lengths that Spark accepts, in UTF-16 code units.
MAX_KEY_UNITS = 50_000
MAX_STRING_UNITS = 20_000_000

_STRING_OR_BRACKET = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[][{}]', re.DOTALL)


class _RawNumber(str):
    """A JSON number literal preserved as its source text."""


def normalize_json_column(text: Column) -> Column:
    """Rewrite JSON to fit Spark's parser limits, or return null if it isn't strictly valid JSON.

    Duplicate keys keep their last value and oversized numbers become the nearest double. Values
    nested deeper than ``MAX_DEPTH`` become JSON-encoded strings. Keys and strings that exceed
    Spark's limits are truncated and suffixed with a hash of the full value.
    """

    @arrow_udf("string")
    def rewrite_json(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and normalize_json_text(text) for text in texts.to_pylist()],
            pa.string(),
        )

    return rewrite_json(text)


def normalize_json_text(text: str) -> str | None:
    try:
        return _written(_parse_json(_stringify_deep_values(text)))
    except ValueError:
        return None


def _stringify_deep_values(text: str) -> str:
    """Validate deeply nested values bottom-up, ``MAX_DEPTH`` levels at a time, and stringify them."""
    stack: list[list[str]] = [[]]
    depth = cursor = outer_start = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        is_opening = token[0] in "[{"
        is_closing = token[0] in "]}"
        depth -= is_closing
        if depth > 0 and depth % MAX_DEPTH == 0:
            if is_opening:
                stack[-1].append(text[cursor : token.start()])
                stack.append([])
                cursor = token.start()
                outer_start = cursor if depth == MAX_DEPTH else outer_start
            elif is_closing:
                _parse_json("".join(stack.pop()) + text[cursor : token.end()])
                cursor = token.end()
                stack[-1].append(
                    json.dumps(text[outer_start:cursor] if depth == MAX_DEPTH else "")
                )
        depth += is_opening
    if depth:
        raise ValueError("The brackets don't match")
    return "".join(stack[0]) + text[cursor:]


def _parse_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} isn't JSON")

    return json.loads(
        text,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=reject_constant,
    )


def _written(value: object) -> str:
    if isinstance(value, dict):
        members = (
            f"{_quote_string(key, MAX_KEY_UNITS)}:{_written(item)}"
            for key, item in value.items()
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_written, value)) + "]"
    if isinstance(value, _RawNumber):
        within_limit = len(value) <= MAX_NUMBER_CHARS
        return (
            str(value)
            if within_limit
            else f"{float(value):.17e}".replace("inf", "1e999")
        )
    return (
        _quote_string(value, MAX_STRING_UNITS)
        if isinstance(value, str)
        else json.dumps(value)
    )


def _quote_string(text: str, max_units: int) -> str:
    if 2 * len(text) > max_units:
        encoded = text.encode("utf-16-le", "surrogatepass")
        if len(encoded) > 2 * max_units:
            digest = hashlib.sha256(text.encode(errors="surrogatepass")).hexdigest()
            text = (
                encoded[: 2 * (max_units - len(digest))].decode("utf-16-le", "ignore")
                + digest
            )
    return json.dumps(text)
