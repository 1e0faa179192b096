"""Strict JSON parsing that only accepts input containing exactly one complete value."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    from_json,
    lit,
    regexp_replace,
    size,
    substr,
    when,
)

from masthead.functions.evaluation import bind_once
from masthead.functions.text import strip

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Randomly generated so that input data cannot forge it.
_SENTINEL = f"s{secrets.token_hex(6)}"

_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse ``text`` into a struct matching ``schema``; return null unless it is a single JSON object."""
    schema_with_sentinel = f"struct<{schema}, {_SENTINEL} boolean>"
    return _parse_single_value(
        text,
        schema_with_sentinel,
        f'{{"{_SENTINEL}":true}}',
        lambda value, sentinel: when(sentinel[_SENTINEL], value),
    )


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON value."""
    return _parse_single_value(
        text, "string", f'"{_SENTINEL}"', lambda _, sentinel: sentinel
    ).eqNullSafe(_SENTINEL)


def extract_completion(body: Column, path: Column | str) -> Column:
    """Return the stripped string at JSON ``path`` in a response, or null if it is missing or not a string.

    ``get_json_object`` returns every value as text. To distinguish strings from other types, all JSON
    strings, including keys, are prefixed with ``s`` before extraction.
    """
    prefixed_json = regexp_replace(
        when(is_json(body), body), _JSON_STRING_PATTERN, '"s$1"'
    )
    extracted = call_function(
        "get_json_object", prefixed_json, regexp_replace(lit(path), r"\.|\['", "$0s")
    )
    return strip(
        bind_once(
            extracted, lambda text: when(text.startswith("s"), substr(text, lit(2)))
        )
    )


def _parse_single_value(
    text: Column,
    data_type: str,
    sentinel_json: str,
    result_fn: Callable[[Column, Column], Column],
) -> Column:
    """Parse ``text`` followed by a sentinel and return ``result_fn(value, sentinel)``, or null if malformed.

    ``from_json`` returns partial results for truncated input and ignores trailing content. To detect both,
    the text is wrapped in a two-element array ending in the sentinel. The sentinel only parses cleanly after
    exactly one complete value, and input that closes the array early can neither forge it nor reopen the array.
    """
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))

    def extract_if_valid(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        return when(
            parsed["corrupt"].isNull() & (size(items) == 2),
            result_fn(items[0], items[1]),
        )

    return bind_once(
        from_json(
            wrapped,
            f"{_SENTINEL} array<{data_type}>, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_if_valid,
    )
