"""Convert a regular expression into a query over the trigrams that any matching text must contain.

Based on Cox, "Regular expression matching with a trigram index" (2012). Trigrams are lowercased
ASCII, so one index supports both case-sensitive and case-insensitive rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern that can match more strings than this is treated as a wildcard.
_MAX_STRINGS = 32
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    """AND query: matches a text that satisfies every subquery."""

    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    """OR query: matches a text that satisfies at least one subquery."""

    parts: frozenset[Query]


# A string query is a single trigram and matches any text that contains it.
Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text matching ``pattern``; ``MATCH_ALL`` if no trigram is required."""
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _build_sequence_query(items: Iterable[tuple]) -> Query:
    subqueries, literals = [], {""}
    for item in items:
        matches = _enumerate_matches(item)
        if extended := _product([literals, matches]):
            literals = extended
        else:
            subqueries += [
                _strings_to_query(literals),
                MATCH_ALL if matches else _build_inner_query(item),
            ]
            literals = matches or {""}
    return _all_of([*subqueries, _strings_to_query(literals)])


def _build_inner_query(item: tuple) -> Query:
    opcode, value = item
    if opcode is syntax.BRANCH:
        return _any_of(map(_build_sequence_query, value[1]))
    if opcode is syntax.SUBPATTERN or (opcode in _REPEAT_OPCODES and value[0] > 0):
        return _build_sequence_query(value[-1])
    return MATCH_ALL


def _enumerate_matches(item: tuple) -> set[str] | None:
    """Return all strings a regex node can match, lowercased, or None if they cannot be enumerated."""
    opcode, value = item
    if opcode is syntax.LITERAL and value < 128:
        return {chr(value).lower()}
    if opcode is syntax.RANGE and value[1] < 128:
        return {chr(code).lower() for code in range(value[0], value[1] + 1)}
    if opcode is syntax.IN:
        return _union(map(_enumerate_matches, value))
    if opcode is syntax.SUBPATTERN:
        return _product(map(_enumerate_matches, value[-1]))
    if opcode is syntax.BRANCH:
        return _union(_product(map(_enumerate_matches, branch)) for branch in value[1])
    if opcode in _REPEAT_OPCODES and value[1] <= _MAX_STRINGS:
        body_matches = _product(map(_enumerate_matches, value[2]))
        return _union(
            _product([body_matches] * repeats)
            for repeats in range(value[0], value[1] + 1)
        )
    return None


def _product(string_sets: Iterable[set[str] | None]) -> set[str] | None:
    strings = {""}
    for suffixes in string_sets:
        if suffixes is None or len(strings) * len(suffixes) > _MAX_STRINGS:
            return None
        strings = {prefix + suffix for prefix in strings for suffix in suffixes}
    return strings


def _union(string_sets: Iterable[set[str] | None]) -> set[str] | None:
    strings = set()
    for string_set in string_sets:
        if string_set is None or len(strings := strings | string_set) > _MAX_STRINGS:
            return None
    return strings


def _strings_to_query(strings: set[str]) -> Query:
    minimal_strings = (
        text for text in strings if not any(other in text for other in strings - {text})
    )
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _all_of(subqueries: Iterable[Query]) -> Query:
    operands = frozenset(subqueries) - {MATCH_ALL}
    return next(iter(operands)) if len(operands) == 1 else AllOf(operands)


def _any_of(subqueries: Iterable[Query]) -> Query:
    operands = frozenset(subqueries)
    if MATCH_ALL in operands:
        return MATCH_ALL
    return next(iter(operands)) if len(operands) == 1 else AnyOf(operands)
