"""Expand internal XML entities, which Spark's parser does not resolve."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    concat,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from masthead.functions.evaluation import bind_once

CDATA_PATTERN = r"<!\[CDATA\[.*?(?:\]\]>|\z)"
COMMENT_PATTERN = r"<!--.*?(?:-->|\z)"

# Like other XML parsers, limit depth and size to guard against entity expansion ("billion laughs") attacks.
# References that exceed a limit are left unexpanded, which makes the document malformed.
MAX_EXPANSION_DEPTH = 16
MAX_EXPANSION_FACTOR = 100

_PREDEFINED_ENTITIES = "lt|gt|amp|apos|quot"
_ENTITY_DECLARATION_PATTERN = rf"""(?s){COMMENT_PATTERN}|{CDATA_PATTERN}|<!ENTITY\s+(?!(?:{_PREDEFINED_ENTITIES})\s)([^\s%]+)\s+(["'])(.*?)\2\s*>"""
_TOKEN_PATTERN = rf"(?s){COMMENT_PATTERN}|{CDATA_PATTERN}|&[^\s&;<]+;|[&<]|[^&<]+"


def expand_entities(content: Column, document: Column) -> Column:
    """Expand the internal entities declared by ``document`` in ``content``. External entities are never read."""
    names, values = (
        regexp_extract_all(document, lit(_ENTITY_DECLARATION_PATTERN), group)
        for group in (1, 3)
    )
    declared_entities = struct(
        transform(names, lambda name: concat(lit("&"), name, lit(";"))).alias(
            "references"
        ),
        values.alias("values"),
        (MAX_EXPANSION_FACTOR * octet_length(document).cast("long")).alias("max_bytes"),
    )

    def expand(entities: Column) -> Column:
        def resolve(token: Column) -> Column:
            position = array_position(entities["references"], token).cast("int")
            return coalesce(get(entities["values"], position - 1), token)

        def expand_one_level(text: Column, _: Column) -> Column:
            def join_if_within_limit(parts: Column) -> Column:
                total_bytes = aggregate(
                    parts,
                    lit(0).cast("long"),
                    lambda acc, part: acc + octet_length(part),
                )
                return when(
                    total_bytes <= entities["max_bytes"], array_join(parts, "")
                ).otherwise(text)

            return bind_once(
                transform(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), resolve),
                join_if_within_limit,
            )

        return aggregate(
            array_repeat(lit(0), MAX_EXPANSION_DEPTH), content, expand_one_level
        )

    return when(
        document.contains("<!ENTITY"), bind_once(declared_entities, expand)
    ).otherwise(content)
