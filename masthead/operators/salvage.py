"""Recover entries from feed documents that the strict parser rejects."""

from __future__ import annotations

import json
from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    from_json,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    try_element_at,
    when,
)

from masthead.functions.evaluation import bind_once, prevent_inlining
from masthead.functions.feed_xml import is_feed, parse_feed
from masthead.functions.xml_entities import (
    CDATA_PATTERN,
    COMMENT_PATTERN,
    expand_entities,
)

_ENTRY_TAG = r"(?:item|entry)(?=[\s/>])"

# Matches an entry from its start tag to its end tag, the next entry or the end of the input. Tags in
# CDATA and comments are ignored. Group 1 is empty for matches that should be skipped.
_FRAGMENT = (
    rf"(?s){CDATA_PATTERN}|{COMMENT_PATTERN}"
    rf"|(<{_ENTRY_TAG}(?:[^<]++|{CDATA_PATTERN}|{COMMENT_PATTERN}|<(?!/?{_ENTRY_TAG}))*+(?:</{_ENTRY_TAG}\s*>)?)"
)
_RDF_DOCUMENT = rf"(?s)\A(?:[^<]++|{COMMENT_PATTERN}|<[?!])*+<rdf:RDF[\s>]"
_COMPLETE_FRAGMENT = rf"</{_ENTRY_TAG}\s*>\z"

# Matches the complete child elements a headline needs. Skips Atom's <source>, whose children share these names.
_FIELD = (
    rf"(?s){CDATA_PATTERN}|{COMMENT_PATTERN}|<source[\s>].*?(?:</source\s*>|\z)"
    r"|(<(title|link|pubDate|published|dcterms:issued)(?=[\s/>])(?:[^<>]*/>|[^<>]*>.*?</\2\s*>))"
)

# Tokenises markup into CDATA sections, entities, bare ampersands and the text between them.
_TOKEN = rf"(?s){CDATA_PATTERN}|&(?:\w+|#\d+|#x\p{{XDigit}}+);|[&<]|[^&<]+"
_HTML_ENTITIES = {
    f"&{name};": f"&#{code};"
    for name, code in {**name2codepoint, "apos": ord("'")}.items()
}
_FORBIDDEN_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def recover_entries(feed_docs: DataFrame) -> DataFrame:
    """Recover entries that have a title from failed documents, on a best-effort basis.

    A document counts as failed if its fetch reported an error or its body is not a valid feed, so
    the output never overlaps with normally parsed entries. Each entry is repaired and parsed separately,
    so one malformed entry does not affect the others. ``pos`` is its position in the document.
    ``complete`` is false for a truncated entry, which retains only its complete fields.
    """
    is_failed = col("error").isNotNull() | ~is_feed(col("body"))
    passthrough_cols = [
        name for name in feed_docs.columns if name not in ("body", "error")
    ]
    fragments = feed_docs.filter(col("body").isNotNull() & is_failed).select(
        *passthrough_cols,
        col("body").rlike(_RDF_DOCUMENT).alias("rdf"),
        posexplode(_extract_fragments(col("body"))).alias("pos", "fragment"),
    )
    fragment = col("fragment")
    parsed = fragments.withColumn(
        "entry", prevent_inlining(_parse_fragment(fragment, col("rdf")))
    )
    return parsed.filter(col("entry.title").isNotNull()).select(
        *passthrough_cols,
        "pos",
        "entry.*",
        fragment.rlike(_COMPLETE_FRAGMENT).alias("complete"),
    )


def recover_feed(body: Column) -> Column:
    """Parse a malformed ``body`` into the :func:`parse_feed` format. Unparseable entries keep their positions."""

    def parse_entries(is_rdf: Column) -> Column:
        return transform(
            _extract_fragments(body), lambda fragment: _parse_fragment(fragment, is_rdf)
        )

    return bind_once(body.rlike(_RDF_DOCUMENT), parse_entries)


def _extract_fragments(body: Column) -> Column:
    return _extract_matches(expand_entities(body, body), _FRAGMENT)


def _extract_matches(text: Column, pattern: str) -> Column:
    return array_remove(regexp_extract_all(text, lit(pattern), 1), "")


def _parse_fragment(fragment: Column, is_rdf: Column) -> Column:
    """Parse one entry by wrapping the fragment's complete fields in a minimal well-formed feed."""
    fields = regexp_replace(
        array_join(_extract_matches(fragment, _FIELD), ""), _FORBIDDEN_CHARACTERS, ""
    )
    fields = array_join(
        transform(regexp_extract_all(fields, lit(_TOKEN), 0), _repair_token), ""
    )
    feed_template = (
        when(fragment.startswith("<entry"), "<feed><entry>%s</entry></feed>")
        .when(is_rdf, "<rdf:RDF><item>%s</item></rdf:RDF>")
        .otherwise("<rss><channel><item>%s</item></channel></rss>")
    )
    return get(
        bind_once(
            replace(feed_template, lit("%s"), fields),
            lambda body: parse_feed(body, rdf=True),
        ),
        0,
    )


def _repair_token(token: Column) -> Column:
    """Convert a named HTML entity to numeric form, or escape an ampersand that does not start a known entity."""
    entity_map = from_json(lit(json.dumps(_HTML_ENTITIES)), "map<string, string>")
    escaped = replace(token, lit("&"), lit("&amp;"))
    needs_repair = token.startswith("&") & ~token.startswith("&#")
    return when(
        needs_repair, coalesce(try_element_at(entity_map, token), escaped)
    ).otherwise(token)
