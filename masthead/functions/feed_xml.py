"""Parse RSS and Atom entries with Spark's XML parser."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    concat,
    flatten,
    from_xml,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from masthead.functions.evaluation import bind_once
from masthead.functions.text import strip
from masthead.functions.xml_entities import (
    CDATA_PATTERN,
    COMMENT_PATTERN,
    expand_entities,
)

# Child elements are declared as arrays so the first occurrence can be selected when one is repeated.
_RSS_ITEM_SCHEMA = (
    "struct<title array<string>, link array<string>, pubDate array<string>>"
)
_RDF_ITEM_SCHEMA = (
    "struct<title array<string>, link array<string>, `dcterms:issued` array<string>>"
)
_ATOM_LINK_SCHEMA = "struct<_href string, _rel string>"
_ATOM_ENTRY_SCHEMA = f"struct<title array<string>, link array<{_ATOM_LINK_SCHEMA}>, published array<string>>"
_ROOT_SCHEMAS = {
    "rss": f"channel array<struct<item array<{_RSS_ITEM_SCHEMA}>>>",
    "feed": f"entry array<{_ATOM_ENTRY_SCHEMA}>",
}
_RDF_ROOT_SCHEMA = {"rdf:RDF": f"item array<{_RDF_ITEM_SCHEMA}>"}

_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "wildcardColName": "other_elements",
    "valueTag": "loose_text",
}

# Constructs that are only valid at the start of a document: byte order mark, XML declaration and DOCTYPE.
_PROLOG_PATTERN = (
    r"(?s)\A\x{FEFF}?(?:<\?xml\s[^<>]*\?>)?"
    r"(?:(?:\s++|<!--.*?-->|<\?(?!xml\s).*?\?>)*+<!DOCTYPE[^\[>]*+(?:\[.*?\])?\s*>)?"
)

# Spark's parser matches names case-insensitively and includes nested elements in a field's text. In affected
# documents, names that are not an exact match are suffixed with a random marker. Marked names match no
# schema field, and marked tags can be distinguished from XML-escaped markup and stripped from the text.
_ESCAPE_MARKER = f"m{secrets.token_hex(6)}"
_FIELD_TAGS = "title|link|pubDate|published|dcterms:issued"
_KNOWN_TAGS = f"rss|feed|rdf:RDF|channel|item|entry|{_FIELD_TAGS}"
_NON_TAG_PATTERN = rf"[^<]++|{CDATA_PATTERN}|{COMMENT_PATTERN}|<\?.*?\?>"
_MISCASED_ATTRIBUTE_PATTERN = r"\s(?!href|rel)(?i:href|rel)(?=\s*=)"
_UNKNOWN_TAG_PATTERN = (
    rf"(?s)\G(?:{_NON_TAG_PATTERN}|</?(?:{_KNOWN_TAGS})(?=[\s/>]))*+</?[^\s/<>]++"
)
_AMBIGUOUS_TAG_PATTERN = (
    rf"(?:{_FIELD_TAGS})(?=[\s>])(?:[^>]*?{_MISCASED_ATTRIBUTE_PATTERN}|[^>]*+(?<!/)>(?:{_NON_TAG_PATTERN})*+<[^/])"
    rf"|(?!{_KNOWN_TAGS})(?i:{_KNOWN_TAGS})[\s/>]"
)
# Every document is scanned for ambiguous tags, so for speed this skips plain fields and text between tags.
_NEEDS_ESCAPING_PATTERN = rf"(?s)\A(?:[^<]*<(?:/|(?:{_FIELD_TAGS})>[^<]*</|(?!{_AMBIGUOUS_TAG_PATTERN})))*+[^<]*<"
_ESCAPED_MARKUP_PATTERN = (
    rf'</?[^\s/<>]+{_ESCAPE_MARKER}(?:\s+[^\s=<>]+="[^"]*")*+[^<>]*>|{_ESCAPE_MARKER}'
)


def parse_feed(body: Column, rdf: bool = False) -> Column:
    """Parse a feed's entries into ``array<struct<title, link, published>>``, in document order.

    Values are stripped of markup and surrounding whitespace, and are null if missing or empty. Returns null
    if ``body`` fails :func:`is_feed`, except that ``rdf`` also accepts the RSS 1.0 root ``rdf:RDF``.
    """
    root_schemas = _ROOT_SCHEMAS | _RDF_ROOT_SCHEMA if rdf else _ROOT_SCHEMAS
    return bind_once(
        _parse(body, root_schemas),
        lambda parsed: when(
            _has_single_root(parsed, root_schemas), _extract_entries(parsed, rdf)
        ),
    )


def is_feed(body: Column) -> Column:
    """Return whether ``body`` is well-formed XML rooted at ``rss`` or ``feed`` and needs no external entities."""
    minimal_schemas = dict.fromkeys(_ROOT_SCHEMAS, "_version string")
    return coalesce(
        bind_once(
            _parse(body, minimal_schemas),
            lambda parsed: _has_single_root(parsed, minimal_schemas),
        ),
        lit(False),
    )


def _parse(body: Column, root_schemas: dict[str, str]) -> Column:
    content = bind_once(
        expand_entities(regexp_replace(body, _PROLOG_PATTERN, ""), body),
        _escape_unknown_names,
    )
    # from_xml ignores the root element's name and any trailing content. A wrapper element exposes both.
    wrapped = concat(lit(f"<{_ESCAPE_MARKER}>"), content, lit(f"</{_ESCAPE_MARKER}>"))
    schema = "".join(
        f"`{name}` array<struct<{children}>>, "
        for name, children in root_schemas.items()
    )
    schema += "other_elements array<string>, loose_text array<string>, corrupt string"
    return from_xml(wrapped, schema, _XML_OPTIONS)


def _escape_unknown_names(content: Column) -> Column:
    escaped = regexp_replace(content, _UNKNOWN_TAG_PATTERN, f"$0{_ESCAPE_MARKER}")
    escaped = regexp_replace(
        escaped, _MISCASED_ATTRIBUTE_PATTERN, f"$0{_ESCAPE_MARKER}"
    )
    return when(content.rlike(_NEEDS_ESCAPING_PATTERN), escaped).otherwise(content)


def _has_single_root(parsed: Column, root_schemas: dict[str, str]) -> Column:
    root_count = sum(
        size(_coalesce_to_empty_array(parsed[root])) for root in root_schemas
    )
    no_extra_content = coalesce(parsed["other_elements"], parsed["loose_text"]).isNull()
    return parsed["corrupt"].isNull() & (root_count == 1) & no_extra_content


def _extract_entries(parsed: Column, rdf: bool) -> Column:
    rss_items = flatten(array_compact(parsed["rss"][0]["channel"]["item"]))
    entries_per_format = [
        transform(rss_items, lambda item: _parse_rss_entry(item, "pubDate")),
        transform(parsed["feed"][0]["entry"], _parse_atom_entry),
    ]
    if rdf:
        rdf_items = parsed["rdf:RDF"][0]["item"]
        entries_per_format.append(
            transform(rdf_items, lambda item: _parse_rss_entry(item, "dcterms:issued"))
        )
    return transform(coalesce(*entries_per_format, array()), _clean_entry)


def _parse_rss_entry(item: Column, date_field: str) -> Column:
    return _entry(
        title=get(item["title"], 0),
        link=get(item["link"], 0),
        published=get(item[date_field], 0),
    )


def _parse_atom_entry(entry: Column) -> Column:
    alternate_links = F.filter(
        entry["link"],
        lambda link: link["_rel"].isNull() | (link["_rel"] == "alternate"),
    )
    return _entry(
        title=get(entry["title"], 0),
        link=get(alternate_links, 0)["_href"],
        published=get(entry["published"], 0),
    )


def _entry(**fields: Column) -> Column:
    return struct(*(text.alias(name) for name, text in fields.items()))


def _clean_entry(entry: Column) -> Column:
    return _entry(
        **{name: _strip_to_null(entry[name]) for name in ("title", "link", "published")}
    )


def _strip_to_null(text: Column) -> Column:
    plain_text = when(
        text.contains(_ESCAPE_MARKER), regexp_replace(text, _ESCAPED_MARKUP_PATTERN, "")
    ).otherwise(text)
    return get(array_remove(array(strip(plain_text)), ""), 0)


def _coalesce_to_empty_array(children: Column) -> Column:
    return coalesce(children, array())
