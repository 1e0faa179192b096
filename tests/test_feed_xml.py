"""Tests for strict and lenient feed parsing. All documents, including the malformed ones, are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import col, size

from masthead.functions.feed_xml import parse_feed
from masthead.operators.salvage import recover_entries
from tests.awkward_tables import FEED_BODIES, item, rss
from tests.brute_force import feed_entries
from tests.support import assert_rows, group_rows, collect_records

RSS = rss(
    item("<![CDATA[Q&A </item>]]>"),
    item("Fish &amp; chips", "https://a.example/2"),
    item("Third"),
)
ATOM_BODY = FEED_BODIES[3][FEED_BODIES[3].index("<feed") :]


def documents(spark, bodies):
    rows = [(fetch_id, body, None) for fetch_id, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id bigint, body string, error string")


def salvage_body(spark, body):
    return recover_entries(documents(spark, [body])).select(
        "pos", "title", "link", "complete"
    )


def test_validity_of_truncated_and_corrupted_feeds_matches_reference_parser(spark):
    rng, bodies = random.Random(7), []
    for valid_body in (RSS, ATOM_BODY):
        bodies += [valid_body[:length] for length in range(len(valid_body) + 1)]
        for pos in rng.choices(range(len(valid_body)), k=600):
            replacement = rng.choice(["", "<", ">", "&", "/", '"', "\x01"])
            bodies.append(valid_body[:pos] + replacement + valid_body[pos + 1 :])
    result_df = documents(spark, bodies).select(
        "body", parse_feed(col("body")).isNotNull()
    )
    assert_rows(result_df, [(body, feed_entries(body) is not None) for body in bodies])


def test_external_entities_are_not_resolved(spark, tmp_path):
    (tmp_path / "private").write_text("private text")
    body = f"<!DOCTYPE rss [<!ENTITY leak SYSTEM 'file://{tmp_path}/private'>]>{rss(item('&leak;'))}"
    assert_rows(documents(spark, [body]).select(parse_feed(col("body"))), [(None,)])


def test_exponential_entity_expansion_is_rejected(spark):
    declarations = "".join(f"<!ENTITY e{n + 1} '{10 * f'&e{n};'}'>" for n in range(12))
    body = f"<!DOCTYPE rss [<!ENTITY e0 'ha'>{declarations}]>{rss(item('&e12;'))}"
    assert_rows(documents(spark, [body]).select(parse_feed(col("body"))), [(None,)])


def test_large_document_is_fully_parsed_and_recovered(spark):
    filler = "<p>a &amp; b</p>" * 20_000
    long_item = f"<item><description>{filler}</description><title>{'x &lt; ' * 20_000}y</title></item>"
    body = "<!-- note -->\n" * 20_000 + rss(
        long_item, *(item(f"Story {n}") for n in range(5_000))
    )
    assert_rows(
        documents(spark, [body]).select(size(parse_feed(col("body")))), [(5_001,)]
    )
    assert recover_entries(documents(spark, [body[:-1]])).count() == 5_001


def test_recovers_complete_entries_from_truncated_feeds_without_spurious_values(spark):
    all_entries = feed_entries(RSS)
    end_offsets = [
        RSS.index("<item>", RSS.index("]]>")),
        RSS.rindex("<item>"),
        RSS.index("</channel>"),
    ]
    truncated_df = documents(spark, [RSS[:length] for length in range(len(RSS))])
    rows_by_fetch = group_rows(
        collect_records(recover_entries(truncated_df)), "fetch_id"
    )
    for length in range(len(RSS)):
        rows = sorted(rows_by_fetch[length], key=lambda row: row.pos)
        complete_entries = [
            (row.title, row.link, row.published) for row in rows if row.complete
        ]
        assert complete_entries == [
            entry for entry, end in zip(all_entries, end_offsets) if end <= length
        ]
        for row in rows:
            title, link, published = all_entries[row.pos]
            assert (
                row.title == title
                and row.link in (link, None)
                and row.published in (published, None)
            )


def test_bare_ampersands_and_control_characters_are_repaired(spark):
    body = rss(
        item("AT&T && R&amp;D &#38; more\x0c", "https://a.example/?a=1&b=2"),
        item("<![CDATA[Q&A &amp;]]> & after"),
    )
    expected = [
        (0, "AT&T && R&D & more", "https://a.example/?a=1&b=2", True),
        (1, "Q&A &amp; & after", "https://a.example/1", True),
    ]
    assert_rows(salvage_body(spark, body), expected)


def test_decodes_html_entities_once_and_preserves_unknown_entities(spark):
    body = rss(
        item(
            "Caf&eacute;&rsquo;s &amp;nbsp; &madeup; &apos;x&apos; &#oops; &lt;b&gt;&nbsp;"
        )
    )
    assert_rows(
        salvage_body(spark, body).select("title"),
        [("Café’s &nbsp; &madeup; 'x' &#oops; <b>",)],
    )


def test_malformed_entry_does_not_affect_other_entries(spark):
    body = rss(
        "<item><description><p>unclosed</description><title>Bad description</title></item>",
        "<!-- <item><title>Commented out</title></item> -->",
        "<item><title>Never closed</title>",
        "<item><title>Lost</item>",
        item("Fine"),
    )
    expected = [(0, "Bad description", None, True), (1, "Never closed", None, False)]
    assert_rows(
        salvage_body(spark, body), [*expected, (3, "Fine", "https://a.example/1", True)]
    )


def test_recovers_truncated_atom_feed_and_skips_valid_feed(spark):
    assert_rows(
        salvage_body(spark, ATOM_BODY[: ATOM_BODY.index("<updated>")]),
        [(0, "Atom story", "page", False)],
    )
    assert_rows(salvage_body(spark, ATOM_BODY), [])
