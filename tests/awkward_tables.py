"""A small edge-case dataset for tests. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq

from masthead.operators.keywords import STOP_WORDS
from tests.support import parse_utc

_TEXT = pa.string()
_ID = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")
COLUMNS = {
    "feeds": dict(feed_id=_ID, source=_TEXT, feed_url=_TEXT),
    "feed_docs": dict(
        fetch_id=_ID,
        feed_id=_ID,
        source=_TEXT,
        poll_id=_ID,
        fetched_at=_TIME,
        body=_TEXT,
        error=_TEXT,
    ),
    "feed_entries": dict(
        feed_id=_ID,
        source=_TEXT,
        poll_id=_ID,
        fetched_at=_TIME,
        pos=_INT,
        title=_TEXT,
        link=_TEXT,
        published=_TEXT,
    ),
    "headlines": dict(source=_TEXT, title=_TEXT, url=_TEXT, ts=_TIME, poll_id=_ID),
    "landed_lines": dict(poll_id=_ID, line=_TEXT),
    "stop_words": dict(word=_TEXT, list_name=_TEXT),
    "snapshot_files": dict(
        snapshot_id=_ID, board=_TEXT, written_at=_TIME, body=_TEXT, request_id=_ID
    ),
    "keyword_lists": dict(request_id=_ID, requested_at=_TIME, keywords=pa.list_(_TEXT)),
    "provider_replies": dict(
        request_id=_ID, provider=_TEXT, status=_INT, elapsed_ms=_INT, body=_TEXT
    ),
    "documents": dict(doc_id=_ID, text=_TEXT),
}
COLUMNS["rough_feed_docs"] = COLUMNS["feed_docs"]

START = parse_utc("2025-03-08T20:00:00.750000")
NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"

TITLES = [
    "Mayor's north-east plan",
    "U.K. GDP up 3% in 2024",
    "Café owners win £4bn",
    "Rain, rain - and more RAIN",
    "rain, rain - AND more rain",
    "Why the new bridge says no",
    "It's over",
    f"tide{NBSP}table",
    " A  b, c ",
    'line\nbreak\r\nand\ttab\vand\ffeed "quoted" back\\slash',
    "İstanbul \N{KELVIN SIGN}elvin ΟΔΟΣ 雨 🔴",
    "\N{FULLWIDTH LATIN SMALL LETTER Z} sorts before an emoji by code point",
    "🔴 sorts after it",
    "storm " * 900,
    "the",
    "   ",
    "",
    None,
    "vote ballot senate",
]
SOURCES = ["wire", "Wire", "wire ", "", None, "été", "wire"]
URLS = [
    "https://a.example/1",
    "https://a.example/2",
    "https://A.example/1",
    " ",
    "",
    None,
]

DATES = [
    "Sun, 09 Mar 2025 02:30:00 GMT",
    "Mon, 9 Mar 2025 02:30 -0330",
    "9 Jul 2024 12:00:00 EST",
    "31 Dec 1969 18:59:59 EST",
    "29 Feb 2024 00:00:00 +0545",
    f"{NBSP}Sat, 08 Mar 2025 17:00:00 PDT\n",
    "Sat, 08 Mar 2025 18:00:00 UT",
    "2025-03-09T02:30:00",
    "2025-03-08T19:59:59.9999999999Z",
    "1969-12-31T23:59:59.5+00:00",
    "2049-10-30T13:43:37-07:00",
    "29 Feb 2025 00:00:00 GMT",
    "09 Mar 2025 24:00:00 GMT",
    "09 Mar 2025 10:00:00 CET",
    "09 Mar 2025 10:00:00",
    "09 Mar 25 10:00:00 GMT",
    "09 Foo 2025 10:00:00 GMT",
    "2025-02-30T10:00:00Z",
    "2025-03-09T10:00:60Z",
    "0000-00-00T00:00:00Z",
    "2025-03-09",
    "now",
    "",
    None,
]


def hours(count):
    return timedelta(hours=count)


def rss(*items):
    return f"<rss version='2.0' xmlns:m='urn:m'><channel><title>feed</title>{''.join(items)}</channel></rss>"


def item(title, link="https://a.example/1", date="Sat, 08 Mar 2025 12:00:00 GMT"):
    return f"<item><title>{title}</title><link>{link}</link><pubDate>{date or ''}</pubDate></item>"


def line(**overrides):
    record = {
        "source": "wire",
        "title": "Storm nears",
        "url": "",
        "ts": "2025-03-09T02:30:00",
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in record.items() if value is not ...}
    )


def content_reply(text):
    return json.dumps({"content": [{"text": text}, {"text": "a later item"}]})


def choice_reply(text):
    return json.dumps({"choices": [{"message": {"content": text}}]})


def numbered_words(count, separator=" "):
    return separator.join(f"w{number}" for number in range(count))


FEED_BODIES = [
    rss(
        *(
            item(f"Dated story {n}", date=date)
            for n, date in enumerate(DATES)
            if date != DATES[10]
        )
    ),
    rss(*(item(EM_SPACE if n in (3, 19, 22) else f"Story {n}") for n in range(25))),
    rss(
        "<item/><item> </item><item>loose text</item>",
        "<item><m:title>not this</m:title><title>first</title><title>second</title></item>",
        "<item><title/><title>hidden by an empty first</title><link/></item>",
        "<item><source><title>nested</title></source><guid>https://a.example/guid</guid></item>",
        item(
            "<![CDATA[ Ports &amp; <b>rail</b> </item></rss> ]]>",
            " https://a.example/?a=1&amp;b=2\n",
        ),
        item("&amp;amp; &#x1F534; a<!-- note -->b <![CDATA[c]]> d", NBSP),
        item("null"),
    ),
    """<?xml version="1.0" encoding="UTF-8"?>\n<?xml-stylesheet href="s"?><!-- <rss> -->
    <feed xmlns="urn:atom"><title>feed</title><link rel="self" href="self"/>
      <entry><title type="text">Atom story</title><link rel="enclosure" href="sound"/>
        <link href=" page "/><link rel="alternate" href="later"/>
        <updated>2025-03-08T09:00:00Z</updated></entry>
      <entry><title>Linkless</title><link/><link href="second"/>
        <published>2025-03-08T09:05:00+01:00</published></entry>
      <entry/></feed>\n<!-- the end -->\n""",
    "<!DOCTYPE rss SYSTEM 'https://a.example/rss.dtd'>" + rss(item("With a doctype")),
    f"<rss><channel>{item('One')}</channel><channel/><channel>{item('Two')}</channel>{item('Stray')}</rss>",
    "<rss><entry><title>Wrong format</title></entry></rss>",
    rss(
        "<item><undeclared:title>not this</undeclared:title><title>Still well-formed</title></item>"
    ),
    """<feed><entry><title type="xhtml"><div xmlns="urn:xhtml">Storm <a title="1 > 0">nears</a><br/> &lt;b&gt;
      <![CDATA[<i>]]></div></title><link HREF="wrong" Rel="self" href="right"/></entry></feed>""",
    rss(
        "<item><Title>Wrong</Title><title>Right <![CDATA[<Title> REL=]]></title></item><ITEM/>"
    ),
    rss(item("Upper-case root")).replace("rss", "RSS"),
    """<!DOCTYPE rss [<!ENTITY town 'Caf&#233; "&river;"'><!-- <!ENTITY river "no"> -->
      <!ENTITY river "Ash"><!ENTITY river "no">]>"""
    + rss(item("&town; &amp;town; <![CDATA[&town;]]>")),
    "<!DOCTYPE rss [<!ENTITY loop 'a&loop;'>]>" + rss(item("&loop;")),
    rss(item("Closes a frame")) + "</frame>junk",
    "<rss/>",
    "<feed></feed>",
    rss(),
    rss(item("Whole"), item("Fish & chips"), item("Also whole")),
    rss(item("Whole"), item("Cut"))[:-40],
    rss(item("Whole"))[:-1],
    rss(item("Junk follows")) + "junk",
    rss(item("Twice")) * 2,
    " <?xml version='1.0'?>" + rss(item("Late declaration")),
    rss(item("Unknown&nbsp;entity")),
    rss(item("Mis<b>nested</i>")),
    f"<rssx><channel>{item('Other root')}</channel></rssx>",
    f"<html><body>{rss(item('Inside a page'))}</body></html>",
    "plain text",
    "",
    None,
]

RDF = """<?xml version="1.0"?><rdf:RDF xmlns:rdf="urn:rdf"><channel><title>feed</title><items/></channel>
    <item rdf:about="1"><title>Issued</title><link>one</link><dc:date>2025-03-01T00:00:00Z</dc:date>
      <dcterms:issued>2025-03-07</dcterms:issued></item>
    <item><title>Only updated</title><dc:date>2025-03-01T00:00:00Z</dc:date></item></rdf:RDF>"""

IRREGULAR_FEED_BODIES = [
    RDF,
    RDF[:-30],
    rss(item("Future", date=DATES[10]), item("Undated", date=None)),
    None,
]

LINES = [
    *(line(title=title) for title in TITLES),
    *(
        line(ts=ts)
        for ts in (
            "2025-03-09T02:30:00Z",
            "2025-03-09T02:30:00-03:30",
            "1969-07-20T20:17:40",
        )
    ),
    *(
        line(ts=ts)
        for ts in (
            "2025-02-30T10:00:00",
            "2025-03-09T25:61:00",
            "unknown",
            "",
            None,
            ...,
        )
    ),
    *(
        line(**{name: value})
        for name in ("source", "title", "url")
        for value in (None, ...)
    ),
    *(line(ts=ts) for ts in ("0001-01-01T00:00:00", "1582-10-10T05:00:00")),
    line(title=EM_SPACE),
    line(
        meta={"title": "not this", "tags": [1, {"ts": None}]},
        closed=False,
        corrupt="x",
        values=[],
    ),
    *(line()[:end] for end in (1, 10, 18, 30, -1)),
    line() + line(),
    line() + "," + line(),
    line() + " junk",
    '{"title":"a"}],"x":[1',
    '1],"values":[' + line(),
    line() + '],"closed":true}',
    '{"source": tru, "title": "a"}',
    f"[{line()}]",
    line().replace('"', "'"),
    f" \t{line()} ",
    *("{}", "null", "7", '"text"', "<<< retry >>>", NBSP, "", " \t "),
]

SNAPSHOT = {
    "by_source": [
        {"source": "wire", "count": 3},
        {"source": None, "count": None},
        {"count": 4},
    ],
    "by_window": [
        {"window_start": "2025-03-09 02:00:00", "count": 2},
        {"window_start": None},
        {},
    ],
    "top_words": [
        {"word": None if n == 2 else f"w{n % 14}", "count": 5} for n in range(17)
    ],
    "updated_at": "09:05:00",
}
SNAPSHOT_BODIES = [
    json.dumps(SNAPSHOT),
    json.dumps(SNAPSHOT)[:-1],
    json.dumps({**SNAPSHOT, "top_words": None, "updated_at": None}),
    json.dumps(SNAPSHOT) + "}",
    json.dumps({"top_words": [{"word": None}]}),
    json.dumps({**SNAPSHOT, "by_source": []}),
    *("{}", "[]", "", None),
    json.dumps(SNAPSHOT),
]

KEYWORD_LISTS = [
    ["rain", "vote"],
    ["vote", "rain"],
    ["rain", None, "vote"],
    numbered_words(20).split(),
    numbered_words(16).split(),
    ["100%s", "100%s"],
    *([""], [None], [], None),
    ["Rain", "vote"],
]
REPLY_TEXTS = [
    f"{EM_SPACE}Two\n lines{NBSP}here ",
    "",
    numbered_words(80, "\n"),
    numbered_words(81, f" {NBSP}"),
    *(None, 7, ["list"], "7", "RAIN, then a vote."),
]


def _make_replies(provider, make_body, make_other_provider_body):
    responses = [
        *((200, 15_000, make_body(text)) for text in REPLY_TEXTS),
        *((status, 10, make_body("text")) for status in (None, 399, 400)),
        (200, 15_001, make_body("late")),
        *(
            (200, 10, body)
            for body in (
                make_other_provider_body("text"),
                make_body("cut")[:-1],
                make_body("a") + "x",
            )
        ),
        *(
            (200, 10, body)
            for body in (None, "<html>", '{"id":1,"id":2,' + make_body('s"\\ {}')[1:])
        ),
    ]
    step = 1 if provider == "primary" else 3
    return [
        (n, provider, *responses[(n + n // 16) * step % len(responses)])
        for n in range(90)
        if n % 13
    ]


def _generate_headlines():
    sources = cycle(SOURCES)
    titles = cycle(TITLES)
    urls = cycle(URLS)
    delays = [
        timedelta(microseconds=750_000),
        hours(0.5),
        hours(2),
        hours(12.9),
        hours(13),
        hours(30),
    ]
    for poll_index in range(33):
        polled_at = START + hours(poll_index)
        for ts in (
            *(polled_at - delay for delay in delays),
            parse_utc("1969-07-20T20:17:40.5"),
            None,
        ):
            yield next(sources), next(titles), next(urls), ts, 3 * poll_index - 4
    # The latest row has a null title and URL, and is the only row for its source and for its day.
    yield "silent", None, None, START + hours(60), 92


ROWS = {
    "feeds": [
        (n, f"source{n % 3}", f"https://a.example/{n % 5}") for n in range(1, 10)
    ],
    "feed_docs": [
        (
            70_000 * (n % 5) + n,
            n % 8,
            f"source{n % 3}",
            n // 2,
            START + hours(n // 2),
            body,
            error,
        )
        for n, (body, error) in enumerate(
            (body, error)
            for error in (None, "timed out", None)
            for body in reversed(FEED_BODIES)
        )
    ],
    "rough_feed_docs": [
        (n, n % 8, "rough", n, START + hours(n), body, "reset" if n % 3 == 0 else None)
        for n, body in enumerate(8 * IRREGULAR_FEED_BODIES)
    ],
    "feed_entries": 2
    * [
        (1, f"source{pos % 3}", 0, START, pos, title, link, date)
        for pos, (date, title, link) in enumerate(
            zip(DATES, cycle([*TITLES, NBSP]), cycle(URLS))
        )
    ]
    + [(2, "undated", 0, START, 0, f"{EM_SPACE}Padded{NBSP}", f"\n{NBSP}link ", None)],
    "headlines": [*_generate_headlines(), *list(_generate_headlines())[::7]],
    "landed_lines": [
        *((n // 2, text) for n, text in enumerate(LINES)),
        *(
            (n, line(ts=f"{START + hours(n - n % 4 * 5):%Y-%m-%dT%H:%M:%S}"))
            for n in range(34)
        ),
        (-1, ""),
    ],
    "stop_words": [
        *((word, "keyword") for word in (*STOP_WORDS, "the", "sorts")),
        *((word, "topic") for word in ("a", "and", "the", "it's", "why", "the")),
    ],
    "snapshot_files": [
        *(
            (n, f"board{n % 9}", START - hours(n % 2), SNAPSHOT_BODIES[n % 11], n % 40)
            for n in range(66)
        ),
        (99, "Board0", START, "{", 1),
    ],
    "keyword_lists": [
        (n, START - hours(n % 5 * 11), KEYWORD_LISTS[n % 11] if n % 2 else [f"w{n}"])
        for n in range(90)
    ],
    "provider_replies": [
        *2 * _make_replies("primary", content_reply, choice_reply),
        *_make_replies("secondary", choice_reply, content_reply),
        (0, "another", 200, 10, choice_reply("unasked")),
    ],
    "documents": list(
        enumerate(
            [
                *TITLES,
                *REPLY_TEXTS[:4],
                "🔴" * 80,
                "🔴" * 81,
                "zero\N{ZERO WIDTH SPACE}width",
            ]
        )
    ),
}


def write_tables(folder, rows_by_table):
    """Write all tables to ``folder`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, columns in COLUMNS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            f"{folder}/{name}.parquet",
        )
