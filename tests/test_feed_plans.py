"""Tests that compare the feed XML queries with a reference XML parser and plain Python implementations."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from types import SimpleNamespace

from masthead.plans import feeds, recovery, streams
from tests import brute_force
from tests.brute_force import documents, expected_ingested_headlines
from tests.support import assert_rows, group_rows, collect_records, table

FEED_DOC_DATASETS = ("feed_docs", "rough_feed_docs")


def group_fetches_by_feed(data_dir):
    sorted_docs = sorted(
        documents(data_dir), key=lambda doc: (doc.poll_id, doc.fetch_id)
    )
    return group_rows(sorted_docs, "feed_id")


def test_parse_feed_entries(spark, data_dir):
    expected = [
        (doc.fetch_id, pos, doc.source, doc.poll_id, *entry)
        for doc in documents(data_dir)
        for pos, entry in enumerate(doc.entries)
    ]
    assert_rows(feeds.parse_feed_entries(spark, data_dir), expected)


def test_feed_errors(spark, data_dir):
    failed_docs = [doc for doc in documents(data_dir) if doc.stage]
    expected = [
        (d.fetch_id, d.feed_id, d.source, d.poll_id, d.stage, d.error)
        for d in failed_docs
    ]
    assert_rows(feeds.feed_errors(spark, data_dir), expected)


def test_poll_yield(spark, data_dir):
    expected = []
    for poll_id, docs in group_rows(documents(data_dir), "poll_id").items():
        failed = sum(doc.stage is not None for doc in docs)
        entries = sum(len(doc.entries) for doc in docs)
        over_limit = sum(len(doc.entries[20:]) for doc in docs)
        accepted = sum(len(doc.kept) for doc in docs)
        expected.append(
            (
                poll_id,
                len(docs),
                failed,
                entries,
                over_limit,
                entries - over_limit - accepted,
                accepted,
            )
        )
    assert_rows(feeds.poll_yield(spark, data_dir), expected)


def test_feed_health(spark, data_dir):
    fetches_by_feed = group_fetches_by_feed(data_dir)
    expected = []
    for feed in table(data_dir, "feeds"):
        docs = fetches_by_feed[feed.feed_id]
        streaks = [
            failed * len(list(run))
            for failed, run in groupby(bool(doc.stage) for doc in docs)
        ] or [0]
        last_success = max(
            (doc.fetched_at for doc in docs if not doc.stage), default=None
        )
        expected.append(
            (
                feed.feed_id,
                feed.source,
                len(docs),
                sum(streaks),
                max(streaks),
                streaks[-1],
                last_success,
            )
        )
    assert_rows(feeds.feed_health(spark, data_dir), expected)


def test_poll_registered_feeds(spark, data_dir):
    fetches_by_feed = group_fetches_by_feed(data_dir)
    expected = []
    for feed in table(data_dir, "feeds"):
        outcome = ("fetch_failed", 0, 0)
        for doc in fetches_by_feed[feed.feed_id][-1:]:
            outcome = (
                f"{doc.stage}_failed" if doc.stage else "ok",
                len(doc.entries),
                len(doc.kept),
            )
        expected.append((feed.feed_id, feed.source, *outcome))
    assert_rows(feeds.poll_registered_feeds(spark, data_dir), expected)


def test_ingest_feed_documents(spark, data_dir):
    expected = [
        (row.poll_id, row.source, row.title, row.url, row.ts)
        for row in expected_ingested_headlines(data_dir)
    ]
    assert_rows(feeds.ingest_feed_documents(spark, data_dir), expected)


def test_lenient_ingest_is_superset_of_strict_ingest(spark, data_dir):
    strict_rows = [
        row
        for name in FEED_DOC_DATASETS
        for doc in documents(data_dir, name)
        for row in doc.kept
    ]
    lenient_counts, strict_counts = (
        Counter((row.poll_id, row.source, row.title, row.url) for row in rows)
        for rows in (
            collect_records(feeds.lenient_ingest(spark, data_dir)),
            strict_rows,
        )
    )
    assert lenient_counts > strict_counts if strict_rows else not lenient_counts


def test_lenient_ingest_matches_lenient_reference_parser(spark, recorded_dir):
    expected = []
    for doc in (doc for name in FEED_DOC_DATASETS for doc in table(recorded_dir, name)):
        for entry in brute_force.parse_entries_leniently(doc.body)[:20]:
            published = (
                entry.get("pubDate")
                or entry.get("published")
                or entry.get("dcterms:issued")
            )
            ts = (brute_force.parse_lenient_time(published) or doc.fetched_at).replace(
                microsecond=0
            )
            url = entry.get("href") or entry.get("link", "")
            expected += (
                [(doc.poll_id, doc.source, entry["title"], url, ts)]
                if entry.get("title")
                else []
            )
    assert_rows(feeds.lenient_ingest(spark, recorded_dir), expected)


def test_clamped_live_counts(spark, data_dir):
    clamped_rows = [
        SimpleNamespace(
            poll_id=doc.poll_id, ts=min(row.ts, doc.fetched_at.replace(microsecond=0))
        )
        for name in FEED_DOC_DATASETS
        for doc in documents(data_dir, name)
        for row in doc.kept
    ]
    result_df = streams.clamped_live_counts(spark, data_dir)
    assert_rows(
        result_df.drop("window_end"),
        brute_force.expected_closed_hour_counts(clamped_rows).items(),
    )


def test_stream_ingest_feed_documents(spark, data_dir):
    expected = [
        (r.fetch_id, r.pos, r.source, r.title, r.url, r.ts)
        for r in expected_ingested_headlines(data_dir)
    ]
    assert_rows(streams.stream_ingest_feed_documents(spark, data_dir), expected)


def test_ingest_after_restart(spark, data_dir):
    expected = [
        (
            *key,
            len(rows),
            len({r.url for r in rows} - {""}),
            min(r.ts for r in rows),
            max(r.ts for r in rows),
        )
        for key, rows in group_rows(
            expected_ingested_headlines(data_dir), "poll_id", "source"
        ).items()
    ]
    assert_rows(recovery.ingest_after_restart(spark, data_dir), expected)


def test_feeds_to_summary(spark, data_dir):
    rows = expected_ingested_headlines(data_dir)
    hourly_counts = brute_force.expected_closed_hour_counts(rows)
    keywords = [
        word
        for word, _ in brute_force.ranking(brute_force.keyword_counts(data_dir, rows))[
            :15
        ]
    ]
    summary = (
        f"Top themes: {', '.join(keywords[:10])}. Set an API key for a full AI summary."
    )
    metrics = (
        len(rows),
        len({row.source for row in rows}),
        len(hourly_counts),
        hourly_counts.total(),
    )
    expected = (
        *metrics,
        keywords,
        summary if keywords else "Waiting for live keyword data.",
    )
    assert_rows(streams.feeds_to_summary(spark, data_dir), [expected])


def test_recovers_most_entries_from_failed_documents_only(spark, data_dir):
    failed_bodies = {
        doc.fetch_id: doc.body or "" for doc in documents(data_dir) if doc.stage
    }
    rows = collect_records(feeds.recover_broken_feeds(spark, data_dir))
    assert all(row.title and row.fetch_id in failed_bodies for row in rows)
    assert (
        max(Counter((row.fetch_id, row.pos) for row in rows).values(), default=1) == 1
    )

    rows_by_fetch = group_rows(rows, "fetch_id")
    for fetch_id, body in failed_bodies.items():
        recovered = {
            (row.title, row.link, row.published) for row in rows_by_fetch[fetch_id]
        }
        assert {
            entry for entry in brute_force.feed_entries(body) or [] if entry[0]
        } <= recovered
    n_closing_tags = sum(
        body.count("</item>") + body.count("</entry>")
        for body in failed_bodies.values()
    )
    assert sum(row.complete for row in rows) >= 0.85 * n_closing_tags
