"""Tests for fetching feeds, landing headlines and resuming ingestion. Feeds and malformed documents are synthetic."""

from __future__ import annotations

import io
import json
import os
from email.message import Message
from pathlib import Path
from urllib.response import addinfourl

import pytest
from pyspark.sql.functions import col, concat, lit, nullif

from masthead import schemas
from masthead.jobs.ingest import Ingester
from masthead.runtime import settings
from masthead.sources.dataset import read_table
from masthead.sources.fetchers import LiveFetcher, decode_document, download
from masthead.sources.files import Folder
from masthead.sources.landing import read_headlines, write_headlines
from masthead.sources.polls import MAX_OPEN_FILES, MIN_FILE_ROWS, needs_repartition
from tests.awkward_tables import RDF, START, item, rss
from tests.brute_force import documents, expected_ingested_headlines
from tests.support import assert_rows, get_file_mtimes, parse_utc


def headlines(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.POLLED_HEADLINES)


def feed_docs(spark, *bodies):
    rows = [(n, 1, "wire", n, START, body, None) for n, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.FEED_DOCS)


def test_landed_record_has_four_fields_unescaped_unicode_and_utc_timestamp(
    spark, landing
):
    write_headlines(
        headlines(spark, (None, "Café 雨", "", parse_utc("2025-03-09T05:45:00.9"), 7)),
        landing,
    )
    [file] = Path(landing).glob("poll_id=7/*.json")
    text = file.read_text(encoding="utf-8")
    assert "Café 雨" in text
    assert json.loads(text) == {
        "source": None,
        "title": "Café 雨",
        "url": "",
        "ts": "2025-03-09T05:45:00",
    }


@pytest.mark.parametrize(("share", "files_per_poll"), [(MIN_FILE_ROWS, 2), (10, 1)])
def test_write_repartitions_by_poll_only_when_files_would_be_small(
    spark, landing, share, files_per_poll
):
    title = concat(lit('Café "雨"\n'), "id")
    ts = parse_utc("2025-03-09T05:45:00")
    fields = [lit(None).cast("string"), title, lit(""), lit(ts), col("id") % 2]
    df = (
        spark.range(4 * share, numPartitions=2)
        .select(fields)
        .toDF(*schemas.HEADLINE_COLUMNS, "poll_id")
    )
    assert write_headlines(df, landing) == [0, 1]
    files = list(Path(landing).glob("poll_id=*/*.json"))
    assert len(files) == 2 * files_per_poll
    assert all("雨" in file.read_text(encoding="utf-8") for file in files)
    with pytest.raises(FileExistsError):
        write_headlines(df, landing)
    expected = [(i % 2, None, f'Café "雨"\n{i}', "", ts) for i in range(4 * share)]
    assert_rows(read_headlines(spark, landing), expected)


@pytest.mark.parametrize(
    ("weights", "scattered"),
    [
        ([], False),
        ([MIN_FILE_ROWS, 0], False),
        ([MIN_FILE_ROWS, 1], True),
        ([MIN_FILE_ROWS] * (MAX_OPEN_FILES - 1), False),
        ([MIN_FILE_ROWS] * MAX_OPEN_FILES, True),
    ],
)
def test_needs_repartition_uses_row_counts(spark, weights, scattered):
    counts = spark.createDataFrame(
        list(enumerate(weights)), "poll_id bigint, accepted bigint"
    )
    assert needs_repartition(counts.coalesce(1), col("accepted")) is scattered


def test_existing_poll_partition_is_not_overwritten(spark, landing):
    write_headlines(headlines(spark, ("wire", "first", "", START, 1)), landing)
    mtimes_before = get_file_mtimes(landing)
    overlapping_df = headlines(
        spark, ("wire", "second", "", START, 1), ("wire", "third", "", START, 2)
    )
    with pytest.raises(FileExistsError):
        write_headlines(overlapping_df, landing)
    assert get_file_mtimes(landing) == mtimes_before
    assert write_headlines(overlapping_df, landing, skip_landed=True) == [2]
    assert_rows(
        read_headlines(spark, landing).select("poll_id", "title"),
        [(1, "first"), (2, "third")],
    )


def test_empty_input_writes_no_files_and_reads_back_empty(spark, landing):
    assert write_headlines(headlines(spark), landing) == []
    assert get_file_mtimes(landing) == {}
    assert_rows(read_headlines(spark, landing), [])


def test_unpartitioned_files_are_read_with_null_poll_id(spark, tmp_path):
    (tmp_path / "batch.json").write_text('{"title": "Storm nears"}\r\n\r\n')
    assert_rows(
        read_headlines(spark, str(tmp_path)), [(None, None, "Storm nears", None, None)]
    )


def test_poll_fetches_each_feed_once_and_isolates_failures(spark, landing, tmp_path):
    call_log = tmp_path / "calls"
    responses = {"good": rss(item("Storm nears"), item(" ")), "page": "<html/>"}

    def fake_download(url):
        with call_log.open("a") as log:
            log.write(f"{url}\n")
        return responses[url]

    registry = [(1, "a", "good"), (2, "a", "good"), (3, "b", "page"), (4, "c", "gone")]
    feeds = spark.createDataFrame(registry, schemas.FEEDS)
    ingester = Ingester(spark, landing)
    outcomes = ingester.poll(feeds, LiveFetcher(fake_download))
    expected_ok = [(1, "a", "ok", 2, 1), (2, "a", "ok", 2, 1)]
    assert_rows(
        outcomes,
        [*expected_ok, (3, "b", "parse_failed", 0, 0), (4, "c", "fetch_failed", 0, 0)],
    )
    assert_rows(ingester.fetch_log().select("error").dropna(), [("KeyError: 'gone'",)])
    assert sorted(call_log.read_text().split()) == ["gone", "good", "good", "page"]

    Ingester(spark, landing).poll(
        feeds.filter("feed_id = 4"), LiveFetcher(fake_download)
    )
    Ingester(spark, landing).poll(feeds, LiveFetcher(fake_download))
    assert ingester.finished_spans() == [[0, 2]]
    assert_rows(ingester.headlines().groupBy("poll_id").count(), [(0, 2), (2, 2)])


def test_poll_writes_each_feed_exactly_once_after_worker_crash(
    spark, landing, tmp_path
):
    crash_marker = tmp_path / "lost"
    body = rss(item("Storm nears"))

    def fake_download(url):
        if url == "fatal" and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return body

    registry = [(n, f"source{n}", "fatal" if n == 250 else "fine") for n in range(300)]
    ingester = Ingester(spark, landing)
    ingester.poll(
        spark.createDataFrame(registry, schemas.FEEDS),
        LiveFetcher(fake_download, tasks=2, threads=1),
    )
    assert crash_marker.exists()
    assert_rows(
        ingester.headlines().select("source"), [(source,) for _, source, _ in registry]
    )


def test_download_rejects_file_urls():
    with pytest.raises(ValueError, match="not an HTTP address"):
        download("file:///etc/hostname")


def test_large_feed_is_fully_downloaded_and_ingested_up_to_entry_limit(
    spark, landing, monkeypatch
):
    large_item = (
        f"<item><title>Story</title><description>{'x' * 2**20}</description></item>"
    )

    def fake_urlopen(request, timeout):
        return addinfourl(
            io.BytesIO(rss(34 * large_item).encode()), Message(), request.full_url
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    ingester = Ingester(spark, landing)
    ingester.ingest(feed_docs(spark, download("https://a.example/feed")))
    assert ingester.headlines().count() == 20


def test_infinite_download_times_out_at_deadline(monkeypatch):
    class InfiniteStream(io.BytesIO):
        def read1(self, size):
            return b" "

    response = addinfourl(InfiniteStream(), Message(), "https://a.example/feed")
    monkeypatch.setattr("urllib.request.urlopen", lambda request, timeout: response)
    with pytest.raises(TimeoutError):
        download("https://a.example/feed", deadline_seconds=0.05)


@pytest.mark.parametrize(
    ("text", "encoding", "charset"),
    [
        ("<rss>é</rss>", "utf-8", None),
        ("<rss>é</rss>", "utf-8-sig", "iso-8859-1"),
        ("<rss>é</rss>", "utf-16", None),
        ("<rss>é</rss>", "iso-8859-1", "iso-8859-1"),
        ("<?xml version='1.0' encoding='ISO-8859-1'?><rss>é</rss>", "iso-8859-1", None),
    ],
)
def test_detects_encoding_from_bom_http_header_or_xml_declaration(
    text, encoding, charset
):
    assert decode_document(text.encode(encoding), charset) == text


def test_ingest_is_idempotent(spark, landing):
    docs = feed_docs(spark, rss(item("Storm nears")), rss(), None)
    assert Ingester(spark, landing).ingest(docs) == [0, 1, 2]
    assert Folder(spark, landing).names() == ["poll_id=0"]
    mtimes_before = get_file_mtimes(landing)
    assert Ingester(spark, landing).ingest(docs) == []
    assert get_file_mtimes(landing) == mtimes_before


@pytest.mark.parametrize("lenient", [False, True])
def test_ingest_reads_each_document_once_and_logs_duplicates_and_failures(
    spark, landing, lenient
):
    duplicate_rows = 2 * [
        (1, 1, None, 0, START, rss(item("Storm nears"), item(" ")), None)
    ]
    failed_rows = [
        (2, 1, "wire", 1, START, None, "timeout"),
        (3, 1, "wire", 3, START, "", None),
    ]
    read_count = spark.sparkContext.accumulator(0)

    def track_read(row):
        read_count.add(1)
        return row

    docs = (
        spark.sparkContext.parallelize(duplicate_rows + failed_rows, 2)
        .map(track_read)
        .toDF(schemas.FEED_DOCS)
    )
    ingester = Ingester(spark, landing, lenient=lenient)
    assert ingester.ingest(docs) == [0, 1, 3]
    assert ingester.finished_spans() == [[0, 1], [3, 3]]
    assert_rows(
        ingester.headlines().select("poll_id", "source", "title"),
        2 * [(0, None, "Storm nears")],
    )
    outcomes = ingester.fetch_log().select("fetch_id", "stage", "blank", "accepted")
    assert_rows(
        outcomes,
        [(1, None, 1, 1), (1, None, 1, 1), (2, "fetch", 0, 0), (3, "parse", 0, 0)],
    )
    assert read_count.value == 4


def test_ingest_writes_no_files_for_empty_input(spark, landing):
    assert Ingester(spark, landing).ingest(feed_docs(spark)) == []
    assert get_file_mtimes(landing) == {}


def test_ingest_rejects_null_poll_id_and_writes_nothing(spark, landing):
    docs = feed_docs(spark, *2 * [rss(item("Storm nears"))])
    with pytest.raises((TypeError, ValueError)):
        Ingester(spark, landing).ingest(
            docs.withColumn("poll_id", nullif("poll_id", lit(0)))
        )
    assert get_file_mtimes(landing) == {}


@pytest.mark.parametrize("survivors", [0, 17])
def test_ingest_resumes_after_failure_between_poll_commits(
    spark, recorded_dir, landing, monkeypatch, survivors
):
    docs = read_table(spark, recorded_dir, "feed_docs")
    original_commit = Folder.commit
    committed = []

    def failing_commit(folder, staged, name):
        if len(committed) == survivors:
            raise ConnectionError("file system lost")
        committed.append(name)
        original_commit(folder, staged, name)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "commit", failing_commit)
        Ingester(spark, landing).ingest(docs)

    mtimes_before = get_file_mtimes(landing)
    ingester = Ingester(spark, landing)
    ingester.ingest(docs)
    assert mtimes_before.items() <= get_file_mtimes(landing).items()
    expected = [
        (row.poll_id, row.source, row.title, row.url, row.ts)
        for row in expected_ingested_headlines(recorded_dir)
    ]
    assert_rows(ingester.headlines(), expected)
    assert ingester.fetch_log().count() == len(documents(recorded_dir))


def test_entry_limit_and_timestamp_clamping_are_configurable(spark, landing):
    body = rss(item("Future", date="2049-01-01T00:00:00Z"), item("Over the limit"))
    ingester = Ingester(spark, landing, limit=1, clamp=True)
    ingester.ingest(feed_docs(spark, body))
    assert_rows(
        ingester.headlines().select("title", "ts"),
        [("Future", START.replace(microsecond=0))],
    )


def test_incremental_run_avoids_partition_listing_old_log_reads_and_per_file_updates(
    spark, landing, monkeypatch, listed
):
    docs = feed_docs(spark, *4 * [rss(*5 * [item("Storm nears")])])
    Ingester(spark, landing).ingest(docs.filter("poll_id IN (0, 1, 3)"))
    # Corrupt the existing fetch log so that any run that reads it fails.
    for file in Path(landing).rglob("*.parquet"):
        file.write_text("not Parquet")
    monkeypatch.delattr(Folder, "set_modified")
    listed.clear()
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        assert Ingester(spark, landing).ingest(docs) == [2]
        Ingester(spark, landing).poll(
            spark.createDataFrame([(1, "a", "")], schemas.FEEDS), LiveFetcher(str)
        )
    assert landing not in listed
    assert Ingester(spark, landing).finished_spans() == [[0, 4]]


def test_lenient_ingest_reads_malformed_and_rss_1_feeds_and_logs_parse_errors(
    spark, landing
):
    malformed_body = rss(item(" "), *(item(f"Q&A {n}", date=None) for n in range(25)))
    ingester = Ingester(spark, landing, lenient=True)
    fetched_at = START.replace(microsecond=0)
    ingester.ingest(feed_docs(spark, RDF, RDF[:-30], malformed_body, "<html/>"))
    rdf_rows = [
        ("Issued", "one", parse_utc("2025-03-07")),
        ("Only updated", "", fetched_at),
    ]
    expected = [(poll_id, *row) for poll_id in (0, 1) for row in rdf_rows]
    expected += [(2, f"Q&A {n}", "https://a.example/1", fetched_at) for n in range(19)]
    assert_rows(ingester.headlines().drop("source"), expected)
    outcomes = ingester.fetch_log().select("poll_id", "stage", "entries", "accepted")
    assert_rows(
        outcomes,
        [(0, None, 2, 2), (1, "parse", 2, 2), (2, "parse", 26, 19), (3, "parse", 0, 0)],
    )


def test_lenient_ingest_parses_nonstandard_dates(spark, landing):
    dates = {
        "8 Mar 25 06:00 GMT": "2025-03-08T06:00",
        "Sat, 8 March 2025 06:00:00 +0100": "2025-03-08T05:00",
        "8 September 89 06:00": "2089-09-08T06:00",
        "08 May 90 06:00:01 EST": "1990-05-08T11:00:01",
        "2025-03-08 06:00:00": "2025-03-08T06:00",
        "2025-03-08 06:00:00+02:00": "2025-03-08T04:00",
        "2025-03-08": "2025-03-08T00:00",
        **dict.fromkeys(
            ("8 Marching 25 06:00", "30 Feb 25 06:00", "2025-02-30", "2025"),
            "2025-03-08T20:00",
        ),
    }
    ingester = Ingester(spark, landing, lenient=True)
    ingester.ingest(feed_docs(spark, rss(*(item(date, date=date) for date in dates))))
    assert_rows(
        ingester.headlines().select("title", "ts"),
        [(date, parse_utc(ts)) for date, ts in dates.items()],
    )
