"""Tests for watermarks, bounded state, checkpoint recovery and micro-batch replay."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from masthead import schemas
from masthead.jobs.counts import LIVE_TABLES
from masthead.jobs.snapshots import PAGE, read_snapshot
from masthead.plans import recovery_sql, streams, summaries_sql
from masthead.runtime import settings
from masthead.sources.landing import write_headlines
from masthead.sources.providers import LiveProvider
from masthead.sources.store import Store, batch_load_id
from masthead.streaming import late_rows, live, loaders, rankings, windows
from masthead.streaming.admission import PollSource, run_streams
from masthead.streaming.page import LivePage, read_page_history
from masthead.streaming.progress import StreamProgress
from masthead.streaming.replay import replay_table
from masthead.streaming.runner import (
    StreamOptions,
    publish_table,
    start_stream,
    await_queries,
)
from tests.awkward_tables import START, item, rss
from tests.brute_force import assign_batch_numbers, keyword_counts, ranking
from tests.support import (
    assert_rows,
    get_file_mtimes,
    group_rows,
    collect_records,
    run_sql,
    table,
    parse_utc,
)

DRAIN_OPTIONS = StreamOptions(drain=True, state_partitions=2)
WATCH_OPTIONS = StreamOptions(state_partitions=2)

# Event times (HH:MM) of the rows in each of four polls.
POLLS = [["01:10", "12:30"], ["01:20"], ["01:30", "01:40", "10:05"], ["15:00"]]

# Input rows with duplicates, edits and missing fields, followed by the first occurrence of each URL.
SIGHTINGS = [
    ("wire", "Storm", "a", START, 0),
    ("wire", "Storm", "a", START, 0),
    ("wire", "No link", None, START, 0),
    ("wire", "An edit", "a", None, 1),
    ("wire", "Vote", "b", START, 1),
    (None, None, "b", None, 1),
    ("wire", "Empty link", "", START, 2),
    ("wire", "", "c", None, 2),
    *(("post", "Again", url, START, 3) for url in "abcd"),
]
FIRST_SIGHTINGS = [
    ("a", "wire", "Storm", START, 0),
    ("b", None, None, None, 1),
    ("c", "wire", "", None, 2),
    ("d", "post", "Again", START, 3),
]


def at(time_of_day):
    return parse_utc(f"2025-03-09T{time_of_day}:00")


@pytest.fixture(scope="module")
def polled(spark):
    rows = [
        (
            "wire",
            "rain " + "storm " * poll_id,
            f"https://a.example/{event_time[:2]}",
            at(event_time),
            poll_id,
        )
        for poll_id, event_times in enumerate(POLLS)
        for event_time in event_times
    ]
    return spark.createDataFrame(rows, schemas.POLLED_HEADLINES)


@pytest.fixture
def replay():
    """Yield a factory that replays single-file polls as a stream. Replays are cleaned up at teardown."""

    def start_replay(df, **options):
        source = stack.enter_context(replay_table(df, **options))
        [segment] = source.backlog(taken=())
        return source.stream(segment), DRAIN_OPTIONS

    with ExitStack() as stack:
        yield start_replay


class CrashingStore(Store):
    """A store that fails right after committing the third batch, before the stream can checkpoint it."""

    def _commit(self, table, *args):
        super()._commit(table, *args)
        if self.has_load(table, batch_load_id(2)):
            raise ConnectionError("process lost")


def wait_until(condition):
    deadline = time.monotonic() + 90
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def count_idle_streams(spark):
    """Count the active queries that have caught up and are waiting for the next trigger."""
    return sum(
        query.status["message"] == "Waiting for next trigger"
        for query in spark.streams.active
    )


def read_remaining_batches(source, store):
    """Drain the source and return the row counts by poll ID for each remaining micro-batch."""
    batch_counts = []

    def record_counts(batch_df, batch_id):
        batch_counts.append(dict(batch_df.groupBy("poll_id").count().collect()))

    def start_query(stream, store, options):
        return start_stream(stream, store, "batches", record_counts, options=options)

    run_streams(source, store, {"batches": start_query}, DRAIN_OPTIONS)
    return batch_counts


def test_late_row_detection_uses_window_end_and_watermark_from_two_batches_earlier(
    polled, replay, store
):
    stream, options = replay(polled, polls_per_batch=1)
    await_queries(late_rows.start_audited_window_counts(stream, store, options))
    counts_df = store.read(LIVE_TABLES.by_window).select("window_start", "count")
    assert_rows(counts_df, [(at("01:00"), 2), (at("10:00"), 1), (at("12:00"), 1)])
    assert_rows(
        store.read(late_rows.LATE_ROWS).select("ts"), [(at("01:30"),), (at("01:40"),)]
    )
    assert_rows(late_rows.build_arrival_report(store), [("wire", 4, 1, 2, 0)])


def test_late_row_audit_matches_window_counts_when_polls_arrive_incrementally(
    spark, polled, store, landing
):
    Path(landing).mkdir()
    start_query = live.with_line_parsing(late_rows.start_audited_window_counts)
    query = start_query(PollSource(spark, landing).stream(), store, WATCH_OPTIONS)
    try:
        for poll_id in range(len(POLLS)):
            with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
                write_headlines(polled.filter(col("poll_id") == poll_id), landing)
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        sum(row.count for row in collect_records(store.read(LIVE_TABLES.by_window)))
        == 3
    )
    assert_rows(late_rows.build_arrival_report(store), [("wire", 3, 1, 3, 0)])


@pytest.mark.parametrize(
    ("count", "target", "open_rows"),
    [
        (windows.closed_window_counts, LIVE_TABLES.by_window, 1),
        (windows.closed_window_keywords, windows.HOURLY_KEYWORDS, 2),
        (windows.closed_window_articles, windows.HOURLY_ARTICLES, 1),
    ],
)
def test_state_retains_only_the_open_window(
    polled, replay, store, count, target, open_rows
):
    stream, options = replay(polled, polls_per_batch=2)
    query = publish_table(count(stream), store, target, options=options)
    await_queries(query)
    assert (
        sum(state.numRowsTotal for state in query.lastProgress.stateOperators)
        == open_rows
    )


@pytest.mark.parametrize(
    ("start", "targets"),
    [
        (live.start_source_counts, [LIVE_TABLES.by_source]),
        (live.start_window_counts, [LIVE_TABLES.by_window]),
        (live.start_word_counts, [LIVE_TABLES.by_word]),
        (rankings.start_keyword_history, [rankings.KEYWORD_HISTORY]),
        (rankings.start_keyword_estimates, [rankings.KEYWORD_ESTIMATES]),
        (
            late_rows.start_audited_window_counts,
            [LIVE_TABLES.by_window, late_rows.LATE_ROWS, late_rows.ARRIVALS],
        ),
        (loaders.start_new_articles, [loaders.NEW_ARTICLES]),
        (loaders.start_landing_copy, [loaders.LANDED_HEADLINES]),
    ],
)
def test_output_after_crash_recovery_matches_uninterrupted_run(
    spark, polled, replay, store, tmp_path, start, targets
):
    stream, options = replay(polled, polls_per_batch=1)
    await_queries(start(stream, store, options=options))

    with pytest.raises(StreamingQueryException, match="process lost"):
        await_queries(
            start(stream, CrashingStore(spark, tmp_path / "resumed"), options=options)
        )
    resumed_store = Store(spark, tmp_path / "resumed")
    await_queries(start(stream, resumed_store, options=options))
    for target in targets:
        assert_rows(
            resumed_store.read(target), store.read(target).toArrow().to_pylist()
        )


def test_feed_ingest_recovers_from_crash_between_table_commits(spark, replay, store):
    docs = [
        (
            2 * poll_id + is_invalid,
            1,
            "wire",
            poll_id,
            START,
            None if is_invalid else rss(item("Storm")),
            None,
        )
        for poll_id in range(4)
        for is_invalid in (0, 1)
    ]
    stream, options = replay(
        spark.createDataFrame(docs, schemas.FEED_DOCS), polls_per_batch=1
    )
    with pytest.raises(StreamingQueryException, match="process lost"):
        await_queries(
            loaders.start_feed_ingest(
                stream, CrashingStore(spark, store.folder.path), options
            )
        )
    await_queries(loaders.start_feed_ingest(stream, store, options))
    assert_rows(
        store.read(loaders.INGESTED_ENTRIES).select("fetch_id"),
        [(0,), (2,), (4,), (6,)],
    )
    assert_rows(
        store.read(loaders.INGEST_ERRORS).select("fetch_id"), [(1,), (3,), (5,), (7,)]
    )


def test_batches_contain_complete_polls_regardless_of_file_count(spark, store):
    poll_sizes = [1, 9, 2, 2, 1, 1, 2, 2, 2, 30, 4, 3, 1]
    df = spark.createDataFrame(
        [(5 * poll, n) for poll, size in enumerate(poll_sizes) for n in range(size)]
    )
    with (
        settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}),
        replay_table(df.toDF("poll_id", "number"), polls_per_batch=3) as source,
    ):
        actual = [
            [batch[poll_id] for poll_id in sorted(batch)]
            for batch in read_remaining_batches(source, store)
        ]
    assert actual == [[1, 9, 2], [2, 1, 1], [2, 2, 2], [30, 4, 3], [1]]


def test_out_of_order_polls_and_standalone_files_are_read_exactly_once(
    spark, polled, store, landing
):
    source = PollSource(spark, landing, polls_per_batch=1)
    for poll_id in (3, 2, 1):
        write_headlines(polled.filter(col("poll_id") == poll_id), landing)
    assert read_remaining_batches(source, store) == [{1: 1}, {2: 3}, {3: 1}]
    write_headlines(polled.filter("poll_id = 0"), landing)
    Path(landing, "other-tool.json").write_text("{}")
    assert read_remaining_batches(source, store) == [{0: 2}, {None: 1}]
    assert read_remaining_batches(source, store) == []


def test_starting_a_stream_preserves_session_config(spark, polled, replay, store):
    original_conf = spark.conf.getAll
    stream, options = replay(polled)
    await_queries(live.start_source_counts(stream, store, options))
    assert spark.conf.getAll == original_conf


def test_rerun_without_new_files_does_not_modify_tables(spark, polled, store, landing):
    write_headlines(polled, landing)
    live.run_live_counts(
        PollSource(spark, landing), store, options=DRAIN_OPTIONS, snapshot_every=None
    )
    original_mtimes = [
        get_file_mtimes(store.folder.path_of(target.name)) for target in LIVE_TABLES
    ]
    live.run_live_counts(
        PollSource(spark, landing), store, options=DRAIN_OPTIONS, snapshot_every=None
    )
    assert [
        get_file_mtimes(store.folder.path_of(target.name)) for target in LIVE_TABLES
    ] == original_mtimes


def test_live_counts_process_new_files_skip_failed_snapshot_and_stop_together(
    spark, polled, store, landing, monkeypatch, caplog
):
    write_snapshot, attempts = live.write_snapshot, []

    def flaky_write(*args):
        attempts.append(args)
        if len(attempts) == 1:
            raise OSError("disk full")
        write_snapshot(*args)

    monkeypatch.setattr(live, "write_snapshot", flaky_write)
    source = PollSource(spark, landing)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live.run_live_counts,
            source,
            store,
            options=WATCH_OPTIONS,
            snapshot_every=WATCH_OPTIONS.every,
        )
        try:
            wait_until(lambda: attempts and count_idle_streams(spark) == 3)
            write_headlines(polled, landing)
            wait_until(
                lambda: collect_records(read_snapshot(store))[0].by_source
                == [{"source": "wire", "count": 7}]
            )
        finally:
            spark.streams.active[0].stop()
        future.result(timeout=90)
    assert spark.streams.active == []
    assert "Snapshot skipped" in caplog.text


def test_archive_loads_incrementally_and_supports_partition_pruning(
    spark, polled, store, landing
):
    write_headlines(polled, landing)
    loaders.archive_landing(landing, store)
    next_day_df = polled.withColumns(
        {"poll_id": lit(9), "ts": lit(parse_utc("2025-03-10T00:00:00"))}
    )
    write_headlines(next_day_df, landing)
    loaders.archive_landing(landing, store)
    daily_counts_df = store.read(loaders.ARCHIVE).groupBy("day").count()
    assert_rows(daily_counts_df, [(date(2025, 3, 9), 7), (date(2025, 3, 10), 7)])

    # Corrupt the other day's file so that the read succeeds only if its partition is pruned.
    [other_day_file] = Path(store.folder.path).rglob("day=2025-03-09/*.parquet")
    other_day_file.write_text("not Parquet")
    assert len(store.read(loaders.ARCHIVE).filter("day = '2025-03-10'").collect()) == 7


def test_stream_new_articles(spark, data_dir):
    headlines = table(data_dir, "headlines")
    batch_by_poll = assign_batch_numbers(headlines)
    rows_by_url = group_rows([row for row in headlines if row.url], "url")
    rows = collect_records(streams.stream_new_articles(spark, data_dir))
    assert sorted(row.url for row in rows) == sorted(rows_by_url)
    for row in rows:
        assert row in rows_by_url[row.url]
        assert batch_by_poll[row.poll_id] == min(
            batch_by_poll[other.poll_id] for other in rows_by_url[row.url]
        )


def test_new_articles_are_partially_aggregated_in_the_jvm_before_the_shuffle(
    polled, replay, store, capsys
):
    stream, options = replay(polled)
    query = loaders.start_new_articles(stream, store, options)
    await_queries(query)
    query.explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan.rpartition("Exchange")[2] and "Arrow" not in plan


@pytest.fixture
def split_polls(spark):
    """Yield a source of four multi-file polls, which forces a query restart for each poll."""
    with (
        settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}),
        replay_table(
            spark.createDataFrame(SIGHTINGS, schemas.POLLED_HEADLINES),
            polls_per_batch=1,
        ) as source,
    ):
        yield source


def test_query_restarted_per_batch_has_no_changelog_to_replay(split_polls, store):
    changelog_counts = []

    def start_query(stream, store, options):
        changelog_counts.append(len(list(Path(store.folder.path).rglob("*.changelog"))))
        return loaders.start_new_articles(stream, store, options)

    run_streams(
        split_polls, store, {loaders.NEW_ARTICLES.name: start_query}, DRAIN_OPTIONS
    )
    assert_rows(store.read(loaders.NEW_ARTICLES), FIRST_SIGHTINGS)
    assert changelog_counts == [0, 0, 0, 0]


def test_url_deduplication_state_survives_failure_regardless_of_checkpoint_mode(
    spark, split_polls, store
):
    query_starters = {loaders.NEW_ARTICLES.name: loaders.start_new_articles}
    first_segment, *_ = split_polls.backlog(taken=())
    await_queries(
        loaders.start_new_articles(
            split_polls.stream(first_segment), store, DRAIN_OPTIONS
        )
    )
    with pytest.raises(StreamingQueryException, match="process lost"):
        run_streams(
            split_polls,
            CrashingStore(spark, store.folder.path),
            query_starters,
            DRAIN_OPTIONS,
        )
    run_streams(split_polls, store, query_starters, DRAIN_OPTIONS)
    assert_rows(store.read(loaders.NEW_ARTICLES), FIRST_SIGHTINGS)


def test_backlog_is_drained_without_rereading_file_log_after_each_batch(
    spark, store, monkeypatch
):
    log_reads = []
    original_polls = StreamProgress.polls

    def polls_spy(progress):
        log_reads.append(original_polls(progress))
        return log_reads[-1]

    monkeypatch.setattr(StreamProgress, "polls", polls_spy)
    # Use enough batches for Spark to compact the file source log during the run.
    df = spark.range(24).select((col("id") % 12).alias("poll_id"), "id")
    with (
        settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}),
        replay_table(df, polls_per_batch=1) as source,
    ):
        assert read_remaining_batches(source, store) == [
            {poll_id: 2} for poll_id in range(12)
        ]
    assert log_reads == [[]]


def test_stopped_query_ends_the_run_but_query_ahead_of_others_does_not(
    split_polls, store
):
    queries = []

    def start_for_two_batches(stream, store, options):
        if len(queries) < 2:
            queries.append(live.start_source_counts(stream, store, options))
        return queries[-1]

    query_starters = {loaders.NEW_ARTICLES.name: loaders.start_new_articles}
    by_source = LIVE_TABLES.by_source
    run_streams(
        split_polls,
        store,
        query_starters | {by_source.name: start_for_two_batches},
        DRAIN_OPTIONS,
    )
    assert_rows(store.read(loaders.NEW_ARTICLES), FIRST_SIGHTINGS[:3])
    assert_rows(store.read(by_source), [("wire", 5), (None, 1)])

    run_streams(
        split_polls,
        store,
        query_starters | {by_source.name: live.start_source_counts},
        DRAIN_OPTIONS,
    )
    assert_rows(store.read(loaders.NEW_ARTICLES), FIRST_SIGHTINGS)
    assert_rows(store.read(by_source), [("wire", 7), (None, 1), ("post", 4)])


def test_page_calls_provider_once_per_keyword_change_across_restarts(
    spark, store, landing, tmp_path
):
    call_log_path = tmp_path / "calls"

    def send(prompt, limits):
        with call_log_path.open("a") as log:
            log.write(f"{prompt}\n")
        return 200, json.dumps([{"rain": "Rain falls."}[prompt]])

    for title_by_poll in (
        {0: "the", 1: "rain", 2: "rain"},
        {3: "rain", 4: "vote", 5: "vote"},
    ):
        rows = [
            ("wire", title, "", START, poll_id)
            for poll_id, title in title_by_poll.items()
        ]
        write_headlines(spark.createDataFrame(rows, schemas.POLLED_HEADLINES), landing)
        page = LivePage(
            store, [LiveProvider("one", send, "$[0]", tasks=1)], prompt="%s"
        )
        live.run_live_counts(
            PollSource(spark, landing, polls_per_batch=1),
            store,
            options=DRAIN_OPTIONS,
            page=page,
        )

    assert call_log_path.read_text().splitlines() == ["rain", "rain, vote"]
    origins = ["fallback", "one", "one", "one", "fallback", "fallback"]
    history_df = read_page_history(store).select("last_poll_id", "asked", "origin")
    assert_rows(
        history_df,
        [
            (poll_id, poll_id in (1, 4), origin)
            for poll_id, origin in enumerate(origins)
        ],
    )
    [latest_page] = collect_records(store.read(PAGE))
    assert latest_page.by_source == [{"source": "wire", "count": 6}]
    assert latest_page.llm_summary.startswith("Top themes: rain, vote.")


def test_live_page_summaries(spark, data_dir):
    batch_by_poll = assign_batch_numbers(table(data_dir, "landed_lines"))
    columns, landed_rows = run_sql(data_dir, recovery_sql.STREAM_LANDING_TO_TABLE)
    landed_rows = [SimpleNamespace(**dict(zip(columns, row))) for row in landed_rows]
    _, responses = run_sql(
        data_dir, f"FROM ({summaries_sql.EXTRACT_COMPLETIONS}) ORDER BY request_id"
    )
    completions = (text for _, provider, _, text in responses if provider == "primary")

    expected = []
    previous_words = []
    summary = ("fallback", "Waiting for live keyword data.")
    for last_poll_id in {
        batch_id: poll_id for poll_id, batch_id in batch_by_poll.items()
    }.values():
        counts = keyword_counts(
            data_dir, [row for row in landed_rows if row.poll_id <= last_poll_id]
        )
        words = [word for word, _ in ranking(counts)[:15]]
        if words != previous_words and (text := next(completions, None)) is not None:
            summary = (
                "primary",
                " ".join(text.split()[:80]) + "..." * (len(text.split()) > 80),
            )
        elif words != previous_words:
            top_themes = ", ".join(words[:10])
            summary = (
                "fallback",
                f"Top themes: {top_themes}. Set an API key for a full AI summary.",
            )
        expected.append((last_poll_id, words, words != previous_words, *summary))
        previous_words = words

    pages_df = streams.live_page_summaries(spark, data_dir)
    assert_rows(pages_df.drop("total_headlines"), expected)
    totals = [
        0,
        *(row.total_headlines for row in pages_df.orderBy("last_poll_id").collect()),
    ]
    assert totals == sorted(totals) and totals[-1] == len(landed_rows)
