"""Queries that replay recorded polls through a stream, ten per micro-batch, and return its output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from masthead.jobs.counts import LIVE_TABLES, read_counts
from masthead.jobs.ingest import Ingester
from masthead.jobs.snapshots import read_snapshot
from masthead.operators.dashboard import build_dashboard_report, union_counts
from masthead.operators.features import Corpus
from masthead.operators.groups import with_row_number
from masthead.operators.topics import TopicModel
from masthead.plans.inputs import read_all_feed_docs, load_keyword_rule, load_term_rule
from masthead.runtime import new_work_folder
from masthead.schemas import HEADLINE_COLUMNS
from masthead.sources.dataset import read_table
from masthead.sources.polls import split_in_half, filter_by_poll_range, collect_poll_ids
from masthead.sources.providers import (
    CONTENT_TEXT_PATH,
    PRIMARY,
    RecordedProvider,
    deduplicate_replies,
)
from masthead.sources.store import Store, Table
from masthead.streaming import late_rows, live, loaders, rankings, windows
from masthead.streaming.admission import PollSource, StreamStarter, run_streams
from masthead.streaming.backfill import backfill
from masthead.streaming.page import LivePage, read_page_history
from masthead.streaming.replay import replay_lines, replay_options, replay_table


def live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the three live count tables after processing the whole landing folder."""
    store = _count_landed_lines(
        Store.scratch(spark, "live"), data_dir, snapshot_every=None
    )
    return union_counts(read_counts(store))


def live_dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all dashboard panels from the live tables, whose hourly counts cover only closed windows."""
    store = _count_landed_lines(
        Store.scratch(spark, "live"), data_dir, snapshot_every=None
    )
    return build_dashboard_report(read_counts(store))


def live_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last snapshot published while the live count streams process the landing folder."""
    return read_snapshot(_count_landed_lines(Store.scratch(spark, "live"), data_dir))


def live_page_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live page after each micro-batch, refreshing its summary when the keywords change.

    The n-th provider call returns the primary provider's n-th recorded reply.
    """
    replies = read_table(spark, data_dir, "provider_replies").filter(
        col("provider") == PRIMARY
    )
    numbered_replies = with_row_number(
        deduplicate_replies(replies), [col("request_id")], "turn"
    )
    provider = RecordedProvider(
        PRIMARY,
        numbered_replies.withColumn("request_id", col("turn")),
        CONTENT_TEXT_PATH,
    )
    store = Store.scratch(spark, "live")
    _count_landed_lines(store, data_dir, page=LivePage(store, [provider]))
    return read_page_history(store).drop("batch_id", "request_id", "failed_calls")


def clamped_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live hourly counts for all fetched documents, with event times capped at the fetch time."""
    source = PollSource(spark, new_work_folder(spark, "landing"))
    store = Store.scratch(spark, "live")
    Ingester(spark, source.path, clamp=True).ingest(read_all_feed_docs(spark, data_dir))
    starters = {
        LIVE_TABLES.by_window.name: live.with_line_parsing(
            live.start_window_counts, "ts"
        )
    }
    run_streams(source, store, starters, replay_options(source))
    return store.read(LIVE_TABLES.by_window)


def feeds_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest, live count and snapshot stages end to end, and return KPIs and a summary."""
    return backfill(
        read_table(spark, data_dir, "feed_docs"),
        new_work_folder(spark, "landing"),
        Store.scratch(spark, "live"),
        load_keyword_rule(spark, data_dir),
    )


def stream_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of headline records per source."""
    return _replay_and_read(
        _read_headlines(spark, data_dir, "source"),
        live.start_source_counts,
        LIVE_TABLES.by_source,
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headline records per closed hourly window, dropping late rows with a two-hour watermark."""
    return _replay_and_read(
        _read_headlines(spark, data_dir, "ts"),
        live.start_window_counts,
        LIVE_TABLES.by_window,
    )


def stream_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of each keyword."""
    start = partial(live.start_word_counts, rule=load_keyword_rule(spark, data_dir))
    return _replay_and_read(
        _read_headlines(spark, data_dir, "title"), start, LIVE_TABLES.by_word
    )


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly aggregation's counted, pending, late and null-timestamp rows per source."""
    headlines = _read_headlines(spark, data_dir, *HEADLINE_COLUMNS)
    start = late_rows.start_audited_window_counts
    return late_rows.build_arrival_report(
        _replay(headlines, start, LIVE_TABLES.by_window)
    )


def stream_hourly_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords per closed hourly window using bounded state."""
    start = partial(
        windows.start_hourly_keywords, rule=load_keyword_rule(spark, data_dir)
    )
    return _replay_and_read(
        _read_headlines(spark, data_dir, "title", "ts"), start, windows.HOURLY_KEYWORDS
    )


def stream_hourly_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct articles per closed hourly window."""
    headlines = _read_headlines(spark, data_dir, "url", "ts")
    return _replay_and_read(
        headlines, windows.start_hourly_articles, windows.HOURLY_ARTICLES
    )


def stream_top_keyword_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 keywords as of each micro-batch."""
    start = partial(
        rankings.start_keyword_history, rule=load_keyword_rule(spark, data_dir)
    )
    return _replay_and_read(
        _read_headlines(spark, data_dir, "title"), start, rankings.KEYWORD_HISTORY
    )


def stream_approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 15 keywords using fixed-size state."""
    start = partial(
        rankings.start_keyword_estimates, rule=load_keyword_rule(spark, data_dir)
    )
    return _replay_and_read(
        _read_headlines(spark, data_dir, "title"), start, rankings.KEYWORD_ESTIMATES
    )


def stream_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles, keeping the first occurrence of each."""
    headlines = _read_headlines(spark, data_dir, *HEADLINE_COLUMNS)
    return _replay_and_read(headlines, loaders.start_new_articles, loaders.NEW_ARTICLES)


def stream_ingest_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries written by a streaming ingest of the fetched documents."""
    feed_docs = read_table(spark, data_dir, "feed_docs")
    return _replay_and_read(
        feed_docs, loaders.start_feed_ingest, loaders.INGESTED_ENTRIES
    )


def stream_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the first half of the polls, then label all headlines in a stream."""
    headlines = _read_headlines(spark, data_dir, "source", "title")
    model_path = new_work_folder(spark, "topic-model")
    training_poll_ids, _ = split_in_half(collect_poll_ids(headlines))
    corpus = Corpus.of(
        filter_by_poll_range(headlines, training_poll_ids),
        load_term_rule(spark, data_dir),
    )
    TopicModel.fit(corpus).save(spark, model_path)
    start = partial(loaders.start_topic_labels, model_path=model_path)
    return _replay_and_read(headlines, start, loaders.TOPIC_LABELS)


def _read_headlines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "headlines").select("poll_id", *columns)


def _replay_and_read(rows: DataFrame, start: StreamStarter, table: Table) -> DataFrame:
    """Replay ``rows`` through a stream and return its output table."""
    return _replay(rows, start, table).read(table)


def _replay(rows: DataFrame, start: StreamStarter, table: Table) -> Store:
    store = Store.scratch(rows.sparkSession, "stream")
    with replay_table(rows) as source:
        run_streams(source, store, {table.name: start}, replay_options(source))
    return store


def _count_landed_lines(
    store: Store, data_dir: str, **publish_options: object
) -> Store:
    spark = store.spark
    source = replay_lines(
        read_table(spark, data_dir, "landed_lines"), new_work_folder(spark, "landing")
    )
    live.run_live_counts(
        source,
        store,
        load_keyword_rule(spark, data_dir),
        replay_options(source),
        **publish_options,
    )
    return store
