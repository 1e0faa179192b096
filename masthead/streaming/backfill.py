"""End-to-end backfill from fetched documents to the landing directory, live counts, snapshot and summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from masthead.jobs.ingest import Ingester
from masthead.jobs.snapshots import read_snapshot
from masthead.operators.keywords import DEFAULT_RULE, KeywordRule
from masthead.operators.snapshots import summarize_snapshots, with_page_metrics
from masthead.operators.summaries import PROMPT
from masthead.sources.providers import Provider
from masthead.sources.store import Store
from masthead.streaming.admission import PollSource
from masthead.streaming.live import run_live_counts
from masthead.streaming.replay import replay_options


def backfill(
    feed_docs: DataFrame,
    landing: str,
    store: Store,
    rule: KeywordRule = DEFAULT_RULE,
    providers: Sequence[Provider] = (),
    prompt: str = PROMPT,
    **ingest_options: int | bool,
) -> DataFrame:
    """Ingest new polls from ``feed_docs``, stream them through the live counts and publish a snapshot.

    Each call ends by publishing every hourly window that its polls close. A later call resumes from the
    first unread poll, again in batches of ten, and drops late rows for windows that were already closed.

    ``ingest_options`` are passed to :class:`Ingester`. Returns one row with the snapshot's key metrics,
    its keywords and their summary.
    """
    spark = feed_docs.sparkSession
    Ingester(spark, landing, **ingest_options).ingest(feed_docs)
    source = PollSource(spark, landing)
    run_live_counts(source, store, rule, replay_options(source))

    metrics = summarize_snapshots(
        with_page_metrics(read_snapshot(store)), providers, prompt
    )
    return metrics.withColumnRenamed("llm_summary", "summary").select(
        "total_headlines",
        "active_sources",
        "time_windows",
        "windowed_headlines",
        "keywords",
        "summary",
    )
