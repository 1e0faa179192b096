"""Recovery scenarios: interrupt an incremental job or redeliver a load, then return its output.

Each result must match that of an uninterrupted run. Running the scenarios on a new cluster verifies
that its file system provides the guarantees the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from masthead.jobs import articles
from masthead.jobs.counts import MERGED_TABLES, merge_counts, read_counts
from masthead.jobs.ingest import Ingester
from masthead.jobs.summaries import (
    LIST_SUMMARIES,
    split_into_daily_loads,
    summarize_new_lists,
)
from masthead.operators.articles import article_url
from masthead.operators.dashboard import union_counts
from masthead.plans.inputs import load_keyword_rule, restore_landing
from masthead.runtime import new_work_folder
from masthead.sources.dataset import read_table
from masthead.sources.polls import (
    split_in_half,
    filter_by_poll_range,
    collect_poll_ids,
    split_into_loads,
)
from masthead.sources.providers import recorded_providers
from masthead.sources.store import Store
from masthead.streaming import loaders
from masthead.streaming.admission import run_streams
from masthead.streaming.live import with_line_parsing, run_live_counts
from masthead.streaming.replay import replay_lines, replay_options


def ingest_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an ingest halfway, restart it twice, and return landing stats per poll and source.

    Simulates the worst-case failure: a poll has been written but not yet logged as complete.
    """
    feed_docs = read_table(spark, data_dir, "feed_docs")
    landing_dir = new_work_folder(spark, "landing")
    first_half_ids, _ = split_in_half(collect_poll_ids(feed_docs))
    interrupted_ingester = Ingester(spark, landing_dir)
    interrupted_ingester.ingest(filter_by_poll_range(feed_docs, first_half_ids[:-1]))
    interrupted_ingester.land(filter_by_poll_range(feed_docs, first_half_ids[-1:]))

    Ingester(spark, landing_dir).ingest(feed_docs)
    rerun_ingester = Ingester(spark, landing_dir)
    rerun_ingester.ingest(feed_docs)
    return _aggregate_headlines(
        rerun_ingester.headlines(),
        ["poll_id", "source"],
        count_distinct(article_url()).alias("urls"),
    )


def live_counts_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live counts after two runs that each process half of the polls as one micro-batch."""
    lines = read_table(spark, data_dir, "landed_lines")
    rule = load_keyword_rule(spark, data_dir)
    landing_dir = new_work_folder(spark, "landing")
    store_path = new_work_folder(spark, "live")
    for poll_ids in split_in_half(collect_poll_ids(lines)):
        source = replay_lines(
            filter_by_poll_range(lines, poll_ids), landing_dir, max(len(poll_ids), 1)
        )
        run_live_counts(
            source,
            Store(spark, store_path),
            rule,
            replay_options(source),
            snapshot_every=None,
        )
    return union_counts(read_counts(Store(spark, store_path)))


def stream_landing_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a landing folder into a table, restarting the stream halfway, and return the table."""
    lines = read_table(spark, data_dir, "landed_lines")
    landing_dir = new_work_folder(spark, "landing")
    store_path = new_work_folder(spark, "landing-copy")
    starters = {
        loaders.LANDED_HEADLINES.name: with_line_parsing(loaders.start_landing_copy)
    }
    for poll_ids in split_in_half(collect_poll_ids(lines)):
        source = replay_lines(filter_by_poll_range(lines, poll_ids), landing_dir)
        run_streams(source, Store(spark, store_path), starters, replay_options(source))
    Store(spark, store_path).register(loaders.LANDED_HEADLINES)
    return spark.table(loaders.LANDED_HEADLINES.name)


def archive_landing_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landing folder twice and return daily stats for the archive."""
    landing = restore_landing(spark, data_dir)
    store = Store.scratch(spark, "archive")
    loaders.archive_landing(landing, store)
    loaders.archive_landing(landing, store)
    return _aggregate_headlines(
        store.read(loaders.ARCHIVE), ["day"], count_distinct("source").alias("sources")
    )


def merge_count_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge counts in loads of ten polls, redeliver the last load, and return the merged counts."""
    store = Store.scratch(spark, "merged-counts")
    rule = load_keyword_rule(spark, data_dir)
    loads = split_into_loads(read_table(spark, data_dir, "headlines"))
    for load in loads + loads[-1:]:
        merge_counts(store, load, rule)
    return union_counts(read_counts(store, MERGED_TABLES))


def upsert_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert articles in loads of ten polls, then redeliver the first load and return the table."""
    store = Store.scratch(spark, "articles")
    loads = split_into_loads(read_table(spark, data_dir, "headlines"))
    for load in loads + loads[:1]:
        articles.upsert_articles(store, load)
    return store.read(articles.ARTICLES)


def store_summaries_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process daily loads, redeliver the last one, and return one summary per distinct keyword list."""
    store = Store.scratch(spark, "summaries")
    providers = recorded_providers(read_table(spark, data_dir, "provider_replies"))
    loads = split_into_daily_loads(read_table(spark, data_dir, "keyword_lists"))
    for load in loads + loads[-1:]:
        summarize_new_lists(store, load, providers)
    return store.read(LIST_SUMMARIES).drop("failed_calls")


def _aggregate_headlines(
    headlines: DataFrame, by: list[str], distinct_count: Column
) -> DataFrame:
    return headlines.groupBy(by).agg(
        count("*").alias("count"),
        distinct_count,
        F.min("ts").alias("oldest_ts"),
        F.max("ts").alias("newest_ts"),
    )
