"""Feed queries: polling, parsing, cleaning and data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from masthead.jobs.ingest import Ingester
from masthead.operators import entries, feed_reports
from masthead.operators.salvage import recover_entries
from masthead.plans.inputs import read_all_feed_docs
from masthead.runtime import new_work_folder
from masthead.schemas import HEADLINE_COLUMNS
from masthead.sources.dataset import read_table
from masthead.sources.fetchers import RecordedFetcher

_ENTRY_COLUMNS = ("fetch_id", "pos", "source", "poll_id", "title", "link", "published")


def poll_registered_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the registered feeds once using recorded documents and return each feed's outcome."""
    fetcher = RecordedFetcher(read_table(spark, data_dir, "feed_docs"))
    ingester = Ingester(spark, new_work_folder(spark, "landing"))
    return ingester.poll(read_table(spark, data_dir, "feeds"), fetcher)


def ingest_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the documents from all polls into a landing directory and return the headlines."""
    ingester = Ingester(spark, new_work_folder(spark, "landing"))
    ingester.ingest(read_table(spark, data_dir, "feed_docs"))
    return ingester.headlines()


def lenient_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return headlines, also accepting malformed documents, RSS 1.0 and nonstandard dates."""
    ingester = Ingester(spark, new_work_folder(spark, "landing"), lenient=True)
    ingester.ingest(read_all_feed_docs(spark, data_dir))
    return ingester.headlines()


def parse_feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries from parseable RSS or Atom documents, with their positions."""
    return entries.explode_entries(_read_parsed_documents(spark, data_dir)).select(
        *_ENTRY_COLUMNS
    )


def recover_broken_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover entries from failed fetches and malformed documents."""
    recovered = recover_entries(read_table(spark, data_dir, "feed_docs"))
    return recovered.select(*_ENTRY_COLUMNS, "complete")


def resolve_entry_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entry's event time and flag whether it comes from a valid publish date."""
    timestamped = entries.with_event_times(read_table(spark, data_dir, "feed_entries"))
    return timestamped.select(
        "feed_id", "poll_id", "pos", "dated", "ts", "ts_text", "ts_clamped"
    )


def clean_feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert parsed feed entries to cleaned headline records."""
    headlines = entries.entries_to_headlines(
        read_table(spark, data_dir, "feed_entries")
    )
    return headlines.select("poll_id", *HEADLINE_COLUMNS)


def feed_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches that failed or contained no parseable feed."""
    return entries.feed_errors(
        entries.validate_documents(read_table(spark, data_dir, "feed_docs"))
    )


def poll_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted records per poll, with a breakdown of the dropped entries."""
    return feed_reports.compute_poll_stats(_read_parsed_documents(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures and outages per registered feed to identify inactive or unavailable feeds."""
    fetches = entries.validate_documents(read_table(spark, data_dir, "feed_docs"))
    return feed_reports.compute_feed_health(
        read_table(spark, data_dir, "feeds"), fetches
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's undated, future-dated and stale entries, which distort the hourly counts."""
    return feed_reports.source_freshness(read_table(spark, data_dir, "feed_entries"))


def _read_parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.parse_documents(read_table(spark, data_dir, "feed_docs"))
