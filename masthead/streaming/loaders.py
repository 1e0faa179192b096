"""Streams that append rows to durable tables, exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from masthead import schemas
from masthead.functions.times import utc_date
from masthead.jobs.quarantine import QUARANTINE, quarantine_lines
from masthead.operators.articles import linked
from masthead.operators.entries import (
    entries_to_headlines,
    explode_entries,
    feed_errors,
    parse_documents,
)
from masthead.operators.topics import TopicModel
from masthead.runtime import cached
from masthead.sources.landing import parse_headlines, stream_lines
from masthead.sources.store import Load, Store, Table, batch_load_id
from masthead.streaming.runner import (
    CONTINUOUS,
    DRAIN,
    StreamOptions,
    publish_table,
    start_stream,
    await_queries,
)

LANDED_HEADLINES = Table("landed_headlines", f"poll_id bigint, {schemas.HEADLINE}")
ARCHIVE = Table(
    "headline_archive", f"{schemas.POLLED_HEADLINES}, day date", partition_by=("day",)
)
INGESTED_ENTRIES = Table(
    "ingested_entries", f"fetch_id bigint, pos int, {schemas.HEADLINE}"
)
INGEST_ERRORS = Table(
    "ingest_errors",
    "fetch_id bigint, feed_id bigint, source string, poll_id bigint, stage string, error string",
)
NEW_ARTICLES = Table(
    "new_articles",
    "url string, source string, title string, ts timestamp, poll_id bigint",
)
TOPIC_LABELS = Table(
    "topic_labels", "poll_id bigint, source string, title string, cluster int"
)


def start_landing_copy(
    headlines: DataFrame, store: Store, options: StreamOptions = CONTINUOUS
) -> StreamingQuery:
    """Append a stream of landed headlines to ``landed_headlines``."""
    return publish_table(headlines, store, LANDED_HEADLINES, options=options)


def archive_landing(landing_path: str, store: Store) -> None:
    """Compact the files landed since the last call into ``headline_archive``, partitioned by UTC date.

    Rows without a timestamp go to the null partition. Small partitions are written as one file and
    large ones are split into several.
    """
    headlines = parse_headlines(stream_lines(store.spark, landing_path))
    headlines_with_day = headlines.withColumn("day", utc_date(col("ts")))
    await_queries(
        publish_table(
            headlines_with_day,
            store,
            ARCHIVE,
            options=DRAIN,
            prepare=lambda df: df.hint("rebalance", "day"),
        )
    )


def validate_landing(landing_path: str, store: Store) -> None:
    """Split the lines landed since the last call into ``valid_headlines`` and ``quarantine``."""

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_lines(store, Load(batch_load_id(batch_id), batch_df))

    lines = stream_lines(store.spark, landing_path)
    await_queries(
        start_stream(lines, store, QUARANTINE.name, validate_batch, options=DRAIN)
    )


def start_feed_ingest(
    feed_docs: DataFrame, store: Store, options: StreamOptions = CONTINUOUS
) -> StreamingQuery:
    """Parse each streamed feed document once and append to ``ingested_entries`` and ``ingest_errors``."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as documents:
            store.add(
                INGESTED_ENTRIES,
                entries_to_headlines(explode_entries(documents)),
                batch_load_id(batch_id),
            )
            store.add(INGEST_ERRORS, feed_errors(documents), batch_load_id(batch_id))

    return start_stream(
        parse_documents(feed_docs),
        store,
        INGESTED_ENTRIES.name,
        ingest_batch,
        options=options,
    )


def start_new_articles(
    headlines: DataFrame, store: Store, options: StreamOptions = CONTINUOUS
) -> StreamingQuery:
    """Deduplicate by URL, appending each first occurrence to ``new_articles``. State is one row per URL.

    Unlike ``dropDuplicates``, an aggregation combines the rows of a hot URL before the shuffle.
    ``current_timestamp`` is constant within a micro-batch, so a URL is new if its first-seen and
    last-seen timestamps are equal.
    """
    occurrences = linked(headlines).withColumn("seen_at", current_timestamp())
    articles = occurrences.groupBy("url").agg(
        F.min(struct("seen_at", "poll_id", "source", "title", "ts")).alias("first"),
        F.max("seen_at").alias("last_seen_at"),
    )

    def filter_new_articles(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(col("first.seen_at") == col("last_seen_at")).select(
            "url", "first.*"
        )

    return publish_table(
        articles, store, NEW_ARTICLES, "update", options, filter_new_articles
    )


def start_topic_labels(
    headlines: DataFrame,
    store: Store,
    model_path: str,
    options: StreamOptions = CONTINUOUS,
) -> StreamingQuery:
    """Label a stream with a saved topic model and append the rows that have a title to ``topic_labels``."""
    model = TopicModel.load(store.spark, model_path)
    return publish_table(model.label(headlines), store, TOPIC_LABELS, options=options)
