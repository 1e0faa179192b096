"""Streaming counts per event-time window. Each window is emitted once and then evicted from state.

All sources share one watermark: the maximum event time seen minus the allowed lateness. A window is
emitted when the watermark reaches its end. Rows that arrive for it after that are dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, unix_millis, window
from pyspark.sql.streaming import StreamingQuery

from masthead.functions.times import (
    HOUR,
    format_interval,
    shift_timestamp,
    window_start,
)
from masthead.operators.articles import linked
from masthead.operators.counts import ALLOWED_LATENESS
from masthead.operators.keywords import DEFAULT_RULE, KeywordRule
from masthead.sources.store import Store, Table
from masthead.streaming.runner import CONTINUOUS, StreamOptions, publish_table

HOURLY_KEYWORDS = Table(
    "hourly_keywords", "window_start timestamp, word string, count bigint"
)
HOURLY_ARTICLES = Table("hourly_articles", "window_start timestamp, articles bigint")

# Spark's watermark starts at the Unix epoch, so the pre-1970 dates that some feeds send would be dropped
# even in the first batch. To avoid this, event times are shifted about 2,000 years forward for windowing.
_EVENT_TIME_OFFSET = timedelta(days=730_485)


def closed_window_counts(
    stream: DataFrame, size: timedelta = HOUR, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count headlines per closed window as ``(window_start, window_end, count)``."""
    return _flatten_window(
        _with_event_time_window(stream, size, lateness).groupBy("window").count(), size
    )


def closed_window_keywords(
    stream: DataFrame,
    rule: KeywordRule = DEFAULT_RULE,
    size: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count keywords per closed window as ``(window_start, window_end, word, count)``.

    State holds only the words in open windows.
    """
    words = rule.explode(_with_event_time_window(stream, size, lateness))
    return _flatten_window(words.groupBy("window", "word").count(), size)


def closed_window_articles(
    stream: DataFrame, size: timedelta = HOUR, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the exact distinct URL count per closed window as ``(window_start, window_end, articles)``."""
    # Unlike dropDuplicates, an aggregation combines the rows of a hot URL before the shuffle.
    articles = (
        _with_event_time_window(linked(stream), size, lateness)
        .groupBy("window", "url")
        .count()
    )
    return _flatten_window(
        articles.groupBy("window").agg(count("*").alias("articles")), size
    )


def is_late(ts: Column, watermark_millis: int, size: timedelta = HOUR) -> Column:
    """Return whether this module's windowed counts drop a row as late, given their checkpointed watermark."""
    shifted_end = shift_timestamp(window_start(ts, size), size + _aligned_offset(size))
    return coalesce(unix_millis(shifted_end) <= watermark_millis, lit(False))


def start_hourly_keywords(
    stream: DataFrame,
    store: Store,
    rule: KeywordRule = DEFAULT_RULE,
    options: StreamOptions = CONTINUOUS,
) -> StreamingQuery:
    """Append each hourly window's keyword counts to ``hourly_keywords`` once the window closes."""
    return publish_table(
        closed_window_keywords(stream, rule), store, HOURLY_KEYWORDS, options=options
    )


def start_hourly_articles(
    stream: DataFrame, store: Store, options: StreamOptions = CONTINUOUS
) -> StreamingQuery:
    """Append each hourly window's article count to ``hourly_articles`` once the window closes."""
    return publish_table(
        closed_window_articles(stream), store, HOURLY_ARTICLES, options=options
    )


def _with_event_time_window(
    stream: DataFrame, size: timedelta, lateness: timedelta
) -> DataFrame:
    return (
        stream.withColumn(
            "event_time", shift_timestamp(col("ts"), _aligned_offset(size))
        )
        .withWatermark("event_time", format_interval(lateness))
        .withColumn("window", window("event_time", format_interval(size)))
    )


def _flatten_window(counts: DataFrame, size: timedelta) -> DataFrame:
    start, end = (
        shift_timestamp(col(f"window.{bound}"), -_aligned_offset(size)).alias(
            f"window_{bound}"
        )
        for bound in ("start", "end")
    )
    return counts.select(start, end, "*").drop("window")


def _aligned_offset(size: timedelta) -> timedelta:
    """Round the event-time offset down to a multiple of ``size`` so windows stay aligned to the epoch."""
    return _EVENT_TIME_OFFSET // size * size
