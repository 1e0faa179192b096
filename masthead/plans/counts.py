"""Queries for headline counts by source, hour and keyword, and the dashboard built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from masthead.jobs.counts import publish_counts, read_counts
from masthead.operators import counts, dashboard, keywords
from masthead.plans.inputs import load_keyword_rule
from masthead.sources.dataset import read_table
from masthead.sources.store import Store


def rank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sources by headline count."""
    return counts.rank_sources(
        counts.count_by_source(read_table(spark, data_dir, "headlines"))
    )


def hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headlines per hourly event-time window, with a label and position for each window."""
    return counts.timeline(
        counts.count_by_window(read_table(spark, data_dir, "headlines"))
    )


def source_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headlines per source and hour, with each source's share of the hourly total."""
    return counts.compute_source_shares(read_table(spark, data_dir, "headlines"))


def headline_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per keyword occurrence, with its headline's source, URL and timestamp."""
    headlines = read_table(spark, data_dir, "headlines")
    occurrences = keywords.explode_keywords(
        headlines, load_keyword_rule(spark, data_dir)
    )
    return occurrences.select("source", "url", "ts", "position", "word")


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each keyword."""
    headlines = read_table(spark, data_dir, "headlines")
    return keywords.count_by_word(headlines, load_keyword_rule(spark, data_dir))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 keywords, flagging the ten shown on the dashboard."""
    return keywords.build_keyword_table(keyword_counts(spark, data_dir))


def related_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's top ten co-occurring headline keywords, to identify its storylines."""
    return keywords.get_related_words(
        read_table(spark, data_dir, "headlines"), load_keyword_rule(spark, data_dir)
    )


def hourly_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords for each hour."""
    group_cols = ["window_start"]
    headlines = counts.with_window(read_table(spark, data_dir, "headlines"))
    word_counts = keywords.count_by_word(
        headlines, load_keyword_rule(spark, data_dir), group_cols
    )
    return keywords.top_words(
        word_counts, keywords.DISPLAY_WORDS_LIMIT, group_cols
    ).select(*group_cols, "rank", "word", "count")


def top_keyword_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts for the top 15 keywords, with the hour-over-hour change."""
    headlines = read_table(spark, data_dir, "headlines")
    return keywords.build_top_word_timeline(
        headlines, load_keyword_rule(spark, data_dir)
    )


def source_keyword_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each source's top keywords into an ordered list for summarization."""
    group_cols = ["source"]
    headlines = read_table(spark, data_dir, "headlines")
    word_counts = keywords.count_by_word(
        headlines, load_keyword_rule(spark, data_dir), group_cols
    )
    return keywords.with_keyword_lists(
        headlines.select(group_cols).distinct(), word_counts, group_cols
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total headlines, active sources, time windows and unique keywords."""
    return dashboard.compute_overview_kpis(_compute_counts(spark, data_dir))


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three count tables and build every dashboard panel from them."""
    store = Store.scratch(spark, "dashboard")
    publish_counts(store, _compute_counts(spark, data_dir))
    return dashboard.build_dashboard_report(read_counts(store))


def _compute_counts(spark: SparkSession, data_dir: str) -> dashboard.Counts:
    headlines = read_table(spark, data_dir, "headlines")
    return dashboard.count_headlines(headlines, load_keyword_rule(spark, data_dir))
