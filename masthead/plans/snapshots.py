"""Queries that publish, parse and serve dashboard snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from masthead.jobs.snapshots import (
    BOARD_PAYLOADS,
    read_snapshot,
    serve_boards,
    write_snapshot,
)
from masthead.operators import snapshots
from masthead.operators.counts import count_closed_windows
from masthead.operators.dashboard import count_headlines
from masthead.plans.inputs import load_keyword_rule
from masthead.sources.dataset import read_table
from masthead.sources.providers import Provider, recorded_providers
from masthead.sources.store import Store


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot of the counts over all headlines and read it back."""
    headlines = read_table(spark, data_dir, "headlines")
    counts = count_headlines(headlines, load_keyword_rule(spark, data_dir))
    store = Store.scratch(spark, "snapshot")
    write_snapshot(store, counts._replace(by_window=count_closed_windows(headlines)))
    return read_snapshot(store)


def read_snapshot_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the counts from all stored snapshots into one table."""
    items = snapshots.explode_snapshot_sections(_read_snapshots(spark, data_dir))
    return items.select("snapshot_id", "section", "position", "board", "item", "count")


def snapshot_page_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard page metrics for each stored snapshot."""
    return snapshots.with_page_metrics(_read_snapshots(spark, data_dir)).select(
        "snapshot_id",
        "readable",
        "total_headlines",
        "active_sources",
        "time_windows",
        "keyword_count",
        "hour_labels",
        "shown_keywords",
    )


def summarize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each valid snapshot's top words using the primary provider or a fallback template."""
    valid_snapshots = _read_snapshots(spark, data_dir).filter("readable")
    summaries = snapshots.summarize_snapshots(
        valid_snapshots, [_primary_provider(spark, data_dir)]
    )
    return summaries.select("snapshot_id", "keywords", "origin", "llm_summary")


def serve_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each board's payload: its latest valid snapshot, or a placeholder."""
    store = Store.scratch(spark, "boards")
    serve_boards(
        store,
        read_table(spark, data_dir, "snapshot_files"),
        [_primary_provider(spark, data_dir)],
    )
    return store.read(BOARD_PAYLOADS)


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.parse_snapshots(read_table(spark, data_dir, "snapshot_files"))


def _primary_provider(spark: SparkSession, data_dir: str) -> Provider:
    return recorded_providers(read_table(spark, data_dir, "provider_replies"))[0]
