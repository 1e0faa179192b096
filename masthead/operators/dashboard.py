"""Dashboard KPIs and panels, built from source, window and keyword counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from masthead.functions.times import format_snapshot_time
from masthead.operators.counts import (
    count_by_source,
    count_by_window,
    rank_sources,
    timeline,
)
from masthead.operators.keywords import (
    DEFAULT_RULE,
    DISPLAY_WORDS_LIMIT,
    KeywordRule,
    count_by_word,
    collect_top_keywords,
    top_words,
)
from masthead.operators.summaries import PROMPT, REPORT_STYLE, generate_summaries
from masthead.runtime import materialize
from masthead.sources.providers import Provider

# KPI column names and their labels, in display order.
KPI_LABELS = {
    "total_headlines": "Total Headlines",
    "active_sources": "Active Sources",
    "time_windows": "Time Windows",
    "unique_keywords": "Unique Keywords",
}
PANEL_STYLE = replace(
    REPORT_STYLE, without_keywords="Waiting for keyword data to arrive."
)


class Counts(NamedTuple):
    """Headline counts by source and by window, and occurrence counts by keyword."""

    by_source: DataFrame
    by_window: DataFrame
    by_word: DataFrame


def count_headlines(headlines: DataFrame, rule: KeywordRule = DEFAULT_RULE) -> Counts:
    """Compute source, window and keyword counts for a batch DataFrame, including late rows."""
    return Counts(
        count_by_source(headlines),
        count_by_window(headlines),
        count_by_word(headlines, rule),
    )


def union_counts(counts: Counts) -> DataFrame:
    """Union the three aggregates into one ``(view_name, item, count)`` DataFrame."""
    views = [
        counts.by_source.select(lit("by_source"), "source", "count"),
        counts.by_window.select(
            lit("by_window"), format_snapshot_time(col("window_start")), "count"
        ),
        counts.by_word.select(lit("top_words"), "word", "count"),
    ]
    return reduce(DataFrame.union, views).toDF("view_name", "item", "count")


def compute_overview_kpis(counts: Counts) -> DataFrame:
    """Return a single row with the four KPIs (0 for empty input) and an ``is_empty`` flag."""
    one = lit(1)
    kpi_inputs = [
        counts.by_source.select(
            col("count").alias("total_headlines"), one.alias("active_sources")
        ),
        counts.by_window.select(one.alias("time_windows")),
        counts.by_word.select(one.alias("unique_keywords")),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), kpi_inputs
    )
    kpis = combined.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in KPI_LABELS)
    )
    return kpis.withColumn("is_empty", col("total_headlines") == 0)


def build_dashboard_report(
    counts: Counts, providers: Sequence[Provider] = (), prompt: str = PROMPT
) -> DataFrame:
    """Build the dashboard as ``(panel, position, label, value)`` rows with 1-based positions.

    The panels are "kpi", "sources", "timeline", "keywords" and "summary". The summary covers the top 15
    words and comes from the first provider that responds, falling back to a template.
    """
    kpi_structs = [
        struct(
            lit(position).alias("position"),
            lit(label).alias("label"),
            col(name).alias("value"),
        )
        for position, (name, label) in enumerate(KPI_LABELS.items(), start=1)
    ]
    kpis = compute_overview_kpis(counts).select(inline(array(*kpi_structs)))
    summary = generate_summaries(
        collect_top_keywords(counts.by_word), providers, PANEL_STYLE, prompt=prompt
    )
    if providers:
        summary = materialize(summary)
    panels = [
        _build_panel("kpi", kpis, "position", "label", "value"),
        _build_panel(
            "sources", rank_sources(counts.by_source), "rank", "source", "count"
        ),
        _build_panel(
            "timeline", timeline(counts.by_window), "position", "label", "count"
        ),
        _build_panel(
            "keywords",
            top_words(counts.by_word, DISPLAY_WORDS_LIMIT),
            "rank",
            "word",
            "count",
        ),
        _build_panel("summary", summary, lit(1), "summary", lit(None)),
    ]
    return reduce(DataFrame.union, panels)


def _build_panel(
    name: str,
    df: DataFrame,
    position: Column | str,
    label: Column | str,
    value: Column | str,
) -> DataFrame:
    return df.select(lit(name), position, label, value).toDF(
        "panel", "position", "label", "value"
    )
