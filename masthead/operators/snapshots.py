"""Build and parse snapshots, which store all of a dashboard page's data in one nested record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    current_timestamp,
    first,
    inline,
    lit,
    max_by,
    size,
    struct,
    substring,
    transform,
    when,
)

from masthead import schemas
from masthead.functions.evaluation import prevent_inlining
from masthead.functions.json_text import parse_json_object
from masthead.functions.text import drop_null_items
from masthead.functions.times import clock_time
from masthead.operators.dashboard import Counts, union_counts
from masthead.operators.groups import collect_by_frequency, collect_ordered_list
from masthead.operators.keywords import DISPLAY_WORDS_LIMIT, TOP_WORDS_LIMIT, top_words
from masthead.operators.summaries import PAGE_STYLE, PROMPT, generate_summaries
from masthead.sources.providers import Provider

# Maps each snapshot section to the key field of its items.
SECTIONS = {"by_source": "source", "by_window": "window_start", "top_words": "word"}

# Placeholder values served until the first snapshot is available.
PLACEHOLDER_TIME = "waiting..."
PLACEHOLDER_SUMMARY = "Waiting for data."


def build_snapshot(counts: Counts, k: int = TOP_WORDS_LIMIT) -> DataFrame:
    """Aggregate the counts into a single snapshot row with its update time.

    The row holds all sources and the top ``k`` words ordered by count, and all windows in time order.
    Its size is independent of the number of headlines and the vocabulary size.
    """

    def build_item(section: str) -> Column:
        return struct(col("item").alias(SECTIONS[section]), "count")

    def in_section(section: str) -> Column:
        return col("view_name") == section

    return union_counts(counts._replace(by_word=top_words(counts.by_word, k))).agg(
        collect_by_frequency(
            "item", build_item("by_source"), where=in_section("by_source")
        ).alias("by_source"),
        collect_ordered_list(
            build_item("by_window"), col("item"), where=in_section("by_window")
        ).alias("by_window"),
        collect_by_frequency(
            "item", build_item("top_words"), where=in_section("top_words")
        ).alias("top_words"),
        clock_time(current_timestamp()).alias("updated_at"),
    )


def get_snapshot_or_placeholder(snapshot: DataFrame) -> DataFrame:
    """Return the single row of ``snapshot``, or a placeholder with empty sections if there is none."""
    return snapshot.agg(
        *(coalesce(first(name), array()).alias(name) for name in SECTIONS),
        coalesce(first("updated_at"), lit(PLACEHOLDER_TIME)).alias("updated_at"),
    )


def parse_snapshots(snapshot_files: DataFrame) -> DataFrame:
    """Replace the JSON ``body`` with its parsed sections, ``updated_at`` and a ``readable`` flag.

    Only a complete JSON object is readable. Sections are never null: they default to empty arrays
    when missing or when the body is unreadable.
    """
    snapshot = col("snapshot")
    fields = {
        "readable": snapshot.isNotNull(),
        **{name: coalesce(snapshot[name], array()) for name in SECTIONS},
        "updated_at": snapshot["updated_at"],
    }
    parsed = prevent_inlining(parse_json_object(col("body"), schemas.SNAPSHOT))
    return (
        snapshot_files.withColumn("snapshot", parsed)
        .withColumns(fields)
        .drop("body", "snapshot")
    )


def explode_snapshot_sections(snapshots: DataFrame) -> DataFrame:
    """Explode sections into rows of ``section``, zero-based ``position``, ``item`` and ``count``."""

    def normalize_items(section: str) -> Column:
        return transform(
            section,
            lambda item, position: struct(
                lit(section).alias("section"),
                position.alias("position"),
                item[SECTIONS[section]].alias("item"),
                item["count"].alias("count"),
            ),
        )

    return snapshots.select("*", inline(concat(*map(normalize_items, SECTIONS)))).drop(
        *SECTIONS
    )


def with_page_metrics(snapshots: DataFrame) -> DataFrame:
    """Add the dashboard page's metrics, hour labels and displayed keywords to each snapshot."""

    def sum_counts(section: str) -> Column:
        counts = array_compact(f"{section}.count")
        return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)

    def format_hour_label(window_start: Column) -> Column:
        return coalesce(substring(window_start, 12, 5), lit(""))

    return snapshots.withColumns(
        {
            "total_headlines": sum_counts("by_source"),
            "windowed_headlines": sum_counts("by_window"),
            "active_sources": size("by_source").cast("bigint"),
            "time_windows": size("by_window").cast("bigint"),
            "keyword_count": size("top_words").cast("bigint"),
            "hour_labels": transform("by_window.window_start", format_hour_label),
            "shown_keywords": F.slice("top_words.word", 1, DISPLAY_WORDS_LIMIT),
        }
    )


def summarize_snapshots(
    snapshots: DataFrame, providers: Sequence[Provider] = (), prompt: str = PROMPT
) -> DataFrame:
    """Summarize each snapshot, adding ``keywords``, ``llm_summary``, ``origin`` and ``failed_calls``."""
    requests = snapshots.withColumn("keywords", drop_null_items(col("top_words.word")))
    summarized = generate_summaries(requests, providers, PAGE_STYLE, prompt=prompt)
    return summarized.withColumnRenamed("summary", "llm_summary")


def page_payload(
    snapshot: DataFrame, providers: Sequence[Provider] = (), prompt: str = PROMPT
) -> DataFrame:
    """Add ``llm_summary`` to a snapshot or placeholder row."""
    summary = when(
        col("updated_at") == PLACEHOLDER_TIME, PLACEHOLDER_SUMMARY
    ).otherwise(col("llm_summary"))
    summarized = summarize_snapshots(snapshot, providers, prompt)
    return summarized.select(*snapshot.columns, summary.alias("llm_summary"))


def board_payloads(
    snapshots: DataFrame, providers: Sequence[Provider] = (), prompt: str = PROMPT
) -> DataFrame:
    """Return the latest readable snapshot per ``board`` with its summary, or a placeholder.

    Expects parsed snapshots. Providers are called only for the snapshots that are returned.
    """
    content = struct("snapshot_id", "request_id", *SECTIONS, "updated_at")
    sort_key = when(col("readable"), struct("written_at", "snapshot_id"))
    latest = snapshots.groupBy("board").agg(max_by(content, sort_key).alias("newest"))

    is_placeholder = col("snapshot_id").isNull()
    return summarize_snapshots(
        latest.select("board", "newest.*"), providers, prompt
    ).select(
        "board",
        "snapshot_id",
        *(coalesce(name, array()).alias(name) for name in SECTIONS),
        when(is_placeholder, PLACEHOLDER_TIME)
        .otherwise(col("updated_at"))
        .alias("updated_at"),
        when(is_placeholder, PLACEHOLDER_SUMMARY)
        .otherwise(col("llm_summary"))
        .alias("llm_summary"),
    )
