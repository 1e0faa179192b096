"""Read, overwrite and incrementally update the count tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masthead.operators.dashboard import Counts, count_headlines
from masthead.operators.groups import frequency_order
from masthead.operators.keywords import (
    DEFAULT_RULE,
    TOP_WORDS_LIMIT,
    KeywordRule,
    top_words,
)
from masthead.runtime import run_concurrently
from masthead.sources.store import MAX_PARTS, Load, Store, Table

_SOURCE_COUNTS_SCHEMA = "source string, count bigint"
_WINDOW_COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, count bigint"
_WORD_COUNTS_SCHEMA = "word string, count bigint"


class CountTables(NamedTuple):
    """The tables backing the three fields of :class:`Counts`."""

    by_source: Table
    by_window: Table
    by_word: Table


def _aggregate_by_key(agg_fn: Callable[[str], Column], counts: DataFrame) -> DataFrame:
    key_columns = [name for name in counts.columns if name != "count"]
    return counts.groupBy(key_columns).agg(agg_fn("count").alias("count"))


# Streams write running totals, so the maximum count per key is the latest. Each hourly window is
# written only once, so merging that table just compacts small files.
LIVE_TABLES = CountTables(
    Table("by_source", _SOURCE_COUNTS_SCHEMA, partial(_aggregate_by_key, F.max)),
    Table("by_window", _WINDOW_COUNTS_SCHEMA, lambda df: df),
    Table("top_words", _WORD_COUNTS_SCHEMA, partial(_aggregate_by_key, F.max)),
)

# Scheduled loads write incremental counts, which are summed per key.
MERGED_TABLES = CountTables(
    Table("merged_by_source", _SOURCE_COUNTS_SCHEMA, partial(_aggregate_by_key, F.sum)),
    Table("merged_by_window", _WINDOW_COUNTS_SCHEMA, partial(_aggregate_by_key, F.sum)),
    Table("merged_top_words", _WORD_COUNTS_SCHEMA, partial(_aggregate_by_key, F.sum)),
)


def read_counts(store: Store, tables: CountTables = LIVE_TABLES) -> Counts:
    """Read the current state of the three count tables. Unpublished tables are read as empty."""
    return Counts(*map(store.read, tables))


def read_live_top_k(store: Store, k: int = TOP_WORDS_LIMIT) -> Counts:
    """Read the live counts with only the top ``k`` words, without shuffling the full vocabulary.

    Each word has a bounded number of stored running totals and the largest is the latest, so the
    highest-count rows are guaranteed to include the latest totals of the top ``k`` words.
    """
    unmerged_counts = store.read_unmerged(LIVE_TABLES.by_word)
    candidates = unmerged_counts.orderBy(frequency_order("word")).limit(
        k * (MAX_PARTS + 1)
    )
    top_k_words = top_words(LIVE_TABLES.by_word.merge(candidates), k).drop("rank")
    return Counts(
        store.read(LIVE_TABLES.by_source),
        store.read(LIVE_TABLES.by_window),
        top_k_words,
    )


def publish_counts(store: Store, counts: Counts) -> None:
    """Overwrite ``by_source``, ``by_window`` and ``top_words`` with batch-computed counts."""
    table_counts = zip(LIVE_TABLES, counts, strict=True)
    run_concurrently(
        store.spark, [partial(store.replace, table, df) for table, df in table_counts]
    )


def merge_counts(store: Store, load: Load, rule: KeywordRule = DEFAULT_RULE) -> None:
    """Add a load's headline counts to the merged tables. Late rows update earlier hourly windows.

    The merge is idempotent: each table tracks applied loads independently, so replaying a load only
    updates the tables that an interrupted merge missed.
    """
    table_counts = zip(MERGED_TABLES, count_headlines(load.rows, rule), strict=True)
    run_concurrently(
        store.spark,
        [partial(store.add, table, df, load.load_id) for table, df in table_counts],
    )
