"""Auditing of rows that the live hourly count drops as late or has not yet emitted.

Spark drops late rows silently. The audited count passes every input row through the same query as the
hourly aggregation and checks it against the watermark that Spark recorded for that micro-batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from masthead import schemas
from masthead.functions.times import HOUR, window_start
from masthead.jobs.counts import LIVE_TABLES
from masthead.operators.counts import ALLOWED_LATENESS
from masthead.runtime import cached
from masthead.sources.store import Store, Table, batch_load_id
from masthead.streaming.progress import StreamProgress
from masthead.streaming.runner import (
    CONTINUOUS,
    StreamOptions,
    consume_batch,
    start_stream,
)
from masthead.streaming.windows import closed_window_counts, is_late


def _merge_arrival_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("source", "window_start", "late").agg(
        F.sum("count").alias("count")
    )


LATE_ROWS = Table("late_rows", schemas.POLLED_HEADLINES)
ARRIVALS = Table(
    "arrivals",
    "source string, window_start timestamp, late boolean, count bigint",
    _merge_arrival_counts,
)


def start_audited_window_counts(
    stream: DataFrame,
    store: Store,
    options: StreamOptions = CONTINUOUS,
    size: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Maintain ``by_window``, write dropped rows to ``late_rows`` and count all rows in ``arrivals``.

    This query replaces the unaudited hourly count. An existing store cannot switch between the two.
    """
    window_table = LIVE_TABLES.by_window
    progress = StreamProgress(store, window_table.name)

    def audit_batch(batch_df: DataFrame, batch_id: int) -> None:
        late = is_late(col("ts"), progress.late_before(batch_id), size)
        load_id = batch_load_id(batch_id)
        window_col = window_start(col("ts"), size).alias("window_start")
        with cached(batch_df):
            input_rows = batch_df.filter(isnull("count"))
            if not store.add(
                window_table, batch_df.filter(isnotnull("count")), load_id
            ):
                consume_batch(batch_df)
            store.add(
                ARRIVALS,
                input_rows.groupBy("source", window_col, late.alias("late")).count(),
                load_id,
            )
            store.add(LATE_ROWS, input_rows.filter(late), load_id)
        store.prune(window_table)
        store.prune(ARRIVALS)

    counts_and_rows = closed_window_counts(stream, size, lateness).unionByName(
        stream, allowMissingColumns=True
    )
    return start_stream(
        counts_and_rows, store, window_table.name, audit_batch, options=options
    )


def build_arrival_report(store: Store) -> DataFrame:
    """Count rows per source by status: ``counted`` (published), ``pending``, ``late`` and ``untimed``."""
    published_windows = store.read(LIVE_TABLES.by_window).select(
        "window_start", "window_end"
    )
    late = col("late")
    has_timestamp = isnotnull("window_start")
    is_closed = isnotnull("window_end")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        store.read(ARRIVALS)
        .join(published_windows, "window_start", "left")
        .groupBy("source")
        .agg(
            count_where(~late & is_closed).alias("counted"),
            count_where(~late & has_timestamp & ~is_closed).alias("pending"),
            count_where(late).alias("late"),
            count_where(~has_timestamp).alias("untimed"),
        )
    )
