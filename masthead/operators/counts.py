"""Headline counts by source and event-time window. Rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col

from masthead.functions.times import (
    HOUR,
    hour_label,
    shift_timestamp,
    utc_date,
    window_start,
)
from masthead.operators.groups import frequency_order, with_row_number

# How long after a window ends, in event time, late rows are still accepted.
ALLOWED_LATENESS = timedelta(hours=2)


def count_by_source(headlines: DataFrame) -> DataFrame:
    """Return ``(source, count)`` for a batch or streaming DataFrame. Null sources form their own group."""
    return headlines.groupBy("source").count()


def with_window(headlines: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    """Add the ``window_start`` of each row's tumbling window, dropping rows with a null ``ts``."""
    timestamped = headlines.filter(col("ts").isNotNull())
    return timestamped.withColumn("window_start", window_start(col("ts"), window_size))


def with_day(headlines: DataFrame) -> DataFrame:
    """Add the UTC date as ``day``, dropping rows with a null ``ts``."""
    return headlines.filter(col("ts").isNotNull()).withColumn(
        "day", utc_date(col("ts"))
    )


def count_by_window(
    headlines: DataFrame, window_size: timedelta = HOUR, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(window_start, window_end, *by, count)`` for each non-empty window, including late rows."""
    counts = with_window(headlines, window_size).groupBy("window_start", *by).count()
    window_end = shift_timestamp(col("window_start"), window_size).alias("window_end")
    return counts.select("window_start", window_end, *by, "count")


def count_closed_windows(
    headlines: DataFrame,
    window_size: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Like :func:`count_by_window`, but keep only windows ending at least ``lateness`` before the latest ``ts``."""
    max_ts = headlines.agg(F.max("ts")).scalar()
    return count_by_window(headlines, window_size).filter(
        shift_timestamp(col("window_end"), lateness) <= max_ts
    )


def rank_sources(source_counts: DataFrame) -> DataFrame:
    """Add a unique, 1-based ``rank`` to each source."""
    return with_row_number(source_counts, frequency_order("source"), "rank")


def timeline(window_counts: DataFrame) -> DataFrame:
    """Add each window's hour ``label`` and 1-based chronological ``position``."""
    labelled = window_counts.withColumn("label", hour_label(col("window_start")))
    return with_row_number(labelled, [asc("window_start")], "position")


def compute_source_shares(
    headlines: DataFrame, window_size: timedelta = HOUR
) -> DataFrame:
    """Return each source's fraction of the rows in each window as ``(window_start, source, count, share)``."""
    counts = count_by_window(headlines, window_size, by=["source"])
    totals = counts.groupBy("window_start").agg(F.sum("count").alias("total"))
    share = (col("count") / col("total")).alias("share")
    return counts.join(totals, "window_start").select(
        "window_start", "source", "count", share
    )
