"""Polling metrics: entry counts per poll, outages per feed and freshness per source."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    row_number,
    shiftright,
    unix_seconds,
    when,
)

from masthead.functions.evaluation import prevent_inlining
from masthead.functions.times import parse_publish_time
from masthead.operators.counts import ALLOWED_LATENESS
from masthead.operators.entries import MAX_ENTRIES_PER_FETCH, compute_fetch_outcomes
from masthead.operators.groups import null_safe_join

# Maximum number of distinct fetch IDs or ages in a single window partition.
FETCH_BLOCK_SIZE = 1 << 16
AGE_BLOCK_SIZE = 1 << 16


def compute_poll_stats(
    documents: DataFrame, limit: int = MAX_ENTRIES_PER_FETCH
) -> DataFrame:
    """Aggregate parsed documents into fetch, failure and entry outcome counts per poll."""
    return (
        compute_fetch_outcomes(documents, limit)
        .groupBy("poll_id")
        .agg(
            count("*").alias("fetches"),
            count("stage").alias("failed"),
            *(
                F.sum(name).alias(name)
                for name in ("entries", "over_limit", "blank", "accepted")
            ),
        )
    )


def compute_feed_health(feeds: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute fetch and failure counts, longest and current outage, and last success per registered feed.

    An outage is a run of consecutive failed fetches. Runs are measured within blocks of each poll's
    fetches and then merged across blocks, so a feed with many fetches is never sorted in a single task.
    """
    feed_window = Window.partitionBy("feed_id").orderBy("poll_id", "block")
    preceding_window = feed_window.rowsBetween(Window.unboundedPreceding, -1)

    # Number each feed's fetches from 1; an outage is the gap between consecutive successful fetches.
    offset = coalesce(F.sum("fetches").over(preceding_window), lit(0))
    blocks = _summarize_fetch_blocks(documents).withColumns(
        {name: offset + col(name) for name in ("first_good", "last_good")}
    )
    gap_before = (
        col("first_good")
        - coalesce(F.max("last_good").over(preceding_window), lit(0))
        - 1
    )
    current_outage = F.sum("fetches") - coalesce(F.max("last_good"), lit(0))
    feed_stats = (
        blocks.withColumn("gap_before", gap_before)
        .groupBy("feed_id")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.sum("failures").alias("failures"),
            greatest(F.max("gap_before"), F.max("gap_inside"), current_outage).alias(
                "longest_outage"
            ),
            current_outage.alias("current_outage"),
            F.max("last_good_at").alias("last_good_at"),
        )
    )
    metric_cols = ["fetches", "failures", "longest_outage", "current_outage"]
    return (
        feeds.select("feed_id", "source")
        .join(feed_stats, "feed_id", "left")
        .fillna(0, metric_cols)
    )


def _summarize_fetch_blocks(documents: DataFrame) -> DataFrame:
    """Find the first and last success positions and the longest outage in each block of a feed's fetches."""
    group_keys = ["feed_id", "poll_id", "block"]
    block_window = Window.partitionBy(group_keys).orderBy("fetch_id")
    is_success = col("stage").isNull()
    success_position = when(is_success, col("number"))
    return (
        documents.withColumn("block", _block_start(col("fetch_id"), FETCH_BLOCK_SIZE))
        .withColumn("number", row_number().over(block_window))
        .withColumn(
            "gap",
            col("number")
            - coalesce(F.max(success_position).over(block_window), lit(0)),
        )
        .groupBy(group_keys)
        .agg(
            count("*").alias("fetches"),
            count("stage").alias("failures"),
            F.min(success_position).alias("first_good"),
            F.max(success_position).alias("last_good"),
            F.max("gap").alias("gap_inside"),
            F.max(when(is_success, col("fetched_at"))).alias("last_good_at"),
        )
    )


def source_freshness(
    entries: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute undated, future and delayed entry counts and the median and maximum age per source.

    Age is the number of seconds from publication to fetch. The median is the exact lower median. It is
    computed from a histogram by locating first its block and then the age within that block, which avoids
    collecting or sorting all of a source's entries together.
    """
    age_seconds = unix_seconds("fetched_at") - unix_seconds(
        parse_publish_time(col("published"))
    )
    age = col("age")
    histogram = (
        entries.select("source", prevent_inlining(age_seconds).alias("age"))
        .groupBy("source", age)
        .count()
    )
    histogram = histogram.withColumn("block", _block_start(age, AGE_BLOCK_SIZE))

    cumulative_count = F.sum("count").over(Window.partitionBy("source").orderBy(age))
    summary_cols = ["source", "entries", "undated", "future", "delayed"]
    return (
        null_safe_join(
            _find_median_blocks(histogram, lateness), histogram, ["source", "block"]
        )
        .withColumn("reached", cumulative_count >= col("depth"))
        .groupBy(*summary_cols, "max_age")
        .agg(F.min(when(col("reached"), age)).alias("median_age"))
        .select(*summary_cols, "median_age", "max_age")
    )


def _find_median_blocks(histogram: DataFrame, lateness: timedelta) -> DataFrame:
    """Return each source's totals, the ``block`` containing its median and the median's rank in it (``depth``)."""
    age = col("age")

    def count_entries_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    blocks = histogram.groupBy("source", "block").agg(
        count_entries_where(age.isNotNull()).alias("dated"),
        count_entries_where(age.isNull()).alias("undated"),
        count_entries_where(age < 0).alias("future"),
        count_entries_where(age > int(lateness.total_seconds())).alias("delayed"),
        F.max(age).alias("max_age"),
    )

    # The median is in the last block where its rank relative to the block start is still positive.
    source_window = Window.partitionBy("source")
    median_rank = shiftright(F.sum("dated").over(source_window) + 1, 1)
    rank_in_block = (
        median_rank - F.sum("dated").over(source_window.orderBy("block")) + col("dated")
    )
    return (
        blocks.withColumn("depth", rank_in_block)
        .groupBy("source")
        .agg(
            F.sum(col("dated") + col("undated")).alias("entries"),
            *(F.sum(name).alias(name) for name in ("undated", "future", "delayed")),
            F.max("max_age").alias("max_age"),
            F.max(when(col("depth") > 0, col("block"))).alias("block"),
            F.min(when(col("depth") > 0, col("depth"))).alias("depth"),
        )
    )


def _block_start(value: Column, block_size: int) -> Column:
    return value - pmod(value, block_size)
