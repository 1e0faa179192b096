"""Aggregate headline sightings into articles. An article is keyed by a non-null, non-empty URL."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from masthead.operators.keywords import DEFAULT_RULE, KeywordRule, count_titles
from masthead.runtime import tune_session

# A split's distinct strings take several times its compressed size, and Spark's default split is 128 MB.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "32m"}

# A block of 64 consecutive polls fits in one bigint bitmask.
_BLOCK_BITS = 6
_BLOCK_POLLS = 1 << _BLOCK_BITS

# Number of salt buckets: the titles of one URL and block are spread over at most this many tasks.
_TITLE_SHARDS = 256

# Exceeds the difference in microseconds between any two timestamps on the same side of the Unix epoch.
_POLL_STEP = Decimal(10**19)

# Sentinel for a null poll id. Like null, it sorts before every bigint.
_NO_POLL = Decimal(-(2**63) - 1)


def article_url() -> Column:
    """Return the article key: the row's URL, or null if it is null or empty."""
    return when(col("url") != "", col("url"))


def linked(headlines: DataFrame) -> DataFrame:
    """Filter to sightings with a non-null, non-empty URL."""
    return headlines.filter(col("url") != "")


def get_latest_articles(headlines: DataFrame) -> DataFrame:
    """Return each article's latest source, title and timestamp, with its sighting count and poll range.

    Aggregating strings requires a sort, so sightings with identical strings are hash-aggregated first.
    Task memory then scales with distinct strings rather than row count, even when every sighting has a
    different timestamp, as with undated entries.

    When files are ordered by poll, nearly all strings a task reads are distinct. This function therefore
    lowers the split size for the rest of the session, unless one is already configured, so that larger
    tables produce more tasks rather than larger ones.
    """
    tune_session(headlines.sparkSession, _SMALL_SPLITS)
    before_1970 = (unix_micros("ts") < 0).alias("before_1970")
    sightings = linked(headlines).withColumn("recency", _recency_key())
    versions = sightings.groupBy("url", "source", "title", before_1970).agg(
        max_by("ts", "recency").alias("ts"),
        count("*").alias("sightings"),
        F.min("poll_id").alias("first_poll_id"),
        F.max("poll_id").alias("last_poll_id"),
    )
    return merge_articles(versions)


def _recency_key() -> Column:
    """Pack ``(poll_id, ts)`` into a numeric sort key which, unlike a struct, supports hash aggregation.

    The ordering is only valid if the timestamps are all before 1970, all from 1970 on, or all null.
    """
    poll_id = coalesce(col("poll_id").cast("decimal(19, 0)"), lit(_NO_POLL))
    return poll_id * lit(_POLL_STEP) + coalesce(unix_micros("ts"), lit(0))


def merge_articles(articles: DataFrame, *totals: str) -> DataFrame:
    """Merge records into one row per article, also summing the columns named in ``totals``.

    The latest record is chosen by poll id, with ties broken by timestamp, title and source, so the
    result is deterministic regardless of row order.
    """
    merged = articles.groupBy("url").agg(
        F.max(struct("last_poll_id", "ts", "title", "source")).alias("latest"),
        F.min("first_poll_id").alias("first_poll_id"),
        *(F.sum(name).alias(name) for name in ("sightings", *totals)),
    )
    return merged.select(
        "url",
        "latest.source",
        "latest.title",
        "latest.ts",
        "sightings",
        "first_poll_id",
        "latest.last_poll_id",
        *totals,
    )


def count_articles_by_source(headlines: DataFrame) -> DataFrame:
    """Count sightings, distinct articles and distinct titles per source."""
    sightings, url = col("sightings"), col("url")
    versions = headlines.groupBy("source", article_url().alias("url"), "title").count()
    counts = versions.groupBy("source").agg(
        F.sum("count").alias("sightings"),
        F.sum(when(url.isNull(), col("count")).otherwise(0)).alias("unlinked"),
        count_distinct(url).alias("articles"),
        count_distinct("title").alias("titles"),
    )
    per_article = try_divide(sightings - col("unlinked"), col("articles"))
    return counts.withColumn("sightings_per_article", per_article)


def count_article_keywords(
    headlines: DataFrame, rule: KeywordRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``(word, count, articles)`` using each article's latest title, so each article counts once."""
    titles = count_titles(get_latest_articles(headlines))
    titles = titles.select("sightings", rule.keywords(col("title")).alias("words"))

    # Explode a title's words followed by its distinct words to get term and document frequency in one pass.
    occurrences = titles.select(
        "sightings",
        array_size("words").alias("length"),
        posexplode(concat("words", array_distinct("words"))).alias("place", "word"),
    )
    is_occurrence = col("place") < col("length")
    return occurrences.groupBy("word").agg(
        F.sum(when(is_occurrence, col("sightings"))).alias("count"),
        F.sum(when(~is_occurrence, col("sightings"))).alias("articles"),
    )


def title_revisions(headlines: DataFrame) -> DataFrame:
    """Return one row per title change between successive polls of an article.

    If an article has several titles in one poll, the lexicographic maximum is used. Its history is
    therefore bounded by the number of polls, regardless of how many feeds include it.
    """
    history_window = Window.partitionBy("url").orderBy("poll_id")
    return (
        _find_title_run_starts(headlines)
        .withColumn("old_title", lag("title").over(history_window))
        .filter(col("old_title") != col("title"))
        .withColumn("revision", row_number().over(history_window))
        .select(
            "url", "revision", "poll_id", "old_title", col("title").alias("new_title")
        )
    )


def _find_title_run_starts(headlines: DataFrame) -> DataFrame:
    """Return ``(url, poll_id, title)`` for the start of each run of consecutive polls with the same title.

    Gaps and block boundaries end a run. A title's polls are aggregated into a bitmask, so the title is
    shuffled and sorted once per block rather than once per poll.
    """
    sightings = linked(headlines).filter(col("title").isNotNull())
    block = shiftright("poll_id", _BLOCK_BITS).alias("block")
    bit_index = coalesce(pmod("poll_id", lit(_BLOCK_POLLS)).cast("int"), lit(0))
    poll_bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    masks = sightings.groupBy("url", block, "title").agg(
        bit_or(poll_bit).alias("polls")
    )

    # Two stages, the first salted by title hash, so that no single task sorts all titles of a skewed URL.
    max_titles = _keep_max_title_per_poll(
        _keep_max_title_per_poll(masks, pmod(xxhash64("title"), lit(_TITLE_SHARDS)))
    )
    run_starts = col("polls").bitwiseAND(bitwise_not(shiftleft("polls", 1)))
    exploded = max_titles.withColumns(
        {"starts": run_starts, "place": explode(lit(list(range(_BLOCK_POLLS))))}
    )
    poll_id = (shiftleft("block", _BLOCK_BITS) + col("place")).alias("poll_id")
    return exploded.filter(bit_get("starts", "place") == 1).select(
        "url", poll_id, "title"
    )


def _keep_max_title_per_poll(
    titles: DataFrame, *extra_partition_cols: Column
) -> DataFrame:
    """Clear each title's ``polls`` bits where the article has a greater title, dropping rows with none left."""
    title_window = Window.partitionBy("url", "block", *extra_partition_cols).orderBy(
        desc("title")
    )
    preceding_polls = bit_or("polls").over(
        title_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_polls = col("polls").bitwiseAND(
        bitwise_not(coalesce(preceding_polls, lit(0)))
    )
    return titles.withColumn("polls", remaining_polls).filter(col("polls") != 0)
