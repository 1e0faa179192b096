"""Extract, count and rank headline keywords."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    octet_length,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
)

from masthead.functions.evaluation import prevent_inlining
from masthead.functions.text import normalize_text, split_words
from masthead.functions.times import HOUR, shift_timestamp, window_start
from masthead.operators.groups import collect_by_frequency, null_safe_join, top_k

TOP_WORDS_LIMIT = 15
DISPLAY_WORDS_LIMIT = 10
RELATED_WORDS = 10

# Pair generation is split across tasks for titles with more keywords than this.
_WORDS_PER_CHUNK = 64

# Common English words that are never keywords.
STOP_WORDS = tuple("""
    a after all also an and are as at be been before but by can could did do does during for from
    get had has have he her here his how in into is it its just more my new no not now of on one or
    our over said say says she should since so than that the their then there they this to two use
    was we were what when where which while who will with would you your
    """.split())


@dataclass(frozen=True)
class KeywordRule:
    """Extracts keywords from normalised titles by filtering out short words and stop words."""

    stop_words: Sequence[str] = STOP_WORDS
    min_length: int = 3

    def accepts(self, word: Column) -> Column:
        """Return whether a normalised word is a keyword."""
        return (octet_length(word) >= self.min_length) & ~word.isin(
            list(self.stop_words)
        )

    def keywords(self, title: Column) -> Column:
        """Return a title's keywords in order, including duplicates, or null for a null title."""
        return F.filter(split_words(normalize_text(title)), self.accepts)

    def explode(self, headlines: DataFrame) -> DataFrame:
        """Return one row per keyword occurrence, replacing ``title`` with ``word``."""
        word = F.explode(split_words(normalize_text(col("title"))))
        return (
            headlines.withColumn("word", word)
            .drop("title")
            .filter(self.accepts(col("word")))
        )


DEFAULT_RULE = KeywordRule()


def explode_keywords(
    headlines: DataFrame, rule: KeywordRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per keyword occurrence, with ``word`` and its ``position`` among the title's keywords."""
    return headlines.select(
        "*", posexplode(rule.keywords(col("title"))).alias("position", "word")
    )


def count_titles(headlines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each non-null title, returning ``(*by, title, sightings)``.

    Each poll refetches the same articles, so most titles have many duplicates. Deduplicating shuffles
    the titles, which is only worthwhile for iterative workloads such as clustering.
    """
    with_title = headlines.filter(col("title").isNotNull())
    return with_title.groupBy(*by, "title").agg(count("*").alias("sightings"))


def count_title_words(
    title_counts: DataFrame, rule: KeywordRule = DEFAULT_RULE, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, word, count)``, weighting each title by its ``sightings``."""
    return (
        rule.explode(title_counts)
        .groupBy(*by, "word")
        .agg(F.sum("sightings").alias("count"))
    )


def count_by_word(
    headlines: DataFrame, rule: KeywordRule = DEFAULT_RULE, by: Sequence[str] = ()
) -> DataFrame:
    """Count all keyword occurrences in a batch or streaming DataFrame, returning ``(*by, word, count)``.

    Titles are tokenised map-side, so only partial counts are shuffled.
    """
    return rule.explode(headlines).groupBy(*by, "word").count()


def get_related_words(
    headlines: DataFrame, rule: KeywordRule = DEFAULT_RULE, k: int = RELATED_WORDS
) -> DataFrame:
    """Return each keyword's top ``k`` co-occurring keywords as ``(word, rank, related, together, share)``.

    ``together`` counts the rows whose title contains both words, and ``share`` is their fraction of the rows
    containing ``word``. Pairs far outnumber titles, so identical keyword sets are aggregated before pairing.
    """
    keywords = sort_array(array_distinct(rule.keywords(col("title"))))
    keyword_sets = headlines.select(prevent_inlining(keywords).alias("words")).filter(
        size("words") > 0
    )
    chunk_start = F.explode(sequence(lit(1), size("words"), lit(_WORDS_PER_CHUNK)))
    chunks = (
        keyword_sets.withColumn("first", chunk_start).groupBy("words", "first").count()
    )
    pairs = (
        chunks.withColumn(
            "word", F.explode(F.slice("words", col("first"), _WORDS_PER_CHUNK))
        )
        .select("word", F.explode("words").alias("related"), "count")
        .groupBy("word", "related")
        .agg(F.sum("count").alias("together"))
    )

    # A word's self-pair holds the number of rows containing that word, and is sorted first.
    rank_window = Window.partitionBy("word").orderBy(
        expr("related != word"), desc("together"), "related"
    )
    top_pairs = pairs.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k + 1
    )
    share = col("together") / F.max("together").over(Window.partitionBy("word"))
    rank = (col("place") - 1).alias("rank")
    return top_pairs.select(
        "word", rank, "related", "together", share.alias("share")
    ).filter("rank > 0")


def top_words(
    word_counts: DataFrame, k: int = TOP_WORDS_LIMIT, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent words, overall or per group, with ``rank``. Ties are broken alphabetically."""
    return top_k(word_counts, "word", k, by)


def build_keyword_table(
    word_counts: DataFrame,
    k: int = TOP_WORDS_LIMIT,
    display_limit: int = DISPLAY_WORDS_LIMIT,
) -> DataFrame:
    """Return the top words as ``(rank, keyword, mentions, shown)``, flagging those displayed on the dashboard."""
    return top_words(word_counts, k).select(
        "rank",
        col("word").alias("keyword"),
        col("count").alias("mentions"),
        (col("rank") <= display_limit).alias("shown"),
    )


def collect_top_keywords(
    word_counts: DataFrame, k: int = TOP_WORDS_LIMIT, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the top words into ``keywords`` and ``counts`` arrays, with one row overall or per group."""
    return (
        top_words(word_counts, k, by)
        .groupBy(*by)
        .agg(
            collect_by_frequency("word", col("word")).alias("keywords"),
            collect_by_frequency("word", col("count")).alias("counts"),
        )
    )


def with_keyword_lists(
    groups: DataFrame,
    word_counts: DataFrame,
    by: Sequence[str],
    k: int = TOP_WORDS_LIMIT,
) -> DataFrame:
    """Add the :func:`collect_top_keywords` arrays to each group; both are empty if it has no keywords."""
    joined = null_safe_join(
        groups, collect_top_keywords(word_counts, k, by), by, "left"
    )
    return joined.withColumns(
        {name: coalesce(name, array()) for name in ("keywords", "counts")}
    )


def build_top_word_timeline(
    headlines: DataFrame, rule: KeywordRule = DEFAULT_RULE, k: int = TOP_WORDS_LIMIT
) -> DataFrame:
    """Return the hourly ``count`` and hour-over-hour ``change`` for the overall top ``k`` words.

    Rows with a null ``ts`` count towards a word's ``rank`` but are excluded from the hourly counts.
    """
    hour = col("window_start")
    windowed = headlines.withColumn("window_start", window_start(col("ts")))
    hourly_counts = count_by_word(windowed, rule, by=["window_start"])
    totals = hourly_counts.groupBy("word").agg(F.sum("count").alias("count"))
    top_word_ranks = top_words(totals, k).select("word", "rank")

    word_window = Window.partitionBy("word").orderBy(hour)
    is_consecutive_hour = lag(hour).over(word_window) == shift_timestamp(hour, -HOUR)
    previous_count = when(
        is_consecutive_hour, lag("count").over(word_window)
    ).otherwise(0)
    return (
        hourly_counts.join(broadcast(top_word_ranks), "word")
        .select(
            "word",
            hour,
            "rank",
            "count",
            (col("count") - previous_count).alias("change"),
        )
        .filter(hour.isNotNull())
    )
