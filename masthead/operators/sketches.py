"""Sketch-based approximate counts with memory usage independent of vocabulary size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    year,
)

from masthead.operators.articles import article_url
from masthead.operators.counts import with_day
from masthead.operators.groups import null_safe_join
from masthead.operators.keywords import (
    DEFAULT_RULE,
    TOP_WORDS_LIMIT,
    KeywordRule,
    top_words,
)

# A frequent-items sketch of this size has a maximum error of 0.022% of the total count.
TRACKED_WORDS = 10_000
SKETCHES_PER_MERGE = 512
VOCABULARY_SHARDS = 64

# A HyperLogLog sketch of 2^14 registers takes at most 16 KiB and has a standard error of 0.8%.
HLL_PRECISION = 14


def sketch_frequent_words(
    headlines: DataFrame,
    rule: KeywordRule = DEFAULT_RULE,
    k: int = TOP_WORDS_LIMIT,
    max_tracked: int = TRACKED_WORDS,
    shards: int = VOCABULARY_SHARDS,
) -> DataFrame:
    """Estimate the top ``k`` words in each of ``shards`` hash shards, for batch or streaming input.

    Each shard has one frequent-items sketch, so merging is distributed across tasks. A sketch returns
    no items if no word is frequent enough, so each shard also keeps one ``example``: a word that is
    known to occur, and is infrequent unless the sketch also returns it.
    """
    words = rule.explode(headlines).withColumn("shard", pmod(xxhash64("word"), shards))
    sketch = call_function("approx_top_k_accumulate", "word", lit(max_tracked)).alias(
        "sketch"
    )
    example = F.min("word").alias("example")
    if headlines.isStreaming:
        sketches = words.groupBy("shard").agg(sketch, example)
    else:
        # A batch scan may have a million tasks, so merge their sketches with a two-level aggregation.
        bucketed = words.withColumn(
            "bundle", floor(spark_partition_id() / SKETCHES_PER_MERGE)
        )
        merged = call_function(
            "approx_top_k_combine", "sketch", lit(max_tracked)
        ).alias("sketch")
        partial_sketches = bucketed.groupBy("shard", "bundle").agg(sketch, example)
        sketches = partial_sketches.groupBy("shard").agg(
            merged, F.min("example").alias("example")
        )
    top_k = call_function("approx_top_k_estimate", "sketch", lit(k))
    return sketches.select("shard", top_k.alias("leaders"), "example")


def rank_frequent_words(shards: DataFrame, k: int = TOP_WORDS_LIMIT) -> DataFrame:
    """Return ``(rank, word, estimate)`` for the top ``k`` words from :func:`sketch_frequent_words`."""
    example = struct(col("example").alias("item"), lit(1).cast("bigint").alias("count"))
    candidates = when(
        array_contains("leaders.item", col("example")), col("leaders")
    ).otherwise(concat("leaders", array(example)))
    ranked = top_words(shards.select(inline(candidates).alias("word", "count")), k)
    return ranked.select("rank", "word", col("count").alias("estimate"))


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as a ``(cell, count)`` table.

    The sketch never underestimates. It overestimates by more than ``e / width`` of the total count
    with probability at most ``exp(-depth)``. Sketches are merged by summing the counts per cell.
    """

    depth: int = 5
    width: int = 1 << 16

    def digest(
        self, headlines: DataFrame, rule: KeywordRule = DEFAULT_RULE
    ) -> DataFrame:
        """Build a sketch of all keyword occurrences, with at most ``depth * width`` rows."""
        return rule.explode(headlines).select(self._cells()).groupBy("cell").count()

    def estimate(self, sketch: DataFrame, words: DataFrame) -> DataFrame:
        """Return ``(word, estimate)`` for each distinct non-null ``word`` in ``words``."""
        word_cells = (
            words.select("word").dropna().distinct().select("word", self._cells())
        )
        cell_counts = word_cells.join(broadcast(sketch), "cell", "left")
        return cell_counts.groupBy("word").agg(
            F.min(coalesce("count", lit(0))).alias("estimate")
        )

    def _cells(self) -> Column:
        cells = (
            row * self.width + pmod(xxhash64(lit(row), "word"), self.width)
            for row in range(self.depth)
        )
        return explode(array(*cells)).alias("cell")


def approx_distinct_by_source(
    headlines: DataFrame, rule: KeywordRule = DEFAULT_RULE
) -> DataFrame:
    """Count rows (``sightings``) and estimate ``articles`` and ``unique_keywords`` per source."""
    article_counts = headlines.groupBy("source").agg(
        count("*").alias("sightings"),
        hll_sketch_estimate(_distinct_sketch(article_url())).alias("articles"),
    )
    keyword_counts = (
        rule.explode(headlines)
        .groupBy("source")
        .agg(
            hll_sketch_estimate(_distinct_sketch(col("word"))).alias("unique_keywords")
        )
    )
    return null_safe_join(article_counts, keyword_counts, ["source"], "left").fillna(
        0, ["unique_keywords"]
    )


def build_daily_vocabulary_sketches(
    headlines: DataFrame, rule: KeywordRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``(day, digest)``: a HyperLogLog keyword sketch for each UTC date that has keywords."""
    words = rule.explode(with_day(headlines))
    return words.groupBy("day").agg(_distinct_sketch(col("word")).alias("digest"))


def merge_daily_digests(sketches: DataFrame) -> DataFrame:
    """Merge HyperLogLog sketches into one per day."""
    return sketches.groupBy("day").agg(hll_union_agg("digest").alias("digest"))


def estimate_vocabulary_growth(sketches: DataFrame) -> DataFrame:
    """Estimate ``keywords_that_day`` and ``keywords_to_date`` using only the daily sketches.

    The cumulative union is computed separately within each year and across years, so a task holds
    either one year of daily sketches or one sketch per year.
    """
    daily = sketches.withColumn("year", year("day"))
    yearly = daily.groupBy("year").agg(hll_union_agg("digest").alias("digest"))
    prior_years_window = Window.orderBy("year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_years = yearly.select(
        "year",
        hll_union_agg("digest").over(prior_years_window).alias("carried"),
        (count("*").over(prior_years_window) == 0).alias("is_first"),
    )

    year_to_date = hll_union_agg("digest").over(
        Window.partitionBy("year").orderBy("day")
    )
    cumulative = when(col("is_first"), col("this_year")).otherwise(
        hll_union("carried", "this_year")
    )
    return (
        daily.withColumn("this_year", year_to_date)
        .join(prior_years, "year")
        .select(
            "day",
            hll_sketch_estimate("digest").alias("keywords_that_day"),
            hll_sketch_estimate(cumulative).alias("keywords_to_date"),
        )
    )


def _distinct_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, HLL_PRECISION)
