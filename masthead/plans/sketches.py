"""Queries that estimate keyword statistics from fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from masthead.jobs.vocabulary import VOCABULARY_DIGESTS, merge_vocabulary_digests
from masthead.operators import sketches
from masthead.plans.inputs import load_keyword_rule
from masthead.sources.dataset import read_table
from masthead.sources.store import Load, Store


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 15 keywords without keeping a count for every word in the vocabulary."""
    headlines = read_table(spark, data_dir, "headlines")
    shard_sketches = sketches.sketch_frequent_words(
        headlines, load_keyword_rule(spark, data_dir)
    )
    return sketches.rank_frequent_words(shard_sketches)


def approx_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the headline frequency of each word in the keyword lists using a count-min sketch."""
    sketch = sketches.CountMinSketch()
    digest = sketch.digest(
        read_table(spark, data_dir, "headlines"), load_keyword_rule(spark, data_dir)
    )
    query_words = read_table(spark, data_dir, "keyword_lists").select(
        explode("keywords").alias("word")
    )
    return sketch.estimate(digest, query_words)


def approx_distinct_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles and keywords per source."""
    headlines = read_table(spark, data_dir, "headlines")
    return sketches.approx_distinct_by_source(
        headlines, load_keyword_rule(spark, data_dir)
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct keyword counts from stored daily sketches."""
    store = Store.scratch(spark, "vocabulary")
    load = Load("headlines", read_table(spark, data_dir, "headlines"))
    merge_vocabulary_digests(store, load, load_keyword_rule(spark, data_dir))
    return sketches.estimate_vocabulary_growth(store.read(VOCABULARY_DIGESTS))
