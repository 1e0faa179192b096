"""Article-level queries. Repeated polling produces multiple headline records per article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from masthead.operators import articles
from masthead.plans.inputs import load_keyword_rule
from masthead.sources.dataset import read_table


def latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each article."""
    return articles.get_latest_articles(read_table(spark, data_dir, "headlines"))


def article_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct articles per source to measure duplication from polling."""
    return articles.count_articles_by_source(read_table(spark, data_dir, "headlines"))


def article_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords over deduplicated articles, so repeated polling does not inflate the counts."""
    headlines = read_table(spark, data_dir, "headlines")
    return articles.count_article_keywords(
        headlines, load_keyword_rule(spark, data_dir)
    )


def title_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to an article's title between polls."""
    return articles.title_revisions(read_table(spark, data_dir, "headlines"))
