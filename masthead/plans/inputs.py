"""Shared query inputs: recorded tables and the text rules configured in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from masthead.operators.features import TermRule
from masthead.operators.keywords import KeywordRule
from masthead.runtime import new_work_folder
from masthead.sources.dataset import read_stop_words, read_table


def load_keyword_rule(spark: SparkSession, data_dir: str) -> KeywordRule:
    """Build the keyword rule from the dataset's "keyword" stop words."""
    return KeywordRule(read_stop_words(spark, data_dir, "keyword"))


def load_term_rule(spark: SparkSession, data_dir: str) -> TermRule:
    """Build the topic term rule from the dataset's "topic" stop words."""
    return TermRule(read_stop_words(spark, data_dir, "topic"))


def read_all_feed_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the regular feed documents with those recorded from nonconforming feeds."""
    return read_table(spark, data_dir, "feed_docs").union(
        read_table(spark, data_dir, "rough_feed_docs")
    )


def restore_landing(spark: SparkSession, data_dir: str) -> str:
    """Write the recorded ``landed_lines`` to a new directory as JSON Lines and return its path."""
    landing_dir = new_work_folder(spark, "landing")
    read_table(spark, data_dir, "landed_lines").select("line").write.text(landing_dir)
    return landing_dir
