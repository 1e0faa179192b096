"""Readers for a folder of recorded Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from masthead import schemas
from masthead.runtime import tune_session

TABLE_SCHEMAS = {
    "feeds": schemas.FEEDS,
    "feed_docs": schemas.FEED_DOCS,
    "rough_feed_docs": schemas.FEED_DOCS,
    "feed_entries": schemas.FEED_ENTRIES,
    "headlines": schemas.POLLED_HEADLINES,
    "landed_lines": schemas.LANDED_LINES,
    "stop_words": schemas.STOP_WORDS,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "keyword_lists": schemas.KEYWORD_LISTS,
    "provider_replies": schemas.PROVIDER_REPLIES,
    "documents": schemas.DOCUMENTS,
}

# Stop word lists are configuration embedded in the query plan, so their size is limited.
MAX_STOP_WORDS = 100_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its schema from ``TABLE_SCHEMAS``. Also applies the session tuning defaults."""
    tune_session(spark)
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_stop_words(spark: SparkSession, data_dir: str, list_name: str) -> list[str]:
    """Return the sorted, distinct words for ``list_name`` from the ``stop_words`` table."""
    stop_words = read_table(spark, data_dir, "stop_words").filter(
        col("list_name") == list_name
    )
    rows = stop_words.select("word").dropna().take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(
            f"stop list {list_name!r} has more than {MAX_STOP_WORDS} words"
        )
    return sorted({row.word for row in rows})
