"""Queries that write, read and validate the JSON Lines landing format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from masthead.jobs.quarantine import QUARANTINE, quarantine_lines
from masthead.operators.entries import entries_to_headlines, union_feeds
from masthead.plans.inputs import restore_landing
from masthead.runtime import new_work_folder
from masthead.schemas import HEADLINE_COLUMNS
from masthead.sources.dataset import read_table
from masthead.sources.landing import parse_lines, read_headlines, write_headlines
from masthead.sources.store import Load, Store


def write_headline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headlines table in the landing format and read it back."""
    landing_dir = new_work_folder(spark, "landing")
    write_headlines(read_table(spark, data_dir, "headlines"), landing_dir)
    return read_headlines(spark, landing_dir)


def read_landed_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read headlines from a landing directory. Malformed lines produce nulls instead of errors."""
    return read_headlines(spark, restore_landing(spark, data_dir)).select(
        *HEADLINE_COLUMNS
    )


def quarantine_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed lines that fail validation and return them with their rejection reasons."""
    store = Store.scratch(spark, "quarantine")
    quarantine_lines(
        store, Load("landed-lines", read_table(spark, data_dir, "landed_lines"))
    )
    return store.read(QUARANTINE)


def union_headline_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored headlines, cleaned entries and landed lines without deduplicating."""
    return union_feeds(
        {
            "headlines": read_table(spark, data_dir, "headlines"),
            "feed_entries": entries_to_headlines(
                read_table(spark, data_dir, "feed_entries")
            ),
            "landed_lines": parse_lines(read_table(spark, data_dir, "landed_lines")),
        }
    )
