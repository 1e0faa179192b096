"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from masthead.llm.words import BLOCK_BYTES
from masthead.runtime import materialize, settings, get_unset_settings

BROADCAST_BYTES = 32 << 20

_FIELD_BYTES = 16
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark closes a batch only after a row pushes it over this limit, so leave headroom in the block for it.
_ONE_BLOCK_PER_BATCH = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES * 31 // 32)
}


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids and treating null text as empty.

    Also sets the session's Arrow batch size to one block of texts, unless it is already configured.
    With Spark's default, each task would hold several copies of a 64 MB batch in memory.
    """
    for key, value in get_unset_settings(
        docs.sparkSession, _ONE_BLOCK_PER_BATCH
    ).items():
        docs.sparkSession.conf.set(key, value)
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), text, *extra_cols
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to the shared directory and clean up its shuffle files immediately."""
    spark = rows.sparkSession
    with settings(spark, get_unset_settings(spark, _DROP_SHUFFLE_FILES)):
        rows = rows.select("*")
    return materialize(rows)


def stage_lookup_table(rows: DataFrame) -> DataFrame:
    """Stage the lookup side of a join, broadcasting it when possible to avoid shuffling the other side.

    Columns must have primitive types. The table is broadcast only if its estimated size is at most
    ``BROADCAST_BYTES``. Otherwise it uses a sort-merge join, and adaptive execution handles skewed keys.
    """
    staged = stage(rows)
    variable_width_cols = [
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    byte_lengths = (zeroifnull(octet_length(name)) for name in variable_width_cols)
    size_bytes = staged.agg(
        F.sum(sum(byte_lengths, lit(_FIELD_BYTES * len(rows.columns))))
    ).first()[0]
    return (
        broadcast(staged)
        if (size_bytes or 0) <= BROADCAST_BYTES
        else staged.hint("merge")
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose id is not in ``excluded_docs``, preserving all columns and their order."""
    excluded_ids = stage_lookup_table(
        excluded_docs.select(col("doc_id").alias("unwanted_id"))
    )
    valid_docs = docs.filter(isnotnull("doc_id"))
    return valid_docs.join(
        excluded_ids, valid_docs["doc_id"] == excluded_ids["unwanted_id"], "left_anti"
    )


def hash_bucket(key: str | Column, num_buckets: int | Column) -> Column:
    """Hash ``key`` to a deterministic, uniformly distributed bucket in ``[0, num_buckets)``."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")
