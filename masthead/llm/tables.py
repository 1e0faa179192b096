"""Readers for corpus tables, each stored as ``<name>.parquet``, and the associated tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, zeroifnull

from masthead.llm.tokenizer import TextEncoder

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``bad``: whether any label marks the document low-quality or toxic; null if unknown."""
    is_bad = (col("quality") == 0) | (zeroifnull("toxic") == 1)
    return (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(bool_or(is_bad).alias("bad"))
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labeled as good and not toxic."""
    return read_outcomes(spark, data_dir).filter(~col("bad")).select("doc_id")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_word_encoder(spark: SparkSession, folder: str | None = None) -> TextEncoder:
    """Load the encoder used by the predefined queries and the pipeline."""
    return TextEncoder(
        spark, get_tokenizer_path(WORD_TOKENIZER_FILE, folder), EOS_TOKEN_ID
    )
