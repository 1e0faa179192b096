"""Helpers for building small document DataFrames. All text is synthetic test data."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names the operators use internally, included to test for name collisions.
CLASHING_COLUMNS = (
    "count",
    "document",
    "fingerprint",
    "held_out",
    "ids",
    "keep",
    "node",
    "row",
    "shard",
    "size",
    "spans",
    "unwanted_id",
    "word",
    "with.dot",
)

_SYLLABLES = ("ka", "lo", "mi", "né", "ru", "st", "ta", "vo", "xi", "zu")
_WORDS = [
    a + b + c for a in ("", *_SYLLABLES) for b in ("", *_SYLLABLES) for c in _SYLLABLES
]


def generate_text(seed, n_words=60):
    """Generate text with Zipf-distributed words, deterministic for a given seed."""
    weights = [1 / rank for rank in range(1, len(_WORDS) + 1)]
    return " ".join(random.Random(seed).choices(_WORDS, weights, k=n_words))


def replace_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-(2**63), "The smallest id"),
    (-7, None),
    (900, ""),
    (901, " \t\r\n\v\f "),
    (902, "one"),
    (903, "ONE\n"),
    (
        904,
        "Straße ÉTÉ İstanbul ΟΔΟΣ 中文\u3000text\u00a0with\u2028odd\x1cspaces\x00 e\u0301 \u0301x 😀😀",
    ),
    (905, "it's  'S <|endoftext|> x<|ENDOFTEXT|>y 12,345.6 again again again again"),
    (906, generate_text("long", 30_000)),
    (907, "z" * 3_000),
    (2**63 - 1, "The largest id"),
]

DUPLICATE_ROW = (908, generate_text("repeated"))
ROW_WITHOUT_ID = (None, generate_text("repeated"))


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding ``lang`` and ``CLASHING_COLUMNS``."""
    ids, texts = ([row[column] for row in rows] for column in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(ids, "int64"), "text": pa.array(texts, "string")}
    )
    extra_columns = (lit("other").alias(name) for name in CLASHING_COLUMNS)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", lit("xx").alias("lang"), *extra_columns)
    )


def make_messy_documents(spark, rows):
    """Return a DataFrame of ``rows`` plus edge cases, and the rows operators should report on (non-null IDs)."""
    valid_rows = [*rows, *EDGE_CASE_ROWS, DUPLICATE_ROW, DUPLICATE_ROW]
    return documents(spark, [*valid_rows, ROW_WITHOUT_ID]), valid_rows


def runs_python(df):
    """Return whether the DataFrame's physical plan runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
