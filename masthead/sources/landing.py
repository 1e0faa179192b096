"""The landing directory, where the ingester writes headlines as UTF-8 JSON Lines for downstream readers.

Each line is ``{"source": ..., "title": ..., "url": ..., "ts": "2025-03-08T09:05:00"}``, with the
timestamp in UTC. The ingester writes each poll to a ``poll_id=<n>`` partition. Files that other tools
write directly to the root directory are also read, with a null ``poll_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, input_file_name, when
from pyspark.sql.streaming import DataStreamReader

from masthead.functions.evaluation import prevent_inlining
from masthead.functions.json_text import parse_json_object
from masthead.functions.text import is_blank
from masthead.functions.times import landing_time, parse_iso_time
from masthead.schemas import HEADLINE_COLUMNS
from masthead.sources.files import Folder
from masthead.sources.polls import needs_repartition, extract_poll_id, write_polls

# Raw schema of a line. The timestamp is read as a string and parsed later, so an invalid value
# nulls only that field.
LINE_SCHEMA = "source string, title string, url string, ts string"


def write_headlines(
    headlines: DataFrame,
    path: str,
    skip_landed: bool = False,
    gather: bool | None = None,
) -> list[int]:
    """Write headlines partitioned by ``poll_id`` and return the poll IDs written.

    Existing polls are never overwritten: they raise an error, or are skipped with ``skip_landed``.
    Rows are shuffled only when that avoids small files. Deciding this takes an extra counting pass,
    so materialize expensive inputs first, or set ``gather`` to enable or disable the shuffle explicitly.
    """
    ts = landing_time(col("ts")).alias("ts")
    records = headlines.select("poll_id", "source", "title", "url", ts)
    if gather is None:
        gather = needs_repartition(records)
    return write_polls(
        records, path, "json", skip_landed, gather, ignoreNullFields=False
    )


def write_lines(lines: DataFrame, path: str) -> list[int]:
    """Restore a landing directory from recorded ``(poll_id, line)`` rows and return the poll IDs written."""
    return write_polls(lines.select("poll_id", "line"), path, "text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw ``(poll_id, line)`` rows from a landing directory."""
    return lines_from(spark.read, path)


def read_headlines(spark: SparkSession, path: str) -> DataFrame:
    """Read headlines and their ``poll_id`` from a landing directory; see :func:`parse_lines`."""
    return parse_headlines(read_lines(spark, path))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Streaming version of :func:`read_lines`. Each micro-batch reads all new files."""
    Folder(spark, path).create()
    return lines_from(spark.readStream, path)


def lines_from(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read ``(poll_id, line)`` rows from ``path`` using a batch or streaming reader."""
    raw_df = reader.option("recursiveFileLookup", True).text(path)
    return raw_df.select(extract_poll_id(input_file_name()), col("value").alias("line"))


def parse_headlines(lines: DataFrame) -> DataFrame:
    """Return ``poll_id`` and the four headline fields from :func:`parse_lines`."""
    return parse_lines(lines).select("poll_id", *HEADLINE_COLUMNS)


def parse_field(lines: DataFrame, name: str) -> DataFrame:
    """Parse a single field as :func:`parse_lines` does, without the cost of decoding the others."""
    raw_value = prevent_inlining(parse_json_object(col("line"), f"{name} string")[name])
    parsed = _drop_blank_lines(lines).select(raw_value.alias(name))
    return (
        parsed.withColumn(name, parse_iso_time(col(name))) if name == "ts" else parsed
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line``, adding the four headline fields and ``defect``, and drop blank lines.

    Every non-blank line produces one row. Missing or invalid fields are null, and all four are null
    if the line is not a JSON object. ``defect`` names the first failed validation check. It is null
    for valid lines, which include everything the ingester writes.
    """
    parsed = _drop_blank_lines(lines).withColumn(
        "record", prevent_inlining(parse_json_object(col("line"), LINE_SCHEMA))
    )
    fields = {name: col("record")[name] for name in HEADLINE_COLUMNS}
    typed = parsed.withColumns({**fields, "ts": parse_iso_time(fields["ts"])})
    return typed.withColumn("defect", _rejection_reason()).drop("record")


def _rejection_reason() -> Column:
    return (
        when(col("record").isNull(), "malformed")
        .when(col("source").isNull(), "no_source")
        .when(is_blank(col("title")), "no_title")
        .when(col("url").isNull(), "no_url")
        .when(col("ts").isNull(), "bad_time")
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line").rlike(r"[^ \t]"))
