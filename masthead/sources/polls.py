"""Helpers for directories with ``poll_id=<n>`` partitions and for batching polls."""

from __future__ import annotations

import time
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    size,
    spark_partition_id,
    split_part,
    substring_index,
)

from masthead.runtime import settings
from masthead.sources.files import Folder
from masthead.sources.store import Load

POLLS_PER_BATCH = 10
POLL_PREFIX = "poll_id="

# Minimum average rows per output file (about 4 MB of headlines) to write without repartitioning.
MIN_FILE_ROWS = 20_000

# A task that reaches this many open files falls back to sorting its remaining rows by poll.
MAX_OPEN_FILES = 128


def poll_name(poll_id: int) -> str:
    """Return the name of a poll's partition directory."""
    return f"{POLL_PREFIX}{poll_id}"


def extract_poll_id(path: Column) -> Column:
    """Extract ``poll_id`` from a file's parent directory; null if it is not a poll partition."""
    parent_dir = substring_index(substring_index(path, "/", -2), "/", 1)
    return (
        split_part(parent_dir, lit(POLL_PREFIX), lit(2))
        .try_cast("bigint")
        .alias("poll_id")
    )


def list_stored_polls(folder: Folder, subdir: str = "") -> list[int]:
    """List the poll IDs that have a partition directory, in ascending order."""
    entries = folder.names(subdir)
    return sorted(
        int(entry.removeprefix(POLL_PREFIX))
        for entry in entries
        if entry.startswith(POLL_PREFIX)
    )


def needs_repartition(rows: DataFrame, weight: Column | int = 1) -> bool:
    """Return whether writing without a shuffle would produce small files or too many files in one task.

    Each input row represents ``weight`` output rows. Only two counts per task are collected to the driver.
    """
    weighted = rows.select(
        spark_partition_id().alias("task"), "poll_id", lit(weight).alias("rows")
    )
    aggregations = size(collect_set("poll_id")).alias("files"), F.sum("rows").alias(
        "rows"
    )
    stats = (
        weighted.filter(col("rows") > 0).groupBy("task").agg(*aggregations).collect()
    )
    has_small_files = (
        sum(task.rows for task in stats)
        < sum(task.files for task in stats) * MIN_FILE_ROWS
    )
    return has_small_files or any(task.files >= MAX_OPEN_FILES for task in stats)


def write_polls(
    rows: DataFrame,
    path: str,
    file_format: str,
    skip_existing: bool = False,
    gather: bool = True,
    **options: int | bool,
) -> list[int]:
    """Write ``rows`` partitioned by ``poll_id`` and return the poll IDs written.

    Each partition is committed atomically, in ascending poll order. Single-file partitions also get
    increasing modification times, so a stream can read many batches of them in one run. Empty polls get
    no directory. Existing polls are never modified: they raise an error, or are skipped with
    ``skip_existing``. ``options`` are passed to the file writer. If ``gather`` is false, there is no
    shuffle and each task writes one file for each poll it holds.
    """
    folder = Folder(rows.sparkSession, path)
    with folder.staging() as staging_dir:
        if gather:
            # Rebalancing coalesces a small poll into one file and splits a large one across tasks.
            writer = rows.hint("rebalance", "poll_id").write.partitionBy("poll_id")
            writer.save(folder.path_of(staging_dir), file_format, **options)
        else:
            writer_conf = {
                "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)
            }
            with settings(rows.sparkSession, writer_conf):
                rows.write.partitionBy("poll_id").save(
                    folder.path_of(staging_dir), file_format, **options
                )

        staged_polls = list_stored_polls(folder, staging_dir)
        existing_polls = {
            poll_id for poll_id in staged_polls if folder.exists(poll_name(poll_id))
        }
        if existing_polls and not skip_existing:
            raise FileExistsError(
                f"{path} already holds polls {sorted(existing_polls)}"
            )

        new_polls = [
            poll_id for poll_id in staged_polls if poll_id not in existing_polls
        ]
        mtime_ms = 0
        for partition in map(poll_name, new_polls):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            if len(files := folder.names(f"{staging_dir}/{partition}")) == 1:
                folder.set_modified(f"{staging_dir}/{partition}/{files[0]}", mtime_ms)
            folder.commit(f"{staging_dir}/{partition}", partition)
    return new_polls


def collect_poll_ids(rows: DataFrame) -> list[int]:
    """Collect the distinct poll IDs to the driver, in ascending order.

    Like a directory listing, the result grows with the time range covered rather than the data volume.
    """
    return sorted(row.poll_id for row in rows.select("poll_id").distinct().collect())


def split_into_batches(
    poll_ids: Sequence[int], batch_size: int = POLLS_PER_BATCH
) -> list[Sequence[int]]:
    """Split poll IDs into consecutive batches of ``batch_size``; the last may be smaller."""
    return [
        poll_ids[start : start + batch_size]
        for start in range(0, len(poll_ids), batch_size)
    ]


def split_in_half(poll_ids: Sequence[int]) -> tuple[Sequence[int], Sequence[int]]:
    """Split poll IDs into two halves; the first is larger if the count is odd."""
    midpoint = (len(poll_ids) + 1) // 2
    return poll_ids[:midpoint], poll_ids[midpoint:]


def merge_poll_ranges(
    poll_ids: Iterable[int], ranges: Iterable[Sequence[int]] = ()
) -> list[list[int]]:
    """Merge ``poll_ids`` and existing ``ranges`` into contiguous, inclusive ``[first, last]`` ranges."""
    merged: list[list[int]] = []
    for first, last in sorted(
        [*map(tuple, ranges), *((poll_id, poll_id) for poll_id in poll_ids)]
    ):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def in_poll_ranges(ranges: Iterable[Sequence[int]]) -> Column:
    """Build a filter for ``poll_id`` in any of the inclusive ranges. Supports predicate pushdown."""
    predicates = (
        f"poll_id >= {first:d} AND poll_id <= {last:d}" for first, last in ranges
    )
    return expr(" OR ".join(predicates) or "false")


def filter_by_poll_range(rows: DataFrame, poll_ids: Sequence[int]) -> DataFrame:
    """Filter rows to the inclusive range from the first to the last of the consecutive ``poll_ids``."""
    return rows.filter(
        in_poll_ranges([(poll_ids[0], poll_ids[-1])] if poll_ids else [])
    )


def split_into_loads(rows: DataFrame, batch_size: int = POLLS_PER_BATCH) -> list[Load]:
    """Split a DataFrame into ordered loads of ``batch_size`` polls, each identified by its poll range."""
    batches = split_into_batches(collect_poll_ids(rows), batch_size)
    return [
        Load(f"polls-{batch[0]}-to-{batch[-1]}", filter_by_poll_range(rows, batch))
        for batch in batches
    ]
