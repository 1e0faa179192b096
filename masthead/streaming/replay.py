"""Replay recorded polls as a stream with deterministic batch boundaries."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from masthead.runtime import get_shared_folder
from masthead.sources.files import Folder
from masthead.sources.landing import write_lines
from masthead.sources.polls import (
    POLLS_PER_BATCH,
    split_into_batches,
    list_stored_polls,
    write_polls,
)
from masthead.streaming.admission import PollSource
from masthead.streaming.runner import StreamOptions

# Target range for the input size of each state partition in an average batch.
_MIN_PARTITION_BYTES = 128 << 10
_MAX_PARTITION_BYTES = 128 << 20

# Small row groups let a large poll's file be split across many tasks.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": 2 << 20}


@contextmanager
def replay_table(
    rows: DataFrame, polls_per_batch: int = POLLS_PER_BATCH
) -> Iterator[PollSource]:
    """Yield a streaming source for any DataFrame with a ``poll_id`` column.

    The source reads a staged copy in the shared folder, which is removed when the context exits.
    """
    spark = rows.sparkSession
    shared_folder = Folder(spark, get_shared_folder(spark))
    with shared_folder.staging("replay") as staging_name:
        staging_path = shared_folder.path_of(staging_name)

        def read_stream(reader: DataStreamReader, path: str) -> DataFrame:
            return (
                reader.schema(rows.schema)
                .option("basePath", staging_path)
                .parquet(path)
            )

        write_polls(rows, staging_path, "parquet", **_SPLITTABLE_WRITE_OPTIONS)
        yield PollSource(spark, staging_path, read_stream, polls_per_batch)


def replay_lines(
    lines: DataFrame, landing_path: str, polls_per_batch: int = POLLS_PER_BATCH
) -> PollSource:
    """Write recorded ``(poll_id, line)`` rows to the landing folder and return it as a source."""
    write_lines(lines, landing_path)
    return PollSource(lines.sparkSession, landing_path, polls_per_batch=polls_per_batch)


def replay_options(source: PollSource) -> StreamOptions:
    """Return options to drain a source, with the state partition count based on its average batch size."""
    folder = Folder(source.spark, source.path)
    num_batches = len(
        split_into_batches(list_stored_polls(folder), source.polls_per_batch)
    )
    avg_batch_bytes = folder.size() / num_batches if num_batches else 0
    parallelism = min(
        source.spark.sparkContext.defaultParallelism,
        avg_batch_bytes / _MIN_PARTITION_BYTES,
    )
    num_partitions = math.ceil(
        max(1, parallelism, avg_batch_bytes / _MAX_PARTITION_BYTES)
    )
    return StreamOptions(drain=True, state_partitions=num_partitions)
