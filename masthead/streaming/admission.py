"""Admission control shared by all streams that read polls from a directory.

The backlog at startup is processed in order, ten complete polls per micro-batch, starting from the first
unread poll. Files outside any poll partition follow in one batch. A stream that keeps running then reads
whatever has arrived. Poll partitions are committed atomically, so polls are never split across batches.

Batch boundaries determine which rows are late, so they must not depend on how many files a poll has.
Spark can only limit batches by file, not by poll. The backlog is therefore read in segments, restarting
the stream on each segment's polls: either a sequence of single-file polls or a single batch.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from masthead.sources.files import Folder
from masthead.sources.landing import lines_from
from masthead.sources.polls import (
    POLL_PREFIX,
    POLLS_PER_BATCH,
    split_into_batches,
    poll_name,
    list_stored_polls,
)
from masthead.sources.store import Store
from masthead.streaming.progress import StreamProgress
from masthead.streaming.runner import StreamOptions, await_queries

# Limits the length of a segment's glob path, which lists all of its poll IDs.
_MAX_POLLS_PER_SEGMENT = 1_000

# Without these, a batch would end early when the cached listing runs out, and old files would be skipped.
_BACKLOG_OPTIONS = {"maxCachedFiles": "0", "maxFileAge": "36500d"}

# Called as starter(stream, store, options=options).
StreamStarter = Callable[..., StreamingQuery]


class BacklogSegment(NamedTuple):
    """Polls to process, ``max_files`` per batch or all at once. Empty ``polls`` means the whole directory."""

    polls: Sequence[int] = ()
    max_files: int | None = None


@dataclass(frozen=True)
class PollSource:
    """A directory of poll partitions. ``read`` streams a path within it, by default as raw landing lines."""

    spark: SparkSession
    path: str
    read: Callable[[DataStreamReader, str], DataFrame] = lines_from
    polls_per_batch: int = POLLS_PER_BATCH

    def backlog(self, taken: Collection[int]) -> list[BacklogSegment]:
        """Split the backlog into segments, excluding the already processed poll IDs in ``taken``."""
        folder = Folder(self.spark, self.path)
        folder.create()
        pending_polls = [
            poll_id for poll_id in list_stored_polls(folder) if poll_id not in taken
        ]
        segments, mtimes = [], []
        for poll_ids in split_into_batches(pending_polls, self.polls_per_batch):
            prev_mtimes = mtimes[-1:]
            mtimes = [_get_single_file_mtime(folder, poll_id) for poll_id in poll_ids]
            last = segments[-1] if segments else BacklogSegment()
            if (
                last.max_files
                and len(last.polls) < _MAX_POLLS_PER_SEGMENT
                and _is_strictly_increasing(prev_mtimes + mtimes)
            ):
                segments[-1] = last._replace(polls=[*last.polls, *poll_ids])
            else:
                segments.append(
                    BacklogSegment(
                        poll_ids,
                        (
                            self.polls_per_batch
                            if _is_strictly_increasing(mtimes)
                            else None
                        ),
                    )
                )
        if not segments or not all(
            name.startswith(POLL_PREFIX) for name in folder.names()
        ):
            segments.append(BacklogSegment())
        return segments

    def stream(self, segment: BacklogSegment | None = None) -> DataFrame:
        """Return a streaming DataFrame over one segment, or over all incoming files if none is given."""
        if segment is None:
            return self.read(self.spark.readStream, self.path)
        rate_limit = (
            {"maxFilesPerTrigger": segment.max_files} if segment.max_files else {}
        )
        poll_glob = (
            f"/{POLL_PREFIX}{{{','.join(map(str, segment.polls))}}}"
            if segment.polls
            else ""
        )
        return self.read(
            self.spark.readStream.options(**_BACKLOG_OPTIONS, **rate_limit),
            f"{self.path}{poll_glob}",
        )


def run_streams(
    source: PollSource,
    store: Store,
    starters: Mapping[str, StreamStarter],
    options: StreamOptions,
    tick: Callable[[], None] = lambda: None,
) -> None:
    """Run streams concurrently over a source until it is drained or any stream is stopped.

    ``starters`` is keyed by the name of the store checkpoint that each stream resumes from.
    ``tick`` is called about once per second while the streams run.
    """
    trackers = [StreamProgress(store, name) for name in starters]

    def get_processed_polls() -> set[int]:
        return set.intersection(*(set(tracker.polls()) for tracker in trackers))

    def is_processed(segment: BacklogSegment, prev_batch_counts: Sequence[int]) -> bool:
        # Read the logs only if a stream ran fewer batches than expected, to tell if it was stopped or ahead.
        expected_batches = len(
            split_into_batches(segment.polls, source.polls_per_batch)
        )
        batches_run = (
            tracker.batch_count() - count
            for tracker, count in zip(trackers, prev_batch_counts, strict=True)
        )
        return min(batches_run) >= expected_batches or get_processed_polls().issuperset(
            segment.polls
        )

    def run_queries(stream: DataFrame, options: StreamOptions) -> None:
        with ExitStack() as stack:
            queries = []
            for starter in starters.values():
                queries.append(starter(stream, store, options=options))
                stack.callback(queries[-1].stop)
            await_queries(*queries, first=not options.drain, tick=tick)

    backlog = source.backlog(get_processed_polls())
    for segment in backlog:
        is_last = segment is backlog[-1]
        restarts_soon = not is_last and len(segment.polls) <= source.polls_per_batch
        prev_batch_counts = [tracker.batch_count() for tracker in trackers]
        run_queries(
            source.stream(segment),
            replace(options, drain=True, settle=is_last, restarts_soon=restarts_soon),
        )
        if (options.drain and is_last) or not is_processed(segment, prev_batch_counts):
            return
    run_queries(source.stream(), options)


def _get_single_file_mtime(folder: Folder, poll_id: int) -> int | None:
    files = folder.names(poll_name(poll_id))
    return (
        folder.modified(f"{poll_name(poll_id)}/{files[0]}") if len(files) == 1 else None
    )


def _is_strictly_increasing(mtimes: Sequence[int | None]) -> bool:
    """Return whether all modification times are present and strictly increasing.

    Spark reads files oldest first, so this guarantees it reads the polls one by one and in order.
    """
    return None not in mtimes and all(
        earlier < later for earlier, later in pairwise(mtimes)
    )
