"""Live dashboard: three streaming aggregations over one headline stream, with periodic snapshots."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from masthead.jobs.counts import LIVE_TABLES, read_live_top_k
from masthead.jobs.snapshots import write_snapshot
from masthead.operators.counts import count_by_source
from masthead.operators.keywords import DEFAULT_RULE, KeywordRule, count_by_word
from masthead.sources.landing import parse_field, parse_headlines
from masthead.sources.store import Store
from masthead.streaming.admission import PollSource, StreamStarter, run_streams
from masthead.streaming.late_rows import start_audited_window_counts
from masthead.streaming.page import LivePage
from masthead.streaming.runner import CONTINUOUS, StreamOptions, publish_table
from masthead.streaming.windows import closed_window_counts

SNAPSHOT_EVERY = timedelta(seconds=10)

log = logging.getLogger(__name__)


def start_source_counts(
    stream: DataFrame, store: Store, options: StreamOptions = CONTINUOUS
) -> StreamingQuery:
    """Overwrite ``by_source`` with the headline count per source after each batch."""
    counts = count_by_source(stream)
    return publish_table(
        counts, store, LIVE_TABLES.by_source, "complete", options.for_few_keys()
    )


def start_window_counts(
    stream: DataFrame, store: Store, options: StreamOptions = CONTINUOUS
) -> StreamingQuery:
    """Append each hourly window's headline count to ``by_window`` once the window closes."""
    counts = closed_window_counts(stream)
    return publish_table(
        counts, store, LIVE_TABLES.by_window, "append", options.for_few_keys()
    )


def start_word_counts(
    stream: DataFrame,
    store: Store,
    rule: KeywordRule = DEFAULT_RULE,
    options: StreamOptions = CONTINUOUS,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Maintain running keyword counts in ``top_words``. Each batch writes only the counts it changed."""
    counts = count_by_word(stream, rule)
    return publish_table(
        counts, store, LIVE_TABLES.by_word, "update", options, after_batch=after_batch
    )


def run_live_counts(
    landing: PollSource,
    store: Store,
    rule: KeywordRule = DEFAULT_RULE,
    options: StreamOptions = CONTINUOUS,
    snapshot_every: timedelta | None = SNAPSHOT_EVERY,
    page: LivePage | None = None,
    keep_late_rows: bool = False,
) -> None:
    """Run the three count queries over a landing folder until one terminates or all have drained it.

    Progress and state are checkpointed in the store, so a later call resumes. Unless ``snapshot_every``
    is None, a snapshot is published at that interval and once more at the end. The queries advance
    independently, so a mid-run snapshot may reflect a different batch for each. If given, ``page`` is
    published with every snapshot and after every keyword batch. Mid-run publish failures are logged
    and skipped.
    """
    publish = (
        page.refresh if page else lambda: write_snapshot(store, read_live_top_k(store))
    )
    published_at = time.monotonic()

    def publish_if_due() -> None:
        nonlocal published_at
        if (
            snapshot_every is not None
            and time.monotonic() - published_at >= snapshot_every.total_seconds()
        ):
            _try_publish(publish)
            published_at = time.monotonic()

    word_starter = partial(
        start_word_counts,
        rule=rule,
        after_batch=page and partial(_try_publish, page.after_batch),
    )
    window_starter = (
        with_line_parsing(start_audited_window_counts)
        if keep_late_rows
        else with_line_parsing(start_window_counts, "ts")
    )
    starters = {
        LIVE_TABLES.by_word.name: with_line_parsing(word_starter, "title"),
        LIVE_TABLES.by_window.name: window_starter,
        LIVE_TABLES.by_source.name: with_line_parsing(start_source_counts, "source"),
    }
    run_streams(landing, store, starters, options, publish_if_due)
    if snapshot_every is not None or page:
        publish()


def with_line_parsing(start: StreamStarter, field: str | None = None) -> StreamStarter:
    """Wrap ``start`` to parse raw landing lines into headlines first, or only into ``field`` if given."""

    def parse_and_start(
        lines: DataFrame, store: Store, options: StreamOptions
    ) -> StreamingQuery:
        return start(
            parse_field(lines, field) if field else parse_headlines(lines),
            store,
            options=options,
        )

    return parse_and_start


def _try_publish(publish: Callable[..., None], *args: int) -> None:
    try:
        publish(*args)
    except Exception:
        log.exception("Snapshot skipped; the counts carry on")
