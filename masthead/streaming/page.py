"""Dashboard page for the live counts: each snapshot plus a summary of its top keywords."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, max_by, struct

from masthead.jobs.counts import LIVE_TABLES, read_live_top_k
from masthead.jobs.snapshots import PAGE, SNAPSHOT, write_snapshot
from masthead.operators.snapshots import summarize_snapshots, with_page_metrics
from masthead.operators.summaries import (
    FAILED_CALLS_SCHEMA,
    FALLBACK,
    PAGE_STYLE,
    PROMPT,
)
from masthead.sources.providers import Provider
from masthead.sources.store import Store, Table
from masthead.streaming.progress import StreamProgress

# One row per keyword batch, plus one whenever that batch's page shows a new headline total, since the
# count queries advance independently. `request_id` is the running count of summary requests to the providers.
PAGE_LOG = Table(
    "page_log",
    "batch_id bigint, last_poll_id bigint, total_headlines bigint, keywords array<string>, asked boolean, "
    f"origin string, llm_summary string, request_id bigint, failed_calls {FAILED_CALLS_SCHEMA}",
)

_INITIAL_STATE = Row(
    batch_id=-1,
    keywords=[],
    origin=FALLBACK,
    llm_summary=PAGE_STYLE.without_keywords,
    request_id=0,
)


def read_page_history(store: Store) -> DataFrame:
    """Return the latest ``page_log`` row for each batch."""
    latest_entry = max_by(struct("*"), "total_headlines").alias("page")
    return store.read(PAGE_LOG).groupBy("batch_id").agg(latest_entry).select("page.*")


class LivePage:
    """Publishes ``snapshot`` and ``page``, calling the LLM providers only when the top keywords change.

    While the keywords are unchanged, the previous summary is reused, including across restarts and
    when it came from the fallback template.
    """

    def __init__(
        self, store: Store, providers: Sequence[Provider] = (), prompt: str = PROMPT
    ):
        self._store = store
        self._providers = providers
        self._prompt = prompt
        self._writing = threading.Lock()

    def after_batch(self, batch_id: int) -> None:
        """Summarize the top keywords after a batch and publish the page."""
        with self._writing:
            snapshot = self._snapshot()
            latest_entry = self._last()
            if latest_entry.batch_id < batch_id:
                self._store.add(
                    PAGE_LOG, self._summarize(snapshot, latest_entry, batch_id)
                )
            self._publish(snapshot, self._last())

    def refresh(self) -> None:
        """Publish the current counts with the existing summary."""
        with self._writing:
            snapshot = self._snapshot()
            latest_entry = self._last()
            [total] = snapshot.select("total_headlines").first()
            if (
                latest_entry is not _INITIAL_STATE
                and total != latest_entry.total_headlines
            ):
                latest_entry_df = self._store.read_last_load(PAGE_LOG)
                self._store.add(
                    PAGE_LOG, latest_entry_df.withColumn("total_headlines", lit(total))
                )
            self._publish(snapshot, latest_entry)

    def _snapshot(self) -> DataFrame:
        write_snapshot(self._store, read_live_top_k(self._store))
        return with_page_metrics(self._store.read(SNAPSHOT))

    def _summarize(
        self, snapshot: DataFrame, latest_entry: Row, batch_id: int
    ) -> DataFrame:
        [keywords] = snapshot.select("top_words.word").first()
        needs_request = bool(keywords) and keywords != latest_entry.keywords
        poll_ids = StreamProgress(self._store, LIVE_TABLES.by_word.name).polls_of_batch(
            batch_id
        )
        log_fields = {
            "batch_id": batch_id,
            "last_poll_id": max(poll_ids, default=None),
            "asked": needs_request,
        }
        if keywords == latest_entry.keywords:
            log_fields |= {
                "origin": latest_entry.origin,
                "llm_summary": latest_entry.llm_summary,
            }
        request = snapshot.withColumn(
            "request_id", lit(latest_entry.request_id + needs_request)
        )
        page = summarize_snapshots(
            request, self._providers if needs_request else (), self._prompt
        )
        return page.withColumns(
            {name: lit(value) for name, value in log_fields.items()}
        )

    def _publish(self, snapshot: DataFrame, log_entry: Row) -> None:
        self._store.replace(
            PAGE, snapshot.withColumn("llm_summary", lit(log_entry.llm_summary))
        )
        self._store.prune(PAGE)

    def _last(self) -> Row:
        return self._store.read_last_load(PAGE_LOG).first() or _INITIAL_STATE
