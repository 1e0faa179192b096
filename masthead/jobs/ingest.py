"""Ingest headlines from feeds or previously fetched documents into a landing folder.

Each poll is first landed and then recorded in the fetch log, with one row per fetch, including failures.
A logged poll is finished and is never reprocessed. If the job stops between the two steps, the landed
files are kept and the next run only logs the poll. Each load into the log stores all finished poll id
ranges in its metadata note, so a run reads the latest note instead of scanning the log.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from masthead.operators.entries import (
    MAX_ENTRIES_PER_FETCH,
    entries_to_headlines,
    explode_entries,
    compute_fetch_outcomes,
    parse_documents,
    parse_documents_leniently,
)
from masthead.runtime import materialize
from masthead.sources.fetchers import Fetcher
from masthead.sources.files import Folder
from masthead.sources.landing import read_headlines, write_headlines
from masthead.sources.polls import (
    in_poll_ranges,
    needs_repartition,
    collect_poll_ids,
    poll_name,
    merge_poll_ranges,
    list_stored_polls,
)
from masthead.sources.store import Store, Table

FETCH_LOG = Table(
    "fetch_log",
    "fetch_id bigint, poll_id bigint, feed_id bigint, source string, fetched_at timestamp, stage string, "
    "error string, entries bigint, over_limit bigint, blank bigint, accepted bigint",
)

log = logging.getLogger(__name__)


class Ingester:
    """Writes polls to a landing folder and maintains the fetch log in its hidden ``_ingest`` subfolder.

    ``limit`` is the maximum number of entries read per document. ``clamp`` caps each headline's timestamp
    at its fetch time. ``lenient`` also extracts headlines from failed fetches, malformed documents and
    RSS 1.0 feeds, and accepts non-standard date formats.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        limit: int = MAX_ENTRIES_PER_FETCH,
        clamp: bool = False,
        lenient: bool = False,
    ):
        self._folder = Folder(spark, landing)
        self._folder.create()
        self._store = Store(spark, self._folder.path_of("_ingest"))
        self._limit = limit
        self._clamp = clamp
        self._parse = parse_documents_leniently if lenient else parse_documents

    def poll(self, feeds: DataFrame, fetcher: Fetcher) -> DataFrame:
        """Fetch every feed once and write the result to the landing folder as the next poll.

        Returns one row per feed with its ``status`` ("ok", "fetch_failed" or "parse_failed") and its
        ``entries`` and ``landed`` counts.
        """
        finished_ranges = self.finished_spans()
        poll_id = (
            finished_ranges[-1][1]
            if finished_ranges
            else max(list_stored_polls(self._folder), default=-1)
        ) + 1
        while self._folder.exists(poll_name(poll_id)):
            poll_id += 1
        feed_docs = fetcher.fetch(feeds).withColumns(
            {"poll_id": lit(poll_id), "fetch_id": lit(None)}
        )
        self._finish(self.land(feed_docs), [poll_id])
        status = coalesce(concat("stage", lit("_failed")), lit("ok"))
        return self._store.read_last_load(FETCH_LOG).select(
            "feed_id",
            "source",
            status.alias("status"),
            "entries",
            col("accepted").alias("landed"),
        )

    def ingest(self, feed_docs: DataFrame) -> list[int]:
        """Land and log the unfinished polls in ``feed_docs``, and return their ids.

        All documents for a poll must be passed in the same call. Nothing is written if there are no new polls.
        """
        finished_ranges = self.finished_spans()
        pending_docs = feed_docs.filter(~in_poll_ranges(finished_ranges))
        if finished_ranges and pending_docs.isEmpty():
            return []
        outcomes = self.land(pending_docs)
        if poll_ids := collect_poll_ids(outcomes):
            self._finish(outcomes, poll_ids)
        return poll_ids

    def land(self, feed_docs: DataFrame) -> DataFrame:
        """Write the polls that have not landed yet, without logging them. Returns each fetch's outcome."""
        documents = materialize(
            compute_fetch_outcomes(self._parse(feed_docs), self._limit)
        )
        # Materialize outcomes separately so only the write reads the entries, which are much larger than the counts.
        outcomes = materialize(documents.drop("considered"))
        entries = explode_entries(
            documents.withColumn("entries", col("considered")).drop("considered")
        )
        headlines = entries_to_headlines(entries, self._limit, self._clamp)
        should_repartition = needs_repartition(outcomes, col("accepted"))
        landed_polls = write_headlines(
            headlines, self._folder.path, skip_landed=True, gather=should_repartition
        )
        log.info("Landed %d polls in %s", len(landed_polls), self._folder.path)
        return outcomes

    def headlines(self) -> DataFrame:
        """Read all headlines in the landing folder."""
        return read_headlines(self._store.spark, self._folder.path)

    def fetch_log(self) -> DataFrame:
        """Return one row per fetch for all finished polls; ``stage`` and ``error`` describe any failure."""
        return self._store.read(FETCH_LOG)

    def finished_spans(self) -> list[list[int]]:
        """Return inclusive ``[first, last]`` id ranges of landed and logged polls, with or without headlines."""
        return json.loads(self._store.last_note(FETCH_LOG) or "[]")

    def _finish(self, outcomes: DataFrame, poll_ids: list[int]) -> None:
        self._store.add(
            FETCH_LOG,
            outcomes,
            note=json.dumps(merge_poll_ranges(poll_ids, self.finished_spans())),
        )
