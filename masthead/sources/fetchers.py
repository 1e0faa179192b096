"""Ways to fetch the feeds of a registry: over HTTP, through any function, or from a recording."""

from __future__ import annotations

import codecs
import re
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    max_by,
    struct,
    timestamp_micros,
    when,
)

FETCH_TIMEOUT_SECONDS = 30
DOWNLOAD_DEADLINE_SECONDS = 120

_FETCHED_SCHEMA = (
    "feed_id bigint, source string, fetched_at bigint, body string, error string"
)
_RESPONSE_SCHEMA = pa.schema(
    [("fetched_at", pa.int64()), ("body", pa.string()), ("error", pa.string())]
)
_DECLARED_ENCODING = re.compile(rb"<\?xml[^>]*encoding=[\"']([\w.-]+)")


class Fetcher(Protocol):
    """Fetches every row of a registry once."""

    def fetch(self, feeds: DataFrame) -> DataFrame:
        """One ``(feed_id, source, fetched_at, body, error)`` row per feed, failed or not."""


def download(url: str, deadline_seconds: float = DOWNLOAD_DEADLINE_SECONDS) -> str:
    """The whole text at an HTTP or HTTPS address, whatever its size.

    A registry is only data, so other schemes are refused, and a response that has not ended by the
    deadline is a failed fetch.
    """
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"not an HTTP address: {url}")
    request = urllib.request.Request(url, headers={"User-Agent": "masthead"})
    deadline = time.monotonic() + deadline_seconds
    chunks = []
    with urllib.request.urlopen(request, timeout=FETCH_TIMEOUT_SECONDS) as response:
        while chunk := response.read1(1 << 20):
            if time.monotonic() > deadline:
                raise TimeoutError(f"no end after {deadline_seconds} seconds at {url}")
            chunks.append(chunk)
        return decode_document(b"".join(chunks), response.headers.get_content_charset())


def decode_document(raw: bytes, charset: str | None) -> str:
    """Decode XML by its byte order mark, else the HTTP charset, else its declaration, else UTF-8."""
    if raw.startswith(codecs.BOM_UTF8):
        charset = "utf-8-sig"
    elif raw.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        charset = "utf-16"
    elif not charset and (declared := _DECLARED_ENCODING.match(raw)):
        charset = declared[1].decode()
    return raw.decode(charset or "utf-8", errors="replace")


@dataclass(frozen=True)
class LiveFetcher:
    """Calls ``get(feed_url)`` on the executors, with ``tasks`` times ``threads`` calls in flight.

    ``tasks`` defaults to the cluster's cores. An exception becomes the feed's ``error``.
    """

    get: Callable[[str], str] = download
    tasks: int | None = None
    threads: int = 8

    def fetch(self, feeds: DataFrame) -> DataFrame:
        """See :class:`Fetcher`."""
        tasks = self.tasks or feeds.sparkSession.sparkContext.defaultParallelism
        registry = feeds.select("feed_id", "source", "feed_url").repartition(
            tasks, "feed_id"
        )
        fetched = registry.mapInArrow(self._fetch_batches, _FETCHED_SCHEMA)
        return fetched.withColumn("fetched_at", timestamp_micros("fetched_at"))

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Documents are far larger than addresses, so they are passed on a few at a time.
        step = 16 * self.threads
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, step):
                    feeds = batch.slice(start, step)
                    answers = list(
                        pool.map(self._fetch_one, feeds["feed_url"].to_pylist())
                    )
                    columns = pa.RecordBatch.from_pylist(
                        answers, _RESPONSE_SCHEMA
                    ).columns
                    names = ["feed_id", "source", *_RESPONSE_SCHEMA.names]
                    yield pa.record_batch(
                        [feeds["feed_id"], feeds["source"], *columns], names
                    )

    def _fetch_one(self, url: str) -> dict[str, object]:
        try:
            answer = {"body": self.get(url)}
        except Exception as failure:
            answer = {"error": f"{type(failure).__name__}: {failure}"}
        return {"fetched_at": time.time_ns() // 1_000, **answer}


@dataclass(frozen=True)
class RecordedFetcher:
    """Answers each feed with its newest document in ``feed_docs``, without any network."""

    feed_docs: DataFrame

    def fetch(self, feeds: DataFrame) -> DataFrame:
        """See :class:`Fetcher`."""
        newest = max_by(
            struct("fetched_at", "body", "error"), struct("poll_id", "fetch_id")
        )
        answers = self.feed_docs.groupBy("feed_id").agg(newest.alias("answer"))
        error = when(col("answer").isNull(), "no recorded answer").otherwise(
            col("answer.error")
        )
        # Judged by their compressed size, documents can look small enough to broadcast.
        return feeds.join(answers.hint("merge"), "feed_id", "left").select(
            "feed_id",
            "source",
            coalesce("answer.fetched_at", current_timestamp()).alias("fetched_at"),
            "answer.body",
            error.alias("error"),
        )
