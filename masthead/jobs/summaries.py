"""Persisted summaries. Provider calls are slow and costly, so their results are written immediately."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    lit,
    min_by,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from masthead.functions.text import join_keywords
from masthead.functions.times import SECONDS_PER_DAY, utc_date
from masthead.operators.keywords import TOP_WORDS_LIMIT
from masthead.operators.summaries import FAILED_CALLS_SCHEMA, PROMPT, generate_summaries
from masthead.sources.providers import Provider
from masthead.sources.store import Load, Store, Table

_SUMMARY_SCHEMA = f"request_id bigint, origin string, summary string, failed_calls {FAILED_CALLS_SCHEMA}"
_SUMMARY_COLUMNS = ("request_id", "origin", "summary", "failed_calls")


def _merge_list_summaries(records: DataFrame) -> DataFrame:
    """Merge records per keyword list. Only the first has a summary; later ones update the request stats."""
    return records.groupBy("keyword_text").agg(
        *(any_value(name, True).alias(name) for name in _SUMMARY_COLUMNS),
        F.sum("requests").alias("requests"),
        F.max("last_requested_at").alias("last_requested_at"),
    )


REQUEST_SUMMARIES = Table("request_summaries", _SUMMARY_SCHEMA)
LIST_SUMMARIES = Table(
    "list_summaries",
    f"keyword_text string, {_SUMMARY_SCHEMA}, requests bigint, last_requested_at timestamp",
    _merge_list_summaries,
)


def summarize_requests(
    store: Store, load: Load, providers: Sequence[Provider] = (), prompt: str = PROMPT
) -> bool:
    """Append a summary of each request to ``request_summaries``, along with its failed calls.

    Returns False without calling any provider if the load was already applied.
    """
    return store.add(
        REQUEST_SUMMARIES,
        generate_summaries(load.rows, providers, prompt=prompt),
        load.load_id,
    )


def summarize_new_lists(
    store: Store, load: Load, providers: Sequence[Provider] = (), prompt: str = PROMPT
) -> bool:
    """Merge a load of requests into ``list_summaries``, which has one row per distinct keyword list.

    Providers are called only for lists that are not stored yet, using each list's earliest request.
    Existing summaries are never overwritten. Returns False if the load was already applied.
    """
    earliest_request = min_by(
        struct("request_id", "keywords"), struct("requested_at", "request_id")
    )
    keyword_lists = load.rows.groupBy(
        join_keywords(col("keywords"), TOP_WORDS_LIMIT).alias("keyword_text")
    ).agg(
        earliest_request.alias("earliest"),
        count("*").alias("requests"),
        F.max("requested_at").alias("last_requested_at"),
    )
    existing_lists = store.read(LIST_SUMMARIES).select(
        "keyword_text", lit(True).alias("stored")
    )

    # Null out the keywords of existing lists: rows without keywords never trigger a provider call.
    is_new = col("stored").isNull()
    requests = keyword_lists.join(existing_lists, "keyword_text", "left").withColumns(
        {
            "request_id": col("earliest.request_id"),
            "keywords": when(is_new, col("earliest.keywords")),
        }
    )
    records = generate_summaries(requests, providers, prompt=prompt).withColumns(
        {name: when(is_new, col(name)) for name in _SUMMARY_COLUMNS}
    )
    return store.add(LIST_SUMMARIES, records, load.load_id)


def split_into_daily_loads(requests: DataFrame) -> list[Load]:
    """Split requests into one load per UTC date of ``requested_at``, in chronological order."""
    requested_at = col("requested_at")
    days = requests.select(
        unix_date(utc_date(requested_at)), utc_date(requested_at).cast("string")
    ).distinct()

    def filter_by_day(epoch_day: int) -> DataFrame:
        start, end = (
            timestamp_seconds(lit(day * SECONDS_PER_DAY))
            for day in (epoch_day, epoch_day + 1)
        )
        return requests.filter((requested_at >= start) & (requested_at < end))

    return [
        Load(f"day-{date}", filter_by_day(epoch_day))
        for epoch_day, date in sorted(days.collect())
    ]
