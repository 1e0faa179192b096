"""Transform fetched feed documents into clean headline records without shuffling."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    least,
    lit,
    posexplode,
    transform,
    when,
)

from masthead.functions.evaluation import prevent_inlining
from masthead.functions.feed_xml import is_feed, parse_feed
from masthead.functions.text import is_blank, strip
from masthead.functions.times import (
    landing_time,
    parse_publish_time,
    resolve_event_time,
    normalize_date,
    truncate_to_seconds,
)
from masthead.operators.salvage import recover_feed
from masthead.schemas import HEADLINE_COLUMNS

MAX_ENTRIES_PER_FETCH = 20


def parse_documents(feed_docs: DataFrame) -> DataFrame:
    """Replace each document's ``body`` with its parsed ``entries`` and failure ``stage``.

    ``stage`` is "fetch" if the fetch reported an error, "parse" if the body is not a valid feed,
    and null otherwise. ``entries`` is non-null only when ``stage`` is null.
    """
    entries = parse_feed(when(col("error").isNull(), col("body")))
    parsed = feed_docs.withColumn("entries", prevent_inlining(entries))
    return parsed.withColumn("stage", _failed_stage(col("entries").isNotNull())).drop(
        "body"
    )


def parse_documents_leniently(feed_docs: DataFrame) -> DataFrame:
    """Like :func:`parse_documents`, but tolerate malformed input.

    Parses every body regardless of fetch errors, accepts RSS 1.0, recovers entries from malformed XML
    and normalises non-standard dates. ``stage`` still records any failure.
    """
    parsed_entries = col("entries")
    parsed = feed_docs.withColumn(
        "entries", prevent_inlining(parse_feed(col("body"), rdf=True))
    )
    entries = transform(
        coalesce(parsed_entries, recover_feed(col("body"))),
        lambda entry: entry.withField("published", normalize_date(entry["published"])),
    )
    with_stage = parsed.withColumn("stage", _failed_stage(parsed_entries.isNotNull()))
    return with_stage.withColumn("entries", prevent_inlining(entries)).drop("body")


def validate_documents(feed_docs: DataFrame) -> DataFrame:
    """Like :func:`parse_documents`, but cheaper because ``entries`` is not extracted."""
    return feed_docs.withColumn(
        "stage", prevent_inlining(_failed_stage(is_feed(col("body"))))
    ).drop("body")


def _failed_stage(is_parseable: Column) -> Column:
    return when(col("error").isNotNull(), "fetch").when(~is_parseable, "parse")


def explode_entries(documents: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per entry, with ``pos``, ``title``, ``link`` and ``published``."""
    passthrough_cols = [
        name for name in documents.columns if name not in ("entries", "stage", "error")
    ]
    entries = documents.select(
        *passthrough_cols, posexplode("entries").alias("pos", "entry")
    )
    return entries.select(*passthrough_cols, "pos", "entry.*")


def feed_errors(documents: DataFrame) -> DataFrame:
    """Return the parsed or validated documents that failed, with their stage and original fetch error."""
    failed = documents.filter(col("stage").isNotNull())
    return failed.select("fetch_id", "feed_id", "source", "poll_id", "stage", "error")


def compute_fetch_outcomes(
    documents: DataFrame, limit: int = MAX_ENTRIES_PER_FETCH
) -> DataFrame:
    """Count each parsed document's entries by outcome: ``entries = over_limit + blank + accepted``.

    Entries within the limit are retained in ``considered``.
    """

    def size_or_zero(entries: Column) -> Column:
        return coalesce(array_size(entries), lit(0)).cast("bigint")

    within_limit = F.slice("entries", 1, limit)
    non_null_titles = array_compact(within_limit["title"])
    return documents.withColumns(
        {
            "entries": size_or_zero(col("entries")),
            "over_limit": size_or_zero(col("entries")) - size_or_zero(within_limit),
            "blank": size_or_zero(within_limit) - size_or_zero(non_null_titles),
            "accepted": size_or_zero(non_null_titles),
            "considered": within_limit,
        }
    )


def limit_entries_per_fetch(
    entries: DataFrame, limit: int = MAX_ENTRIES_PER_FETCH
) -> DataFrame:
    """Keep the first ``limit`` entries of each fetch, in document order rather than time order."""
    return entries.filter(col("pos") < limit)


def drop_blank_titles(entries: DataFrame) -> DataFrame:
    """Keep only rows whose title contains non-whitespace characters."""
    return entries.filter(~is_blank(col("title")))


def clean_entries(entries: DataFrame, clamp: bool = False) -> DataFrame:
    """Convert ``title``, ``link`` and ``published`` to the headline columns ``title``, ``url`` and ``ts``.

    All three output columns are non-null. See :func:`resolve_event_time` for ``clamp``.
    """
    cleaned_cols = {
        "title": coalesce(strip(col("title")), lit("")),
        "url": coalesce(strip(col("link")), lit("")),
        "ts": resolve_event_time(col("published"), col("fetched_at"), clamp),
    }
    return entries.withColumns(cleaned_cols).drop("link", "published")


def entries_to_headlines(
    entries: DataFrame, limit: int = MAX_ENTRIES_PER_FETCH, clamp: bool = False
) -> DataFrame:
    """Convert entries to headlines. The limit is applied first, so blank titles count towards it."""
    return clean_entries(
        drop_blank_titles(limit_entries_per_fetch(entries, limit)), clamp
    )


def with_event_times(entries: DataFrame) -> DataFrame:
    """Add the event time as ``ts``, ``ts_text`` and ``ts_clamped``; ``dated`` flags a valid publish time."""
    parsed = entries.withColumn("published_at", parse_publish_time(col("published")))
    fetched_at = truncate_to_seconds(col("fetched_at"))
    ts = coalesce("published_at", fetched_at)
    time_cols = {
        "dated": col("published_at").isNotNull(),
        "ts": ts,
        "ts_text": landing_time(ts),
        "ts_clamped": least(ts, fetched_at),
    }
    return parsed.withColumns(time_cols).drop("published_at")


def union_feeds(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Union headline DataFrames without deduplicating, recording each input's name in ``origin``."""
    labelled = (
        headlines.select(lit(origin).alias("origin"), *HEADLINE_COLUMNS)
        for origin, headlines in inputs.items()
    )
    return reduce(DataFrame.unionByName, labelled)
