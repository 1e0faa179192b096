"""Parse and format timestamps in UTC, regardless of the session or system time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    date_from_unix_date,
    floor,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    try_element_at,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from masthead.functions.text import strip

HOUR = timedelta(hours=1)
SECONDS_PER_DAY = 86_400

# Time zone names in RFC 822 dates. Each has a fixed offset: "EST" is -0500 even in July.
ZONE_OFFSETS = {
    "GMT": "+0000",
    "UT": "+0000",
    "UTC": "+0000",
    "Z": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

_LONG_MONTHS = (
    "January|February|March|April|June|July|August|September|October|November|December"
)

# (pattern, replacement) pairs for non-standard dates: full month names, two-digit years, RFC 822
# timestamps without a time zone, and ISO dates with a space separator or no time.
_DATE_NORMALIZATION_RULES = (
    (rf"(?i) (?=(?:{_LONG_MONTHS}) )([a-z]{{3}})[a-z]+", " $1"),
    (r"(?<=\d [A-Za-z]{3} )(?=[0-8]\d )", "20"),
    (r"(?<=\d [A-Za-z]{3} )(?=9\d )", "19"),
    (r" \d{4} [\d:]+\z", "$0 GMT"),
    (r"\A(\d{4}-\d\d-\d\d) ", "$1T"),
    (r"\A\d{4}-\d\d-\d\d\z", "$0T00:00:00"),
)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_822_PATTERN = (
    rf"\A(?:[A-Za-z]+, ?)?(\d\d? [A-Za-z]{{3}} {_YEAR_PATTERN} {_HOUR_MINUTE_PATTERN}(?::[0-5]\d)?)"
    rf" (?:[+-]\d{{4}}|{'|'.join(ZONE_OFFSETS)})\z"
)
_ISO_LOCAL_PATTERN = (
    rf"\A{_YEAR_PATTERN}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?"
)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows and watermarks."""
    return f"{int(duration.total_seconds())} seconds"


def truncate_to_seconds(ts: Column) -> Column:
    """Truncate ``ts`` to whole seconds."""
    return timestamp_seconds(unix_seconds(ts))


def shift_timestamp(ts: Column, delta: timedelta) -> Column:
    """Shift ``ts`` by an exact duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(ts) + delta // timedelta(microseconds=1))


def window_start(ts: Column, size: timedelta = HOUR) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``ts``."""
    seconds = unix_seconds(ts)
    return timestamp_seconds(seconds - pmod(seconds, int(size.total_seconds())))


def utc_date(ts: Column) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def format_snapshot_time(ts: Column) -> Column:
    """Format ``ts`` in UTC as ``yyyy-MM-dd HH:mm:ss``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")


def landing_time(ts: Column) -> Column:
    """Format ``ts`` in UTC as ``yyyy-MM-ddTHH:mm:ss``."""
    return replace(format_snapshot_time(ts), lit(" "), lit("T"))


def clock_time(ts: Column) -> Column:
    """Format ``ts`` in UTC as ``HH:mm:ss``."""
    return substring(format_snapshot_time(ts), -8, 8)


def hour_label(ts: Column) -> Column:
    """Format ``ts`` in UTC as ``HH:mm``. Labels are not unique across days."""
    return substring(format_snapshot_time(ts), -8, 5)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; return null if invalid."""
    with_offset = when(
        text.rlike(rf"{_ISO_LOCAL_PATTERN}\z"), concat(text, lit("Z"))
    ).when(text.rlike(rf"{_ISO_LOCAL_PATTERN}(?:Z|[+-]\d\d:\d\d)\z"), text)
    return with_offset.try_cast("timestamp")


def parse_rfc822_time(text: Column) -> Column:
    """Parse an RSS-style RFC 822 timestamp; return null if invalid. The weekday is ignored, even if wrong."""
    local_time = regexp_extract(text, _RFC_822_PATTERN, 1)
    zone = substring_index(text, " ", -1)
    offsets = create_map(*(lit(part) for pair in ZONE_OFFSETS.items() for part in pair))
    with_offset = concat_ws(
        " ", local_time, coalesce(try_element_at(offsets, zone), zone)
    )
    return try_to_timestamp(
        when(local_time != "", with_offset), lit("d MMM yyyy HH:mm[:ss] Z")
    )


def parse_publish_time(published: Column) -> Column:
    """Parse an entry's RFC 822 or ISO 8601 publish time to whole seconds; return null if invalid."""
    text = strip(published)
    return truncate_to_seconds(coalesce(parse_rfc822_time(text), parse_iso_time(text)))


def normalize_date(published: Column) -> Column:
    """Rewrite non-standard dates into a format :func:`parse_publish_time` accepts; others pass through.

    Years 00 to 89 map to 2000-2089. A missing time zone defaults to UTC, and a missing time to midnight.
    """
    text = strip(published)
    for pattern, replacement in _DATE_NORMALIZATION_RULES:
        text = regexp_replace(text, pattern, replacement)
    return text


def resolve_event_time(
    published: Column, fetched_at: Column, clamp: bool = False
) -> Column:
    """Return an entry's event time: its publish time, or the fetch time if that is missing or invalid.

    A single far-future timestamp advances a stream's watermark past all valid hourly windows. ``clamp``
    prevents this by capping the event time at the fetch time.
    """
    resolve_fn = least if clamp else coalesce
    return resolve_fn(parse_publish_time(published), truncate_to_seconds(fetched_at))
