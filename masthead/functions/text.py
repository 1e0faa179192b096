"""Column expressions for stripping, tokenising, joining and truncating text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    when,
)

from masthead.functions.evaluation import bind_once

# Characters with the Unicode White_Space property. Spark's built-in trim only removes U+0020.
UNICODE_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ELLIPSIS = "..."
MAX_SUMMARY_WORDS = 80
PREVIEW_WIDTH = 80


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(UNICODE_WHITESPACE))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only Unicode whitespace."""
    return text.isNull() | (strip(text) == "")


def normalize_text(text: Column) -> Column:
    """Lowercase ``text`` and remove all characters except a-z and ASCII whitespace.

    Removal does not split words: "north-east" becomes "northeast" and "Café" becomes "caf".
    """
    return regexp_replace(lower(text), r"[^a-z\s]+", "")


def split_words(text: Column) -> Column:
    """Split on runs of ASCII whitespace. Leading or trailing whitespace produces an empty token."""
    return split(text, r"\s+")


def split_unicode_words(text: Column) -> Column:
    """Split ``text`` on Unicode whitespace without producing empty tokens."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def truncate_words(
    text: Column, limit: int = MAX_SUMMARY_WORDS, squeeze: bool = False
) -> Column:
    """Truncate ``text`` to its first ``limit`` words, joined by single spaces and followed by "...".

    Text within the limit is returned unchanged, unless ``squeeze`` is set to collapse its whitespace too.
    """
    return bind_once(
        split_unicode_words(text),
        lambda words: join_truncated_words(words, limit, None if squeeze else text),
    )


def join_truncated_words(
    words: Column, limit: int, if_short: Column | None = None
) -> Column:
    """Like :func:`truncate_words` for a word array. Returns ``if_short``, if given, when within the limit."""
    truncated = concat(array_join(F.slice(words, 1, limit), " "), lit(ELLIPSIS))
    full_text = array_join(words, " ") if if_short is None else if_short
    return when(array_size(words) > limit, truncated).otherwise(full_text)


def truncate_chars(text: Column, width: int = PREVIEW_WIDTH) -> Column:
    """Truncate text longer than ``width`` code points to exactly ``width``, including a trailing "..."."""
    truncated = concat(substring(text, 1, width - len(ELLIPSIS)), lit(ELLIPSIS))
    return when(length(text) > width, truncated).otherwise(text)


def drop_null_items(items: Column) -> Column:
    """Remove null elements from an array. A null array becomes an empty array."""
    return coalesce(array_compact(items), array())


def join_keywords(keywords: Column, limit: int) -> Column:
    """Join the first ``limit`` non-null keywords with a comma and a space."""
    return array_join(F.slice(drop_null_items(keywords), 1, limit), ", ")
