"""Persisted daily vocabulary digests, used to estimate vocabulary growth."""

from __future__ import annotations

from masthead.operators.keywords import DEFAULT_RULE, KeywordRule
from masthead.operators.sketches import (
    build_daily_vocabulary_sketches,
    merge_daily_digests,
)
from masthead.sources.store import Load, Store, Table

VOCABULARY_DIGESTS = Table(
    "vocabulary_digests", "day date, digest binary", merge_daily_digests
)


def merge_vocabulary_digests(
    store: Store, load: Load, rule: KeywordRule = DEFAULT_RULE
) -> bool:
    """Merge a load of headlines into the daily digests. Returns False if the load was already applied."""
    return store.add(
        VOCABULARY_DIGESTS,
        build_daily_vocabulary_sketches(load.rows, rule),
        load.load_id,
    )
