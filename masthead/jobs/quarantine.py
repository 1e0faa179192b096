"""Validate landed lines: parse valid ones into typed rows and quarantine invalid ones with a reason."""

from __future__ import annotations

from pyspark.sql.functions import col, when

from masthead import schemas
from masthead.runtime import cached
from masthead.sources.landing import parse_lines
from masthead.sources.store import Load, Store, Table

VALID_HEADLINES = Table("valid_headlines", schemas.POLLED_HEADLINES)
QUARANTINE = Table("quarantine", "poll_id bigint, line string, reason string")


def quarantine_lines(store: Store, load: Load) -> None:
    """Split a load's ``(poll_id, line)`` rows into ``valid_headlines`` and ``quarantine``.

    Blank lines are dropped. Replaying a load is idempotent, and completes it if it was interrupted
    between the two table writes.
    """
    is_invalid = col("reason").isNotNull()
    parsed = parse_lines(load.rows).withColumnRenamed("defect", "reason")
    with cached(parsed.withColumn("line", when(is_invalid, col("line")))) as lines:
        store.add(VALID_HEADLINES, lines.filter(~is_invalid), load.load_id)
        store.add(QUARANTINE, lines.filter(is_invalid), load.load_id)
