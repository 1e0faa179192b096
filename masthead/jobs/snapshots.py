"""Publish snapshots and board payloads as JSON for a web tier to serve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from masthead import schemas
from masthead.operators.dashboard import Counts
from masthead.operators.snapshots import (
    board_payloads,
    build_snapshot,
    get_snapshot_or_placeholder,
    page_payload,
    parse_snapshots,
)
from masthead.operators.summaries import PROMPT
from masthead.sources.providers import Provider
from masthead.sources.store import Store, Table

SNAPSHOT = Table("snapshot", schemas.SNAPSHOT, file_format="json")
PAGE = Table("page", f"{schemas.SNAPSHOT}, llm_summary string", file_format="json")
BOARD_PAYLOADS = Table(
    "board_payloads",
    f"board string, snapshot_id bigint, {schemas.SNAPSHOT}, llm_summary string",
    file_format="json",
)


def write_snapshot(store: Store, counts: Counts) -> None:
    """Publish the counts as a single JSON object, atomically replacing the previous snapshot."""
    store.replace(SNAPSHOT, build_snapshot(counts))
    store.prune(SNAPSHOT)


def read_snapshot(store: Store) -> DataFrame:
    """Return the latest snapshot as a single row, or a placeholder if none exists yet."""
    return get_snapshot_or_placeholder(store.read(SNAPSHOT))


def serve_page(
    store: Store, providers: Sequence[Provider] = (), prompt: str = PROMPT
) -> None:
    """Write the latest snapshot with a precomputed summary to ``page``, so readers never call an LLM provider."""
    store.replace(PAGE, page_payload(read_snapshot(store), providers, prompt))


def serve_boards(
    store: Store,
    snapshot_files: DataFrame,
    providers: Sequence[Provider] = (),
    prompt: str = PROMPT,
) -> None:
    """Write each board's payload to ``board_payloads``, one JSON object per line."""
    store.replace(
        BOARD_PAYLOADS,
        board_payloads(parse_snapshots(snapshot_files), providers, prompt),
    )
