"""Versioned result tables that apply each load exactly once.

A table is a directory with one subdirectory per load, named ``version=<number>.<kind>.<load id>``. A
single atomic rename both publishes a load's rows and records it as applied, so an interrupted write
leaves the table unchanged and retries are idempotent. A ``full`` version is a snapshot of the table;
``part`` versions are the deltas since then. Versions are grouped into numbered ``shelf`` partitions so
that a writer can find the latest without listing them all. In an append-only table, the last version in
a shelf partition is a ``bundle``, a compacted replacement for all of its parts. Each table supports one
writer at a time.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from masthead.runtime import create_empty_df, new_work_folder
from masthead.sources.files import Folder

# Compact a keyed table once its deltas reach this multiple of the last snapshot's size, or this count.
COMPACTION_RATIO = 2
MAX_PARTS = 24

SHELF_VERSIONS = 512

# How long a superseded version is retained for readers that are still using it.
READER_GRACE_PERIOD = timedelta(minutes=30)

_BATCH_PREFIX = "micro-batch-"
_METADATA_FILE = "_note"


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Without ``merge``, the table is append-only. With it, the table is keyed: ``merge`` reduces the rows of
    several loads to one row per key, and must give the same result however the loads are grouped.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``df`` to match the table schema."""
        return df.to(self._row_type)

    @cached_property
    def _row_type(self) -> StructType:
        return StructType.fromDDL(self.schema)


class Load(NamedTuple):
    """A batch of rows with an ID that is stable across retries."""

    load_id: str
    rows: DataFrame


def batch_load_id(batch_id: int) -> str:
    """Return the load ID for a micro-batch. A stream can only ever retry its latest batch."""
    return f"{_BATCH_PREFIX}{batch_id}"


class _Version(NamedTuple):
    table: str
    number: int
    kind: str
    load_id: str

    @property
    def shelf(self) -> str:
        return f"{self.table}/shelf={self.number // SHELF_VERSIONS:06d}"

    @property
    def name(self) -> str:
        return f"{self.shelf}/version={self.number:08d}.{self.kind}.{self.load_id}"


class Store:
    """A directory of named tables and the checkpoints of the streams that write to them.

    Keyed and replaced tables are registered as temp views after each write, named ``view_prefix`` plus the
    table name. Append-only tables are registered only on request, because their listing cost keeps growing.
    """

    def __init__(self, spark: SparkSession, path: str, view_prefix: str = ""):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._view_prefix = view_prefix
        self._superseded_at: dict[_Version, float] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the session's shared working directory."""
        return cls(spark, new_work_folder(spark, label))

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.folder.path_of(f"checkpoints/{stream_name}")

    def has_load(self, table: Table, load_id: str) -> bool:
        """Return whether the load has already been applied to the table."""
        candidates = islice(
            self._loads(table), 1 if load_id.startswith(_BATCH_PREFIX) else None
        )
        return any(version.load_id == load_id for version in candidates)

    def add(
        self, table: Table, df: DataFrame, load_id: str | None = None, note: str = ""
    ) -> bool:
        """Append a load, or merge it into a keyed table. Return False if it was already applied.

        For a keyed table, keys must be unique within the load. Loads that are small relative to the table
        are written as deltas and merged on read, so write cost scales with load size. ``note`` is a short
        metadata string committed atomically with the rows.
        """
        if load_id and self.has_load(table, load_id):
            return False
        kind = "part"
        if table.merge:
            if not (versions := self._current(table)):
                kind = "full"
            elif self._rewrite_is_due(versions):
                kind = "full"
                df = table.merge(
                    self._scan(table, versions).unionByName(table.conform(df))
                )
        else:
            self._bundle_full_shelf(table)
        self._commit(table, kind, load_id, df, note)
        return True

    def replace(self, table: Table, df: DataFrame, load_id: str | None = None) -> bool:
        """Replace the table's contents. Return False if ``load_id`` was already applied."""
        if load_id and self.has_load(table, load_id):
            return False
        self._commit(table, "full", load_id, df, "")
        return True

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents; empty if nothing has been committed yet."""
        versions = self._current(table)
        df = self._scan(table, versions)
        return table.merge(df) if table.merge and len(versions) > 1 else df

    def read_unmerged(self, table: Table) -> DataFrame:
        """Read a keyed table without merging. Each key has at most ``MAX_PARTS + 1`` rows."""
        return self._scan(table, self._current(table))

    def read_last_load(self, table: Table) -> DataFrame:
        """Read the rows appended by the latest load."""
        return self._scan(table, list(islice(self._loads(table), 1)))

    def last_note(self, table: Table) -> str:
        """Return the latest load's metadata note, or an empty string if it has none."""
        latest = next(self._loads(table), None)
        note_path = latest and f"{latest.name}/{_METADATA_FILE}"
        return (
            self.folder.read_text(note_path)
            if note_path and self.folder.exists(note_path)
            else ""
        )

    def register(self, table: Table) -> None:
        """Register the table's current contents as a temp view in this session."""
        self.read(table).createOrReplaceTempView(self._view_prefix + table.name)

    def prune(self, table: Table, grace: timedelta = READER_GRACE_PERIOD) -> None:
        """Delete versions written by this instance that were superseded at least ``grace`` ago.

        This also removes the record of their load IDs, so it is only safe for writers that never retry
        anything but their latest load, such as streams.
        """
        cutoff = time.monotonic() - grace.total_seconds()
        for version, superseded_at in list(self._superseded_at.items()):
            if version.table == table.name and superseded_at <= cutoff:
                self.folder.discard(version.name)
                del self._superseded_at[version]

    def _newest_first(self, table: Table) -> Iterator[_Version]:
        pattern = re.compile(r"version=(\d+)\.(full|part|bundle)\.(.+)")
        for shelf_dir in reversed(self.folder.names(table.name)):
            matches = filter(
                None,
                map(pattern.fullmatch, self.folder.names(f"{table.name}/{shelf_dir}")),
            )
            yield from sorted(
                (_Version(table.name, int(m[1]), m[2], m[3]) for m in matches),
                reverse=True,
            )

    def _loads(self, table: Table) -> Iterator[_Version]:
        return (
            version for version in self._newest_first(table) if version.kind != "bundle"
        )

    def _current(self, table: Table) -> list[_Version]:
        """Return the latest snapshot and the deltas after it, using compacted versions where they exist."""
        versions = []
        for version in self._newest_first(table):
            if not versions or (versions[-1].kind, versions[-1].shelf) != (
                "bundle",
                version.shelf,
            ):
                versions.append(version)
            if version.kind == "full":
                break
        return versions[::-1]

    def _bundle_full_shelf(self, table: Table) -> None:
        """Compact a shelf partition's small files into its last version, rewriting each row at most once."""
        versions = self._newest_first(table)
        latest = next(versions, None)
        if not latest or (latest.number + 2) % SHELF_VERSIONS:
            return
        shelf_versions = [
            latest,
            *takewhile(lambda version: version.shelf == latest.shelf, versions),
        ]
        if all(version.kind == "part" for version in shelf_versions):
            df = self._scan(table, shelf_versions).hint(
                "rebalance", *table.partition_by
            )
            self._commit(table, "bundle", None, df, "")
            self._superseded_at.update(dict.fromkeys(shelf_versions, time.monotonic()))

    def _rewrite_is_due(self, versions: list[_Version]) -> bool:
        snapshot_size, *delta_sizes = (
            self.folder.size(version.name) for version in versions
        )
        return (
            len(delta_sizes) >= MAX_PARTS
            or sum(delta_sizes) >= COMPACTION_RATIO * snapshot_size
        )

    def _scan(self, table: Table, versions: list[_Version]) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, table.schema)
        paths = [self.folder.path_of(version.name) for version in versions]
        reader = self.spark.read.option("basePath", self.folder.path_of(table.name))
        return reader.load(paths, table.file_format, table.schema).drop(
            "shelf", "version"
        )

    def _commit(
        self, table: Table, kind: str, load_id: str | None, df: DataFrame, note: str
    ) -> None:
        load_id = load_id or uuid.uuid4().hex
        if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
            raise ValueError(
                f"a load id may hold letters, digits, '_', '.' and '-': {load_id!r}"
            )
        superseded = self._current(table) if kind == "full" else []
        latest = superseded[-1] if superseded else next(self._newest_first(table), None)
        version = _Version(
            table.name, latest.number + 1 if latest else 1, kind, load_id
        )
        with self.folder.staging() as staging_dir:
            writer = table.conform(df).write.partitionBy(list(table.partition_by))
            writer.save(
                self.folder.path_of(staging_dir),
                table.file_format,
                ignoreNullFields=False,
            )
            if note:
                self.folder.write_text(f"{staging_dir}/{_METADATA_FILE}", note)
            self.folder.create(version.shelf)
            self.folder.commit(staging_dir, version.name)
        self._superseded_at.update(dict.fromkeys(superseded, time.monotonic()))
        if table.merge or kind == "full":
            self.register(table)
