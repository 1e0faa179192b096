"""Start streaming queries that write to a store and await their termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from masthead.functions.times import format_interval
from masthead.runtime import settings, get_unset_settings
from masthead.sources.store import Store, Table, batch_load_id

# Use RocksDB because large state, such as a vocabulary, outgrows the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
_CHANGE_LOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# On a mounted disk, the default checkpoint file manager spawns a process for each file it renames.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state store options for a streaming query.

    With ``drain``, the query terminates after processing the input available at startup. Otherwise it
    triggers at the ``every`` interval until stopped. ``state_partitions`` defaults to the session's
    shuffle partitions; an existing checkpoint keeps its original partition count. ``settle=False``
    disables no-data micro-batches, so windows closed by the last batch are not emitted until the next
    batch, which may be in the next run.

    State uses changelog checkpointing, which is cheap to write but is replayed row by row on restart.
    With ``restarts_soon``, RocksDB snapshots are saved instead, which load without a replay.
    """

    drain: bool = False
    every: timedelta = timedelta(seconds=1)
    state_partitions: int | None = None
    settle: bool = True
    restarts_soon: bool = False

    def for_few_keys(self) -> StreamOptions:
        """Return a copy with ``state_partitions``, if set, scaled down for a low-cardinality count.

        Partial aggregation leaves only a few rows per task to reach the state store.
        """
        return replace(
            self,
            state_partitions=self.state_partitions and 1 + self.state_partitions // 32,
        )


CONTINUOUS = StreamOptions()
DRAIN = StreamOptions(drain=True)


def start_stream(
    stream: DataFrame,
    store: Store,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    options: StreamOptions = CONTINUOUS,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint under ``checkpoint_name``."""
    spark = stream.sparkSession
    changelog_settings = {
        _CHANGE_LOG_SETTING: "false" if options.restarts_soon else "true"
    }
    overrides = get_unset_settings(spark, _STATE_SETTINGS | changelog_settings)
    if store.folder.is_mounted():
        overrides |= get_unset_settings(spark, _MOUNTED_DISK_SETTINGS)
    if options.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    if not options.settle:
        overrides["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"

    trigger = (
        {"availableNow": True}
        if options.drain
        else {"processingTime": format_interval(options.every)}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    # A query copies the session config at startup, so the overrides only need to cover start().
    with settings(spark, overrides):
        return writer.start(checkpointLocation=store.checkpoint(checkpoint_name))


def publish_table(
    stream: DataFrame,
    store: Store,
    table: Table,
    output_mode: str = "append",
    options: StreamOptions = CONTINUOUS,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Write a stream to a stored table. Writes are idempotent, so a replayed batch changes nothing.

    In "complete" mode each batch overwrites the table; otherwise it is appended as a load. ``prepare``
    can apply operations unsupported on streams, such as ranking, and must consume all of its input.
    ``after_batch`` is called with each batch ID once that batch is visible in the table.
    """
    write = store.replace if output_mode == "complete" else store.add

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write(table, prepare(batch_df), batch_load_id(batch_id)):
            consume_batch(batch_df)
        store.prune(table)
        if after_batch:
            after_batch(batch_id)

    return start_stream(stream, store, table.name, publish_batch, output_mode, options)


def consume_batch(batch_df: DataFrame) -> None:
    """Write a replayed micro-batch to the noop sink, since Spark commits state only as rows are consumed."""
    batch_df.write.format("noop").mode("append").save()


def await_queries(
    *queries: StreamingQuery,
    first: bool = False,
    tick: Callable[[], None] = lambda: None,
) -> None:
    """Wait for all queries to terminate, or any one if ``first`` is set, calling ``tick`` about once a second.

    Query failures propagate to the caller. All queries are stopped on exit, even after an exception.
    """
    try:
        while True:
            running = [query for query in queries if not query.awaitTermination(0.001)]
            if not running or (first and len(running) < len(queries)):
                return
            tick()
            running[0].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()
