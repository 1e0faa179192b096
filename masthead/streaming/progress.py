"""Read-only access to a file stream's progress, as recorded in its Spark checkpoint."""

from __future__ import annotations

import json

from pyspark.sql.functions import col

from masthead.sources.files import Folder
from masthead.sources.polls import collect_poll_ids, extract_poll_id
from masthead.sources.store import Store


class StreamProgress:
    """Reads the stream checkpoint saved in the store under ``name``."""

    def __init__(self, store: Store, name: str):
        self._spark = store.spark
        self._folder = Folder(store.spark, store.checkpoint(name))

    def polls(self) -> list[int]:
        """Return the IDs of all polls assigned to a batch so far."""
        return self._polls_in("sources/0")

    def batch_count(self) -> int:
        """Return the number of batches in the file source log. Log files are only listed, not read."""
        return max(
            (
                int(name.partition(".")[0]) + 1
                for name in self._folder.names("sources/0")
            ),
            default=0,
        )

    def polls_of_batch(self, batch_id: int) -> list[int]:
        """Return a batch's poll IDs in ascending order."""
        log_offset = self._plan(batch_id)["logOffset"]
        name = f"sources/0/{log_offset}"
        return self._polls_in(
            name if self._folder.exists(name) else f"{name}.compact",
            f"batchId = {log_offset}",
        )

    def late_before(self, batch_id: int) -> int:
        """Return the watermark Spark uses to drop this batch's late rows, in epoch milliseconds.

        This is the watermark that the previous batch used to emit its windows.
        """
        return self._plan(batch_id - 1)["batchWatermarkMs"] if batch_id else 0

    def _plan(self, batch_id: int) -> dict:
        _, metadata, offset, *_ = self._folder.read_text(
            f"offsets/{batch_id}"
        ).splitlines()
        return json.loads(metadata) | json.loads(offset)

    def _polls_in(self, name: str, condition: str = "true") -> list[int]:
        if not self._folder.exists(name):
            return []
        files = self._spark.read.json(
            self._folder.path_of(name), "path string, batchId long"
        )
        return collect_poll_ids(
            files.filter(condition).select(extract_poll_id(col("path"))).dropna()
        )
