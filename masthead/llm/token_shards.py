"""Store token ids as raw binary shards, with constant-time document lookup by id.

A token directory contains:

``NNNNN.ids``
    A shard of raw little-endian 16-bit or 32-bit token ids. Documents are sorted by ascending ``doc_id``
    across the numbered shards, so a trainer can read them as one contiguous array.
``NNNNN.hash``, ``NNNNN.slots``
    An index partition: a minimal perfect hash of its document ids, and one fixed-size record per slot
    with the id's fingerprint and the location of its tokens. Fingerprints are collision-free, so lookups
    have no false positives. A task loads a whole partition into memory, so partition size is bounded.
``manifest.json``
    The token id dtype, the token count of each shard and the number of index partitions.

Executors read and write the files directly through PyArrow file systems. A lost executor may leave
behind a temporary ``.unfinished`` file, which readers ignore.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from masthead.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    chunk_by_size,
    to_binary_array,
)
from masthead.llm.frames import hash_bucket, stage, select_texts
from masthead.llm.perfect_hash import PerfectHash
from masthead.llm.tokenizer import TOKEN_ID_DTYPE, TextEncoder
from masthead.llm.words import BLOCK_BYTES, blocks
from masthead.sources.files import Folder

# An index partition takes 28 bytes per key.
KEYS_PER_PART = 1 << 20

_MANIFEST_FILE = "manifest.json"
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
_LOCATION_FIELDS = ("shard", "offset", "n_tokens")
_LOCATIONS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_SPARK_HASH_SEED = 42


def write_token_shards(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    shards: int | None = None,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenShards:
    """Tokenize all documents and write them atomically to the new directory ``path``.

    Writes one shard per shuffle partition, or at most ``shards``. The index has one partition per shard,
    or more if needed to limit each to about ``keys_per_part`` documents. An empty text is stored as just
    the end token. Rows are deduplicated by ``doc_id``, keeping the text that sorts first.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    folder = Folder(docs.sparkSession, parent or ".")
    if folder.exists(name):
        raise FileExistsError(path)
    id_dtype = np.dtype("<u2") if encoder.largest_id < 1 << 16 else TOKEN_ID_DTYPE
    partitioned = select_texts(docs).repartitionByRange(
        *([shards] if shards else []), "doc_id"
    )
    with folder.staging() as staging_dir:
        folder.create(staging_dir)
        files = _ShardFiles(folder.uri(staging_dir))
        locations = stage(
            _write_payload(
                partitioned.sortWithinPartitions("doc_id", "text"),
                files,
                encoder,
                id_dtype,
            )
        )
        shard_sizes = dict(locations.groupBy("shard").sum("n_tokens").collect())
        shard_tokens = [
            shard_sizes.get(shard, 0)
            for shard in range(max(shard_sizes, default=0) + 1)
        ]
        num_parts = max(len(shard_tokens), math.ceil(locations.count() / keys_per_part))
        _write_index(locations, files, num_parts)
        manifest = {
            "id_type": id_dtype.str,
            "end_id": encoder.end_id,
            "shard_tokens": shard_tokens,
            "index_parts": num_parts,
        }
        folder.write_text(f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(manifest))
        folder.commit(staging_dir, name)
    return TokenShards(docs.sparkSession, path)


class TokenShards:
    """Reader for a token directory."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        manifest = json.loads(folder.read_text(_MANIFEST_FILE))
        self._files = _ShardFiles(folder.uri())
        self._id_type = np.dtype(manifest["id_type"])
        self._parts = manifest["index_parts"]
        self._shards = len(manifest["shard_tokens"])
        self._shard_starts = lengths_to_offsets(manifest["shard_tokens"])
        self._hashes: dict[int, PerfectHash] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Takes two reads once its partition's hash is cached."""
        key = np.array([doc_id], "<i8")
        part = (
            int.from_bytes(
                xxhash.xxh64_digest(key.tobytes(), _SPARK_HASH_SEED), signed=True
            )
            % self._parts
        )
        if part not in self._hashes:
            self._hashes[part] = PerfectHash.from_bytes(self._files.read(part, "hash"))
        [slot] = self._hashes[part].slots(splitmix64(key))
        if slot < 0:
            return None
        [record] = self._files.read_items(part, "slots", _SLOT_DTYPE, [slot], [1])
        if record["fingerprint"] != splitmix64(key)[0]:
            return None
        shard, offset, n_tokens = (record[field] for field in _LOCATION_FIELDS)
        return self._files.read_items(shard, "ids", self._id_type, [offset], [n_tokens])

    def read(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each distinct stored ``doc_id`` in ``keys``.

        ``start`` is the document's global token offset across all shards.
        """
        doc_ids = keys.select(col("doc_id").cast("long")).dropna().distinct()
        locations = doc_ids.groupBy(hash_bucket("doc_id", self._parts)).applyInArrow(
            lambda key, group: self._locate(key[0].as_py(), group["doc_id"].to_numpy()),
            _LOCATIONS_SCHEMA,
        )
        by_shard = locations.repartitionById(
            self._shards, "shard"
        ).sortWithinPartitions("shard", "offset")
        return by_shard.mapInArrow(
            self._fetch, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _locate(self, part: int, keys: np.ndarray) -> pa.Table:
        slots = PerfectHash.from_bytes(self._files.read(part, "hash")).slots(
            splitmix64(keys)
        )
        keys, slots = keys[slots >= 0], slots[slots >= 0]
        records = np.frombuffer(self._files.read(part, "slots"), _SLOT_DTYPE)[slots]
        locations = pa.table(
            {
                "doc_id": keys,
                **{field: records[field].copy() for field in _LOCATION_FIELDS},
            }
        )
        return locations.filter(records["fingerprint"] == splitmix64(keys))

    def _fetch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids, offsets, lengths = (
                batch[field].to_numpy() for field in _LOCATION_FIELDS
            )
            for rows in chunk_by_size(lengths * TOKEN_ID_DTYPE.itemsize, BLOCK_BYTES):
                ids = self._files.read_items(
                    shard_ids[0], "ids", self._id_type, offsets[rows], lengths[rows]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "start": self._shard_starts[shard_ids[0]] + offsets[rows],
                        "n_tokens": lengths[rows],
                        "ids": to_binary_array(
                            ids.astype(TOKEN_ID_DTYPE),
                            lengths_to_offsets(lengths[rows]),
                        ),
                    }
                )


class _ShardFiles:
    """Reads and writes the numbered shard and index files of a token directory. Usable on executors."""

    def __init__(self, uri: str):
        self._uri = uri

    @contextmanager
    def create(self, file_number: int, extension: str) -> Iterator[pa.NativeFile]:
        """Write to a temp file per task attempt, then rename it. All successful attempts write identical bytes."""
        fs, path = self._resolve(file_number, extension)
        temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
        with fs.open_output_stream(temp_path) as stream:
            yield stream
        fs.move(temp_path, path)

    def read(self, file_number: int, extension: str) -> bytes:
        fs, path = self._resolve(file_number, extension)
        with fs.open_input_stream(path) as stream:
            return stream.read()

    def read_items(
        self,
        file_number: int,
        extension: str,
        dtype: np.dtype,
        offsets: Iterable[int],
        lengths: Iterable[int],
    ) -> np.ndarray:
        fs, path = self._resolve(file_number, extension)
        with fs.open_input_file(path) as file:
            chunks = [
                file.read_at(n * dtype.itemsize, offset * dtype.itemsize)
                for offset, n in zip(offsets, lengths)
            ]
        return np.frombuffer(b"".join(chunks), dtype)

    def _resolve(self, file_number: int, extension: str) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(f"{self._uri}/{file_number:05d}.{extension}")


def _write_payload(
    sorted_docs: DataFrame, files: _ShardFiles, encoder: TextEncoder, id_dtype: np.dtype
) -> DataFrame:
    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_blocks = blocks(_deduplicate_by_doc_id(batches))
        if (first_block := next(doc_blocks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with files.create(shard, "ids") as stream:
            for block in chain([first_block], doc_blocks):
                ids, offsets = encoder.encode(block["text"])
                stream.write(ids.astype(id_dtype).tobytes())
                location_cols = [
                    np.full(len(block), shard, np.int32),
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(
                    [block["doc_id"], *location_cols], ["doc_id", *_LOCATION_FIELDS]
                )
                tokens_written += len(ids)

    return sorted_docs.mapInArrow(write_shard, _LOCATIONS_SCHEMA)


def _deduplicate_by_doc_id(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    last_doc_id = None
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        is_first = np.concatenate(
            [[doc_ids[0] != last_doc_id], doc_ids[1:] != doc_ids[:-1]]
        )
        yield batch if is_first.all() else batch.filter(is_first)
        last_doc_id = doc_ids[-1]


def _write_index(locations: DataFrame, files: _ShardFiles, num_parts: int) -> None:
    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = np.concatenate(
            [np.empty(0, _SLOT_DTYPE), *map(_to_slot_records, batches)]
        )
        perfect_hash = PerfectHash.build(records["fingerprint"])
        records_by_slot = records[
            np.argsort(perfect_hash.slots(records["fingerprint"]))
        ]
        for extension, content in (
            ("hash", perfect_hash.to_bytes()),
            ("slots", records_by_slot.tobytes()),
        ):
            with files.create(TaskContext.get().partitionId(), extension) as stream:
                stream.write(content)
        yield pa.record_batch({"keys": [len(records)]})

    # Add a marker row per partition so that files are also written for partitions with no keys.
    markers = locations.sparkSession.range(num_parts).select(
        col("id").cast("int").alias("part")
    )
    rows = locations.withColumn("part", hash_bucket("doc_id", num_parts)).unionByName(
        markers, allowMissingColumns=True
    )
    rows.repartitionById(num_parts, "part").mapInArrow(
        write_partition, "keys long"
    ).collect()


def _to_slot_records(locations: pa.RecordBatch) -> np.ndarray:
    locations = locations.drop_null()
    columns = [
        splitmix64(locations["doc_id"].to_numpy()),
        *(locations[field].to_numpy() for field in _LOCATION_FIELDS),
    ]
    return np.rec.fromarrays(columns, _SLOT_DTYPE)
