"""Encode texts as token ids on the executors, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from masthead.llm.arrays import append_to_rows, from_list_array, chunk_by_size
from masthead.llm.words import ASCII_WHITESPACE, WordRule

# DataFrames store a token id sequence as a binary value of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 64 << 20
_MAX_BYTES_PER_CALL = 64 << 10
_TOKEN_ID_LIST_TYPE = pa.list_(pa.uint32())
_PROBE_WORDS = ("It", "'s", "12", "3,", "...", "Été", "́a", "中文", "end.")


class TextEncoder:
    """Encodes each text without special tokens and appends ``end_id``.

    The tokenizer file is read on the Spark driver and broadcast, so executors need no local copy.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets for a block of texts. Call from within a task."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = self._shared.value
        if "worker" not in state:
            state["worker"] = _WorkerEncoder(state["definition"])
        return append_to_rows(*state["worker"].encode(texts), self.end_id)


class _WorkerEncoder:
    """Encodes and caches distinct words if the tokenizer discards whitespace; otherwise encodes whole texts."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = pa.schema(
            {"word": pa.binary(), "ids": _TOKEN_ID_LIST_TYPE}
        ).empty_table()
        self._by_word = self._drops_white_space()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return from_list_array(self._ask(texts))
        words = WordRule(fold=False).split(texts)
        ids, word_offsets = from_list_array(
            self._recall(words.vocabulary).take(words.codes)
        )
        return ids, word_offsets[words.offsets]

    def _recall(self, words: pa.Array) -> pa.ChunkedArray:
        indices = pc.index_in(self._memo["word"], words)
        cache_hits = indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        new_ids = self._ask(words.take(cache_misses))
        ids = pa.chunked_array(
            self._memo["ids"].filter(indices.is_valid()).chunks + new_ids.chunks,
            _TOKEN_ID_LIST_TYPE,
        )
        if self._memo.nbytes < _MAX_CACHE_BYTES:
            self._memo = pa.concat_tables(
                [
                    self._memo,
                    pa.table({"word": words.take(cache_misses), "ids": new_ids}),
                ]
            )
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _ask(self, texts: pa.Array) -> pa.ChunkedArray:
        raw = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        chunks = []
        for rows in chunk_by_size(
            pc.binary_length(texts).to_numpy(), _MAX_BYTES_PER_CALL
        ):
            decoded = [text.decode(errors="replace") for text in raw[rows]]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_ID_LIST_TYPE)
            )
        return pa.chunked_array(chunks, _TOKEN_ID_LIST_TYPE)

    def _drops_white_space(self) -> bool:
        per_word_ids = from_list_array(self._ask(pa.array(_PROBE_WORDS)))[0].tolist()
        separators = [*ASCII_WHITESPACE.decode(), ASCII_WHITESPACE.decode()]
        joined_ids = self._ask(
            pa.array([sep.join(["", *_PROBE_WORDS, ""]) for sep in separators])
        )
        return all(ids == per_word_ids for ids in joined_ids.to_pylist())
