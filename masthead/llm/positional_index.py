"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document. Each row is a segment holding the posting lists for a few megabytes
of text. This spreads frequent terms across all tasks, and neither indexing nor searching shuffles
postings. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
)

from masthead.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    chunk_by_size,
    to_list_array,
)
from masthead.llm.frames import hash_bucket, stage, select_texts
from masthead.llm.words import NOT_ALPHANUMERIC, WordRule, TokenizedTexts, blocks

WORD_RULE = WordRule(NOT_ALPHANUMERIC)

# Positions are word offsets from the start of the segment. `terms` is a space-separated list of words,
# `frequencies` has a 32-bit count per term, and `positions` holds the posting lists in the same order.
SEGMENT_SCHEMA = "doc_ids array<long>, doc_words array<long>, terms binary, frequencies binary, positions binary"

# Parquet write options for an index. Segments are large, and Parquet buffers at least 100 rows by default.
PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_MATCHES_SCHEMA = "segment long, place int, doc_id long, item_id string, starts array<long>, ends array<long>"
_MAX_CANDIDATES_PER_BATCH = 1 << 20


def build_positional_index(docs: DataFrame) -> DataFrame:
    """Index all rows, including duplicates, as numbered segments staged in the shared folder."""

    def build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = WORD_RULE.split(block["text"])
            postings = np.sort(
                words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
            )
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(block["doc_id"], [0, len(block)]),
                    "doc_words": to_list_array(np.diff(words.offsets), [0, len(block)]),
                    "terms": pc.binary_join(
                        to_list_array(words.vocabulary, [0, len(words.vocabulary)]),
                        b" ",
                    ),
                    "frequencies": [np.bincount(words.codes).astype("<u4").tobytes()],
                    "positions": [postings.astype("<u4").tobytes()],
                }
            )

    segments = select_texts(docs).mapInArrow(build_segments, SEGMENT_SCHEMA)
    return stage(segments.withColumn("segment", monotonically_increasing_id()))


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``segment``, ``place`` (position in the segment), ``doc_id`` and ``n_words`` per indexed row."""
    exploded = index.select(
        "segment", posexplode(arrays_zip("doc_ids", "doc_words")).alias("place", "doc")
    )
    return exploded.selectExpr(
        "segment", "place", "doc.doc_ids AS doc_id", "doc.doc_words AS n_words"
    )


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    share_bytes: int = 4 << 20,
) -> DataFrame:
    """Search the corpus for any ``window`` consecutive words of each item (``item_id``, ``text``).

    A shorter item is searched as a single phrase, and an item without words matches nothing. ``slop`` is
    the total number of extra words allowed between the words of a phrase, which must still be in order.

    Each result row identifies a document and an item, and lists the ``starts`` and exclusive ``ends`` of
    matches as zero-based word offsets. A pair may have several rows. Items are broadcast in chunks of about
    ``share_bytes``. Each chunk scans the index once and deduplicates phrases that are repeated under the
    same ``item_id``, including a null one.
    """
    queries = items.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).dropna(subset="text")
    [total_bytes] = queries.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()
    num_chunks = (total_bytes or 0) // share_bytes + 1
    chunk_id = hash_bucket(struct("item_id", "text"), num_chunks)
    chunks = (
        queries.filter(chunk_id == i).distinct().toArrow() for i in range(num_chunks)
    )
    return reduce(
        DataFrame.union, (_search_index(index, chunk, window, slop) for chunk in chunks)
    )


def _search_index(
    index: DataFrame, items: pa.Table, window: int, slop: int
) -> DataFrame:
    broadcast_items = index.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = (
            broadcast_items.value["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        item_codes = item_ids.indices.to_numpy()
        words = WORD_RULE.split(broadcast_items.value["text"].combine_chunks())
        for batch in batches:
            for row in batch.to_struct_array():
                segment = _Segment(row)
                for matched_codes, starts, ends in segment.occurrences(
                    words, item_codes, window, slop
                ):
                    yield segment.report(
                        item_ids.dictionary, matched_codes, starts, ends
                    )

    try:
        return stage(index.mapInArrow(search_partition, _MATCHES_SCHEMA))
    finally:
        broadcast_items.unpersist()


class _Segment:
    """One row of the index, deserialized for searching."""

    def __init__(self, row: pa.StructScalar):
        self._number = row["segment"].as_py()
        self._doc_ids = row["doc_ids"].values
        self._doc_starts = lengths_to_offsets(row["doc_words"].values.to_numpy())
        self._terms = pc.split_pattern(row["terms"], b" ").values
        # The trailing zero is the frequency of any term missing from the segment (term id -1).
        self._frequencies = np.append(
            np.frombuffer(row["frequencies"].as_buffer(), "<u4"), 0
        )
        self._list_starts = lengths_to_offsets(self._frequencies)
        self._positions = np.frombuffer(row["positions"].as_buffer(), "<u4")
        self._postings = np.append(
            offsets_to_row_indices(self._list_starts) << 32 | self._positions,
            np.iinfo(np.int64).max,
        )

    def occurrences(
        self, items: TokenizedTexts, item_codes: np.ndarray, window: int, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of phrase matches as arrays of item codes, start positions and end positions."""
        term_ids = items.look_up(self._terms, missing=-1).astype(np.int64)
        lengths = np.diff(items.offsets)
        missing_cumsum = lengths_to_offsets(term_ids < 0)
        widths = np.minimum(lengths, window)
        for width in np.unique(widths[widths > 0]):
            item_indices = np.flatnonzero(widths == width)
            phrase_counts = lengths[item_indices] - width + 1
            phrase_items = np.repeat(item_indices, phrase_counts)
            phrase_starts = concat_ranges(items.offsets[item_indices], phrase_counts)
            has_all_terms = (
                missing_cumsum[phrase_starts + width] == missing_cumsum[phrase_starts]
            )
            candidates = (
                item_codes[phrase_items[has_all_terms]],
                term_ids[phrase_starts[has_all_terms, None] + np.arange(width)],
            )
            distinct = np.unique(np.column_stack(candidates), axis=0)
            phrase_items = distinct[:, 0]
            phrases = distinct[:, 1:]
            for rows in chunk_by_size(
                self._frequencies[phrases].min(axis=1) * (slop + 1),
                _MAX_CANDIDATES_PER_BATCH,
            ):
                phrase_ids, starts, ends = self._intersect(phrases[rows], slop)
                if len(phrase_ids):
                    yield phrase_items[rows][phrase_ids], starts, ends

    def report(
        self,
        item_ids: pa.Array,
        item_codes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.RecordBatch:
        """Group matches into one row per document and item, with positions relative to the document."""
        doc_indices = self._place(starts)
        pair_keys = doc_indices * len(item_ids) + item_codes
        order = np.lexsort((starts, pair_keys))
        _, first_indices, counts = np.unique(
            pair_keys, return_index=True, return_counts=True
        )
        return pa.record_batch(
            {
                "segment": np.full(len(first_indices), self._number),
                "place": doc_indices[first_indices].astype(np.int32),
                "doc_id": self._doc_ids.take(doc_indices[first_indices]),
                "item_id": item_ids.take(item_codes[first_indices]),
                "starts": to_list_array(
                    (starts - self._doc_starts[doc_indices])[order],
                    lengths_to_offsets(counts),
                ),
                "ends": to_list_array(
                    (ends - self._doc_starts[doc_indices])[order],
                    lengths_to_offsets(counts),
                ),
            }
        )

    def _intersect(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, start and end of each match. ``phrases`` has one row of term ids per phrase."""
        rarest_first = np.argsort(self._frequencies[phrases], axis=1).T
        anchors = phrases[np.arange(len(phrases)), rarest_first[0]]
        phrase_ids = np.repeat(np.arange(len(phrases)), self._frequencies[anchors])
        anchor_positions = self._positions[
            concat_ranges(self._list_starts[anchors], self._frequencies[anchors])
        ]
        starts = (anchor_positions - rarest_first[0][phrase_ids])[:, None] - np.arange(
            slop + 1
        )
        phrase_ids, starts = np.divmod(
            np.unique((phrase_ids[:, None] << 32 | starts)[starts >= 0]), 1 << 32
        )

        for offsets in rarest_first[1:]:
            min_positions = starts + offsets[phrase_ids]
            within_slop = (
                self._next(phrases[phrase_ids, offsets[phrase_ids]], min_positions)
                <= min_positions + slop
            )
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]

        # Every term is within slop of its expected position. Now verify the exact start and the term order.
        ends = starts
        for offset, term_ids in enumerate(phrases.T):
            positions = self._next(term_ids[phrase_ids], ends)
            within_slop = positions <= starts + offset + (slop if offset else 0)
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
            ends = positions[within_slop] + 1
        same_doc = self._place(starts) == self._place(ends - 1)
        return phrase_ids[same_doc], starts[same_doc], ends[same_doc]

    def _next(self, term_ids: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value past all positions."""
        return self._postings[
            np.searchsorted(self._postings, term_ids << 32 | min_positions)
        ] - (term_ids << 32)

    def _place(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._doc_starts, positions, "right") - 1
