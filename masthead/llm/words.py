"""Split texts into words, one block of texts at a time, and count word frequencies over a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from masthead.llm.arrays import (
    append_to_rows,
    from_binary_array,
    chunk_by_size,
    to_binary_array,
)

# Input bytes a task processes at a time. Intermediate arrays use tens of times this much memory.
BLOCK_BYTES = 4 << 20

# Longer words are never collected to the Spark driver, so a vocabulary is also bounded in bytes.
MAX_LISTED_WORD_BYTES = 64

ASCII_WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a block of texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    def look_up(self, target_vocabulary: pa.Array, missing: int) -> np.ndarray:
        """Return the index in ``target_vocabulary`` of each word in the texts, or ``missing`` if absent."""
        return (
            pc.index_in(self.vocabulary, target_vocabulary)
            .fill_null(missing)
            .to_numpy()[self.codes]
        )


class WordRule(NamedTuple):
    """Word tokenization settings. Words are delimited by the ASCII ``separators``.

    ``fold`` lowercases A-Z. ``with_end`` appends an empty word to each text as an end marker.
    ``number_repeats`` adds a sequence number to consecutive repeats of a word, making each a distinct word.
    """

    separators: bytes = ASCII_WHITESPACE
    fold: bool = True
    with_end: bool = False
    number_repeats: bool = False

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split an array of texts into words. The array must not contain nulls."""
        words = _tokenize(texts, self.separators, self.fold)
        if self.number_repeats:
            words = _number_repeats(words)
        if self.with_end:
            vocabulary = pa.concat_arrays([words.vocabulary, pa.array([b""])])
            words = TokenizedTexts(
                vocabulary,
                *append_to_rows(words.codes, words.offsets, len(vocabulary) - 1),
            )
        return words


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with at most ``size`` bytes of ``column``, or a single oversized value."""
    # Workers are reused across tasks, so release the Arrow memory that earlier tasks left in the pool.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        for rows in chunk_by_size(pc.binary_length(batch[column]).to_numpy(), size):
            yield batch[rows]


def count_words(docs: DataFrame, rule: WordRule) -> DataFrame:
    """Return each ``word`` (as UTF-8 bytes) and its total ``count``, pre-aggregating each block before the shuffle."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = rule.split(block["text"])
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.record_batch({"word": words.vocabulary, "count": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def collect_frequent_words(counts: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect at most ``limit`` top words from the output of :func:`count_words`, most frequent first.

    Ties are included or excluded together, so the cutoff comes from a histogram of the counts and the
    full vocabulary is never sorted. A corpus of ``n`` words has fewer than ``sqrt(2 n)`` distinct counts.
    """
    candidates = counts.filter(octet_length("word") <= MAX_LISTED_WORD_BYTES)
    histogram = sorted(
        candidates.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    running_totals = accumulate(num_words for _, num_words in histogram)
    cutoff = next(
        (
            count
            for (count, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        0,
    )
    table = candidates.filter(col("count") > cutoff).toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def _tokenize(texts: pa.Array, separators: bytes, lowercase: bool) -> TokenizedTexts:
    data, offsets = from_binary_array(texts, np.uint8)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_start = in_word > prev_in_word[:-1]
    chars = np.frombuffer(
        raw.translate(_LOWERCASE_TABLE if lowercase else None, separators), np.uint8
    )
    words = to_binary_array(
        chars, np.append(np.flatnonzero(is_start[in_word]), len(chars))
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )


def _number_repeats(words: TokenizedTexts) -> TokenizedTexts:
    is_repeat = np.concatenate([[False], words.codes[1:] == words.codes[:-1], [False]])
    is_repeat[words.offsets] = False
    positions = np.flatnonzero(is_repeat)
    run_starts = np.maximum.accumulate(
        np.where(is_repeat[positions - 1], 0, positions - 1)
    )
    keys, key_indices = np.unique(
        (positions - run_starts) << 32 | words.codes[positions], return_inverse=True
    )
    repeat_numbers = pa.array(keys >> 32).cast(pa.string()).cast(pa.binary())
    numbered_words = pc.binary_join_element_wise(
        words.vocabulary.take(keys & 0xFFFFFFFF), repeat_numbers, b" "
    )
    codes = words.codes.copy()
    codes[positions] = len(words.vocabulary) + key_indices
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary, numbered_words]), codes, words.offsets
    )
