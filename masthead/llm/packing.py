"""Pack tokenised documents into training sequences for a fixed context window, with little padding.

:func:`split_documents` splits documents into pieces, :func:`pack_pieces` assigns each piece a sequence
and offset, and :func:`assemble_sequences` concatenates and pads them. Only documents longer than the
window are split.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from masthead.llm.arrays import concat_ranges, to_binary_array
from masthead.llm.frames import hash_bucket, stage_lookup_table, stage, select_texts
from masthead.llm.packing_plan import Pattern, plan_sequences
from masthead.llm.tokenizer import TOKEN_ID_DTYPE, TextEncoder
from masthead.llm.words import blocks

CONTEXT_WINDOW = 4096

# For planning, lengths are bucketed into a few hundred sizes by rounding up to six significant bits,
# adding less than 1/256 of the window. This costs about 1% in padding.
_SIZE_BITS = 6
_STEPS_PER_WINDOW = 256

# Pieces of the same size are ranked in salt buckets (lanes) so that a common size does not skew one task.
_MIN_LANES = 64
_PIECES_PER_LANE = 1_000_000

_ASSIGNMENT_COLUMNS = (
    "size",
    "first_rank",
    "stop_rank",
    "first_sequence",
    "per_sequence",
)


def split_documents(
    docs: DataFrame, encoder: TextEncoder, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``window`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` for each piece. A document yields
    as many full windows as possible, then its remainder. An empty text yields one piece containing the
    end-of-text token id. Duplicate rows are kept.
    """

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids, offsets = encoder.encode(block["text"])
            lengths = np.diff(offsets)
            piece_counts = -(-lengths // window)
            rows = np.repeat(np.arange(len(block)), piece_counts)
            starts = window * concat_ranges(0, piece_counts)
            piece_offsets = np.append(offsets[rows] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(rows),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": lengths[rows],
                    "ids": to_binary_array(
                        ids.astype(TOKEN_ID_DTYPE, copy=False), piece_offsets
                    ),
                }
            )

    return select_texts(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, window: int = CONTEXT_WINDOW, max_depth: int = 3
) -> DataFrame:
    """Assign every row a ``sequence_id`` (consecutive from 0) and an ``offset`` (contiguous from 0).

    Each row needs a ``length`` from 1 to ``window``. A row hash breaks ties, so the result does not depend
    on the input partitioning. Assignments are computed from lengths alone and then joined back to the
    rows. The driver holds only the size histogram and the packing plan, both bounded by the window size.
    """
    wrapped = pieces.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    staged = stage(wrapped.withColumn("row", monotonically_increasing_id()))
    size = _round_up_length(col("piece.length"), window).alias("size")
    piece_sizes = stage(
        staged.select("row", "piece.length", size, xxhash64("piece").alias("hash"))
    )
    placements = stage_lookup_table(_place(piece_sizes, window, max_depth))
    return staged.join(placements, "row").select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed_pieces: DataFrame, window: int = CONTEXT_WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate and pad the pieces of each sequence.

    Returns ``sequence_id``, ``n_tokens``, ``doc_ids``, ``starts``, ``lengths`` and ``ids``. A sequence is
    padded to the window size unless its length is a power of two. The three array columns describe its
    pieces in order, for masking cross-document attention.
    """
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.start").alias("starts"),
        col("pieces.length").alias("lengths"),
        rpad(
            ids,
            padded_length * TOKEN_ID_DTYPE.itemsize,
            lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
    )


def _round_up_length(length: Column, window: int) -> Column:
    step = F.pow(lit(2), F.length(F.bin(length)) - _SIZE_BITS).cast("long")
    step = greatest(least(step, lit(window // _STEPS_PER_WINDOW)), lit(1))
    return when(
        length.between(1, window), least(length + pmod(-length, step), lit(window))
    )


def _place(piece_sizes: DataFrame, window: int, max_depth: int) -> DataFrame:
    histogram = dict(piece_sizes.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {window}")
    assignments = piece_sizes.sparkSession.createDataFrame(
        _build_assignments(plan_sequences(histogram, window, max_depth))
    )
    n_salt_buckets = max(
        _MIN_LANES, max(histogram.values(), default=0) // _PIECES_PER_LANE
    )

    matched = _rank_within_size(piece_sizes, n_salt_buckets).join(
        broadcast(assignments), "size"
    )
    matched = matched.filter("rank >= first_rank AND rank < stop_rank")
    assigned = matched.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    )
    return assigned.select(
        "row", "sequence_id", (cumulative_length - col("length")).alias("offset")
    )


def _build_assignments(plan: Mapping[Pattern, int]) -> pa.Table:
    """Map a range of piece ranks to a range of sequence ids for each pattern and size."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + per_sequence * n_sequences,
                    first_sequence,
                    per_sequence,
                )
            )
            next_rank[size] += per_sequence * n_sequences
        first_sequence += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_ASSIGNMENT_COLUMNS)).T),
        _ASSIGNMENT_COLUMNS,
    )


def _rank_within_size(piece_sizes: DataFrame, n_salt_buckets: int) -> DataFrame:
    salted = piece_sizes.withColumn("lane", hash_bucket("hash", n_salt_buckets))
    preceding_count = F.sum("count").over(
        Window.partitionBy("size").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("size", "lane")
        .count()
        .select("size", "lane", preceding_count.alias("first"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("size", "lane").orderBy("hash", "row")) - 1
    )
    return salted.join(bucket_offsets, ["size", "lane"]).withColumn(
        "rank", col("first") + rank_in_bucket
    )
