"""Tests for planning, packing and assembling training sequences."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from masthead.llm.packing import assemble_sequences, split_documents, pack_pieces
from masthead.llm.packing_plan import (
    solve_nnls,
    enumerate_full_patterns,
    plan_sequences,
)
from masthead.llm.tokenizer import TOKEN_ID_DTYPE
from tests.llm.corpus import documents, make_messy_documents, generate_text
from tests.support import assert_rows, group_rows, collect_records


def assert_contiguous_packing(pieces, window):
    sequences = group_rows(pieces, "sequence_id")
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_pieces in sequences.values():
        offsets, lengths = zip(
            *sorted((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= window
    return len(sequences)


def test_patterns_fill_window_exactly():
    assert list(enumerate_full_patterns([8, 5, 4, 3, 2, 1], 8, 3)) == [
        (8,),
        (5, 3),
        (5, 2, 1),
        (4, 4),
        (4, 3, 1),
        (4, 2, 2),
        (3, 3, 2),
    ]


@pytest.mark.parametrize("seed", range(20))
def test_nnls_solution_is_optimal(seed):
    rng = np.random.default_rng(seed)
    row_indices = rng.integers(0, 16, (3, 5 + 4 * seed))
    counts = rng.integers(1, 100, 15).astype(float)
    matrix = np.stack(
        [np.bincount(column, minlength=16)[:15] for column in row_indices.T], axis=1
    )
    solution = solve_nnls(row_indices, counts)
    neg_gradient = matrix.T @ (counts - matrix @ solution)
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-5
        and abs(neg_gradient @ solution) < 1e-5
    )


def test_nnls_finds_perfect_packing_missed_by_greedy_heuristic():
    assert plan_sequences({4: 10**10, 3: 2 * 10**10}, 10, 3) == {(4, 3, 3): 10**10}


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 32), st.integers(1, 9) | st.integers(1, 10**12)),
    st.integers(1, 4),
)
def test_plan_allocates_one_slot_per_piece(histogram, depth):
    slot_counts = Counter()
    for pattern, n_sequences in plan_sequences(histogram, 32, depth).items():
        assert 0 < sum(pattern) <= 32 and n_sequences > 0
        for size in pattern:
            slot_counts[size] += n_sequences
    assert slot_counts == histogram


def test_packs_every_token_exactly_once(spark, encoder, token_ids):
    docs, rows = make_messy_documents(
        spark, [(n, generate_text(n, n)) for n in range(120)]
    )
    packed = pack_pieces(split_documents(docs, encoder, 128), 128)
    assert_contiguous_packing(collect_records(packed), 128)

    actual = Counter()
    for sequence in collect_records(assemble_sequences(packed, 128, pad_id=9)):
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 128 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [9] * padding
        ends = accumulate(sequence.lengths)
        for doc_id, start, length, end in zip(
            sequence.doc_ids, sequence.starts, sequence.lengths, ends
        ):
            actual[doc_id, start, tuple(ids[end - length : end])] += 1
    encoded = [(doc_id, token_ids(text)) for doc_id, text in rows]
    pieces = (
        (i, offset, tuple(ids[offset : offset + 128]))
        for i, ids in encoded
        for offset in range(0, len(ids), 128)
    )
    assert actual == Counter(pieces)


def test_packing_skewed_lengths_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [min(4096, int(rng.lognormvariate(6.3, 1)) + 1) for _ in range(6_000)] + [
        333
    ] * 3_000
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    pieces = pieces.withColumns(
        {name: lit("other") for name in ("size", "rank", "piece", "offset")}
    )
    packed = pack_pieces(pieces)
    assert (
        sum(lengths) / (4096 * assert_contiguous_packing(collect_records(packed), 4096))
        > 0.98
    )
    assert_rows(pack_pieces(pieces.repartition(5)), packed.collect())


def test_power_of_two_length_is_not_padded(spark, encoder):
    for text, size in (("a", 2), ("a b", 4096)):
        packed = pack_pieces(split_documents(documents(spark, [(1, text)]), encoder))
        [sequence] = assemble_sequences(packed).collect()
        assert len(sequence.ids) == size * TOKEN_ID_DTYPE.itemsize


def test_handles_empty_input_and_rejects_oversized_piece(spark, encoder):
    assert assemble_sequences(
        pack_pieces(split_documents(documents(spark, []), encoder))
    ).isEmpty()
    with pytest.raises(ValueError):
        pack_pieces(spark.range(1).select(lit(4097).alias("length")))
