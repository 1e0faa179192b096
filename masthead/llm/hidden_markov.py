"""A hidden Markov model over symbol sequences, trained with Baum-Welch (Rabiner, 1989).

In each iteration, every task runs the forward-backward algorithm on its partition, Spark sums the
expected counts, and the driver normalises them. The data transferred scales with the size of the model,
not the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masthead.llm.arrays import from_binary_array, lengths_to_offsets, concat_ranges
from masthead.llm.words import blocks

# DataFrames store each sequence as a binary value packed with symbols of this dtype.
SYMBOL_DTYPE = np.dtype("<u2")

# Maximum lattice size (states x symbols) for one block.
_MAX_CELLS_PER_BATCH = 1 << 23

# Smoothing pseudo-counts that keep every probability above zero. The transition prior is per transition;
# the emission prior is per state, distributed over the symbols by their overall frequency.
_TRANSITION_PRIOR = 0.1
_EMISSION_PRIOR = 1000.0


class HiddenMarkovModel(NamedTuple):
    """Start, transition and emission probabilities or expected counts. Matrices have one row per state."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, num_states: int, seed: int = 0
    ) -> HiddenMarkovModel:
        """Create a model favouring self-transitions, with randomly perturbed ``frequencies`` as emissions."""
        noise = np.random.default_rng(seed).exponential(
            size=(num_states, len(frequencies))
        )
        return _normalize_model(
            np.ones(num_states),
            9 * num_states * np.eye(num_states) + 1,
            frequencies * noise,
        )

    def block_bytes(self) -> int:
        """Return the number of bytes of sequence data to process per block."""
        return _MAX_CELLS_PER_BATCH // len(self.transition) * SYMBOL_DTYPE.itemsize

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute exact log10 likelihoods with the scaled forward algorithm. Sequences must be non-empty."""
        lattice = _Lattice(symbols, offsets[:-1], np.diff(offsets))
        _, scales = lattice.forward(
            self, np.tile(self.start[:, None], len(offsets) - 1)
        )
        return np.bincount(lattice.sequences, np.log10(scales, dtype=np.float64))

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, segment_length: int
    ) -> HiddenMarkovModel:
        """Compute the expected start, transition and emission counts for the given sequences.

        Long sequences are split into segments that are processed in parallel. Each is conditioned on the
        symbols before and after it, so the counts are exact and ``segment_length`` only affects performance.
        """
        segments = _Segments(symbols, offsets, segment_length)
        float32_model = HiddenMarkovModel(*(param.astype(np.float32) for param in self))
        priors, backward_weights = segments.surroundings(float32_model)

        lattice = _Lattice(symbols, segments.starts, segments.lengths)
        filtered, scales = lattice.forward(float32_model, priors)
        boundaries = lattice.lasts[segments.continued]
        posteriors, transition_weights = lattice.backward(
            float32_model,
            filtered,
            scales,
            boundaries,
            backward_weights[:, segments.continued],
        )
        return HiddenMarkovModel(
            posteriors[:, lattice.firsts[segments.numbers == 0]].sum(
                axis=1, dtype=np.float64
            ),
            transition_weights * self.transition,
            np.stack(
                [
                    np.bincount(lattice.symbols, row, self.emission.shape[1])
                    for row in posteriors
                ]
            ),
        )


def train_hidden_markov(
    sequences: DataFrame,
    frequencies: np.ndarray,
    num_states: int,
    num_iterations: int,
    segment_length: int = 1024,
) -> HiddenMarkovModel:
    """Fit a model to the ``symbols`` column, given each symbol's relative frequency in ``frequencies``.

    Training uses every symbol and transition of every sequence. ``segment_length`` only affects performance.
    """
    model = HiddenMarkovModel.initial(frequencies, num_states)
    for _ in range(num_iterations):
        start, transition, emission = sum_expected_counts(
            sequences, model, segment_length
        )
        emission = emission + _EMISSION_PRIOR * frequencies
        model = _normalize_model(
            start + _TRANSITION_PRIOR, transition + _TRANSITION_PRIOR, emission
        )
    return model


def sum_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel, segment_length: int
) -> HiddenMarkovModel:
    """Run the E-step on each partition and sum the expected counts."""
    broadcast_model = sequences.sparkSession.sparkContext.broadcast(tuple(model))
    state_cols = [f"state{state}" for state in range(len(model.transition))]
    shape = (1 + len(state_cols) + model.emission.shape[1], len(state_cols))

    def compute_partition_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = HiddenMarkovModel(*broadcast_model.value)
        totals = np.zeros(shape)
        for block in blocks(batches, "symbols", local_model.block_bytes()):
            counts = local_model.expected_counts(
                *from_binary_array(block["symbols"], SYMBOL_DTYPE), segment_length
            )
            totals += np.vstack([counts.start, counts.transition, counts.emission.T])
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *totals[nonzero_rows].T], ["event", *state_cols]
        )

    schema = ", ".join(["event long", *(f"{name} double" for name in state_cols)])
    by_event = (
        sequences.select("symbols")
        .mapInArrow(compute_partition_counts, schema)
        .groupBy("event")
    )
    event_ids, *state_counts = by_event.agg(*map(F.sum, state_cols)).toArrow().columns
    broadcast_model.unpersist()
    totals = np.zeros(shape)
    totals[event_ids.to_numpy()] = np.column_stack(state_counts)
    [start], transition, emission = np.split(totals, [1, 1 + len(state_cols)])
    return HiddenMarkovModel(start, transition, np.ascontiguousarray(emission.T))


def _normalize_model(*params: np.ndarray) -> HiddenMarkovModel:
    return HiddenMarkovModel(
        *(param / param.sum(axis=-1, keepdims=True) for param in params)
    )


class _Segments:
    """Sequences split into segments of up to ``length`` symbols. ``numbers`` counts from 0 per sequence."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, length: int):
        self._symbols = symbols
        segment_counts = -(-np.diff(offsets) // length)
        self.numbers = concat_ranges(0, segment_counts)
        self.starts = np.repeat(offsets[:-1], segment_counts) + length * self.numbers
        self.lengths = np.diff(self.starts, append=offsets[-1])
        self.continued = np.flatnonzero(self.numbers[1:])

    def surroundings(self, model: HiddenMarkovModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the priors and backward weights at the segment boundaries, with one column per segment.

        The prior is the distribution of a segment's first state given all earlier symbols. The backward
        weights are proportional to the probability of all later symbols given the state after the segment.
        """
        priors = np.tile(model.start[:, None], len(self.starts))
        backward_weights = np.ones_like(priors)
        linked_segments = np.union1d(self.continued, self.continued + 1)
        transfer_matrices = _Lattice(
            self._symbols, self.starts[linked_segments], self.lengths[linked_segments]
        ).transfers(model)

        def propagate(
            segments: np.ndarray, weights: np.ndarray, subscripts: str
        ) -> np.ndarray:
            matrices = transfer_matrices[..., linked_segments.searchsorted(segments)]
            propagated = np.einsum(subscripts, matrices, weights[:, segments])
            return propagated / propagated.sum(axis=0)

        positions = self.numbers[self.continued]
        by_position = np.split(
            self.continued[np.argsort(positions)], np.cumsum(np.bincount(positions))
        )[:-1]
        for segments in by_position:
            priors[:, segments + 1] = propagate(segments, priors, "ijs,is->js")
        for segments in reversed(by_position):
            backward_weights[:, segments] = propagate(
                segments + 1, backward_weights, "ijs,js->is"
            )
        return priors, backward_weights


class _Lattice:
    """Sequences packed in time-major order, longest first, so each time step is a single matrix product.

    ``firsts`` and ``lasts`` are the packed indices of each sequence's first and last symbol.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(active_counts)
        longest_first = np.argsort(-lengths, kind="stable")
        self._steps = [slice(*step) for step in pairwise(step_offsets.tolist())]
        self.sequences = longest_first[concat_ranges(0, active_counts)]
        self.firsts = np.argsort(longest_first)
        self.lasts = step_offsets[lengths - 1] + self.firsts
        time_steps = np.repeat(np.arange(len(active_counts)), active_counts)
        self.symbols = symbols[starts[self.sequences] + time_steps].astype(np.intp)

    def transfers(self, model: HiddenMarkovModel) -> np.ndarray:
        """Return transfer weights ``[i, j, s]`` for sequence ``s``, start state ``i``, next state ``j``."""
        identity = np.eye(len(model.start), dtype=model.start.dtype)
        products = np.tile(identity[..., None], len(self.firsts))
        transition_t = model.transition.T.copy()
        for step in self._steps:
            active_products = products[..., : step.stop - step.start]
            weighted = active_products * model.emission.take(self.symbols[step], axis=1)
            weighted /= weighted.sum(axis=(0, 1))
            np.matmul(transition_t, weighted, out=active_products)
        return products[..., self.firsts]

    def forward(
        self, model: HiddenMarkovModel, priors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state distributions and each symbol's probability given the preceding ones."""
        filtered = model.emission.take(self.symbols, axis=1)
        scales = np.empty(len(self.symbols), filtered.dtype)
        transition_t = model.transition.T.copy()
        prior = priors[:, self.sequences[: len(self.firsts)]]
        for step in self._steps:
            alpha = filtered[:, step]
            alpha *= prior[:, : alpha.shape[1]]
            alpha /= np.add.reduce(alpha, out=scales[step])
            prior = transition_t @ alpha
        return filtered, scales

    def backward(
        self,
        model: HiddenMarkovModel,
        filtered: np.ndarray,
        scales: np.ndarray,
        boundaries: np.ndarray,
        backward_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert ``filtered`` to posteriors in place and return them with the summed transition weights.

        Multiplying the weights elementwise by ``model.transition`` gives the expected transition counts.
        At each index in ``boundaries``, the sequence continues in another segment with ``backward_weights``.
        """
        evidence = model.emission.take(self.symbols, axis=1)
        evidence /= scales
        transition_weights = np.zeros(model.transition.shape)

        def propagate_backward(
            indices: slice | np.ndarray, next_evidence: np.ndarray
        ) -> None:
            transition_weights[:] += filtered[:, indices] @ next_evidence.T
            beta = model.transition @ next_evidence
            evidence[:, indices] *= beta
            filtered[:, indices] *= beta

        propagate_backward(
            boundaries,
            backward_weights
            / (filtered[:, boundaries] * (model.transition @ backward_weights)).sum(
                axis=0
            ),
        )
        for step, prev_step in pairwise(reversed(self._steps)):
            propagate_backward(
                slice(prev_step.start, prev_step.start + step.stop - step.start),
                evidence[:, step],
            )
        return filtered, transition_weights
