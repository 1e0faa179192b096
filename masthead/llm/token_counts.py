"""Token counting for a unigram tokenizer (Kudo, 2018) without materializing the tokens.

A word's best segmentation extends that of one of its prefixes. Each task therefore builds a trie of the
distinct words in a block of texts and computes the Viterbi score once per node, however many words share
it. The token count at a word's terminal node is reused for all its occurrences. No shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from masthead.llm.arrays import from_binary_array, offsets_to_row_indices
from masthead.llm.frames import select_texts
from masthead.llm.words import WordRule, blocks

WORD_START = "▁"

# Each byte-fallback token of an unknown character scores this much below the rarest piece.
BYTE_PENALTY = 10.0

# Longer words are segmented individually: they gain little from prefix sharing, and a level per byte is slow.
_MAX_TRIE_DEPTH = 512


def read_piece_scores(model_file: str) -> dict[str, float]:
    """Read the natural log probability of each non-special piece in a SentencePiece model.

    A unigram model stores these directly. A BPE model stores integer merge ranks instead, which are converted
    to probabilities using Zipf's law, so the resulting token counts only approximate the BPE counts.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece
        for piece in range(len(model))
        if not any(check(piece) for check in special_checks)
    ]
    scores = {model.id_to_piece(piece): model.get_score(piece) for piece in piece_ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    normalizer = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = sorted(scores, key=scores.get, reverse=True)
    return {piece: -math.log(rank * normalizer) for rank, piece in enumerate(ranked, 1)}


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``log_probability`` for every row, including duplicates.

    Words are split on ASCII whitespace and prefixed with ``WORD_START``; a text without words has no tokens.
    Each word gets its most likely segmentation, with ties broken by fewest tokens. A character that no piece
    covers falls back to one token per UTF-8 byte.
    """
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(dict(piece_scores))

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmenter = _Segmenter(broadcast_scores.value)
        for block in blocks(batches):
            words = WordRule(fold=False).split(block["text"])
            prefixed_words = pc.binary_join_element_wise(
                WORD_START.encode(), words.vocabulary, b""
            )
            token_counts, log_probs = segmenter.segment(
                *from_binary_array(prefixed_words, np.uint8)
            )
            row_indices = offsets_to_row_indices(words.offsets)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "n_tokens": np.bincount(
                        row_indices, token_counts[words.codes], len(block)
                    ).astype(np.int64),
                    "log_probability": np.bincount(
                        row_indices, log_probs[words.codes], len(block)
                    ).astype(np.float64),
                }
            )

    return select_texts(docs).mapInArrow(
        count_partition_tokens,
        "doc_id long, n_words long, n_tokens long, log_probability double",
    )


class _Segmenter:
    """Viterbi segmenter backed by a byte trie of pieces, where edge ``state << 8 | byte`` maps to the next state."""

    def __init__(self, piece_scores: Mapping[str, float]):
        self._byte_score = min(piece_scores.values(), default=0) - BYTE_PENALTY
        self._targets, self._scores = {}, {}
        for piece, score in piece_scores.items():
            state = 0
            for byte in piece.encode():
                state = self._targets.setdefault(
                    state << 8 | byte, len(self._targets) + 1
                )
            self._scores[state] = score
        self._edge_index = pd.Index([-1, *self._targets])
        self._state_scores = np.array(
            [self._scores.get(s, -np.inf) for s in range(len(self._edge_index))]
        )

    def segment(
        self, word_bytes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token count and score, building and scoring the word trie one level at a time."""
        token_counts = np.zeros(len(offsets) - 1, np.int64)
        word_scores = np.zeros(len(offsets) - 1)
        too_long = np.diff(offsets) > _MAX_TRIE_DEPTH
        for word in np.flatnonzero(too_long):
            token_counts[word], word_scores[word] = self._alone(
                word_bytes[offsets[word] : offsets[word + 1]]
            )

        # Track the unfinished words, their current trie nodes and the positions of their next bytes.
        words = np.flatnonzero(~too_long)
        nodes = np.zeros(len(words), np.int64)
        positions = offsets[words]
        level = _TrieLevel(np.zeros(1), np.zeros(1, np.int64), [])
        while len(words):
            nodes, edges = pd.factorize(nodes << 8 | word_bytes[positions])
            level = self._next_level(level, edges >> 8, edges & 255)
            positions = positions + 1
            finished = positions == offsets[words + 1]
            token_counts[words[finished]] = level.tokens[nodes[finished]]
            word_scores[words[finished]] = level.scores[nodes[finished]]
            words = words[~finished]
            nodes = nodes[~finished]
            positions = positions[~finished]
        return token_counts, word_scores

    def _next_level(
        self, level: _TrieLevel, parents: np.ndarray, edge_bytes: np.ndarray
    ) -> _TrieLevel:
        scores = level.scores[parents] + self._byte_score
        token_counts = level.tokens[parents] + 1
        open_pieces = []
        new_piece = (np.zeros(len(level.scores), np.int64), level.scores, level.tokens)
        for piece in (new_piece, *level.open_pieces):
            states, prefix_scores, prefix_counts = (column[parents] for column in piece)
            active = np.flatnonzero(states >= 0)
            states[active] = self._edge_index.get_indexer(
                states[active] << 8 | edge_bytes[active]
            )
            active = active[states[active] >= 0]
            if len(active):
                open_pieces.append((states, prefix_scores, prefix_counts))
            score = prefix_scores[active] + self._state_scores[states[active]]
            count = prefix_counts[active] + 1
            is_better = (score > scores[active]) | (
                (score == scores[active]) & (count < token_counts[active])
            )
            scores[active[is_better]], token_counts[active[is_better]] = (
                score[is_better],
                count[is_better],
            )
        return _TrieLevel(scores, token_counts, open_pieces)

    def _alone(self, word_bytes: np.ndarray) -> tuple[int, float]:
        """Run the Viterbi recurrence on one word. Counts are negated so ``max`` breaks ties by fewest tokens."""
        best, open_pieces = (0.0, 0), []
        for byte in word_bytes.tobytes():
            edges = (
                (state << 8 | byte, prefix_best)
                for state, prefix_best in [(0, best), *open_pieces]
            )
            open_pieces = [
                (self._targets[edge], prefix_best)
                for edge, prefix_best in edges
                if edge in self._targets
            ]
            candidates = [
                (self._scores[s], prefix_best)
                for s, prefix_best in open_pieces
                if s in self._scores
            ]
            best = max(
                (score + piece_score, n - 1)
                for piece_score, (score, n) in [(self._byte_score, best), *candidates]
            )
        return -best[1], best[0]


class _TrieLevel(NamedTuple):
    """The score and token count of the best segmentation for each node at one depth of the word trie.

    ``open_pieces`` holds partial matches, with one entry per earlier depth at which a piece may have started:
    each node's state in the piece trie (-1 if no piece matches), and the score and token count before the piece.
    """

    scores: np.ndarray
    tokens: np.ndarray
    open_pieces: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
