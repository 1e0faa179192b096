"""Document scoring with a hidden Markov language model and a unigram baseline.

The model emits symbols. Each frequent word has its own symbol, less frequent words are bucketed by
suffix, and all rare and unseen words map to the last symbol. Within a symbol, a word's probability is
proportional to its smoothed count, so both models are distributions over the same words and their
scores are comparable.

All training words are counted, with no vocabulary limit. Counts of frequent words are broadcast to
avoid join skew. Counts of rare words are looked up with a join.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from masthead.llm.arrays import from_binary_array, to_binary_array, to_list_array
from masthead.llm.frames import stage, select_texts
from masthead.llm.hidden_markov import (
    SYMBOL_DTYPE,
    HiddenMarkovModel,
    train_hidden_markov,
)
from masthead.llm.words import WordRule, blocks, count_words, collect_frequent_words

WORD_RULE = WordRule(with_end=True)

_SUFFIX_BYTES = 3
_SUFFIX_SYMBOLS = 1024
_DOC_STATS_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_listed long, listed_logs double"
)


@dataclass(frozen=True)
class ScoringRule:
    """Model size and training settings.

    ``smoothing`` is the pseudocount added to every word count. At most ``listed_words`` words are
    broadcast, and the top ``word_symbols`` of them get their own symbol.
    """

    states: int = 8
    iterations: int = 5
    word_symbols: int = 8_192
    listed_words: int = 1 << 18
    smoothing: float = 0.1

    def __post_init__(self):
        if self.word_symbols + _SUFFIX_SYMBOLS > np.iinfo(SYMBOL_DTYPE).max:
            raise ValueError("word_symbols is too large for 16-bit symbols")


def score_texts(
    docs: DataFrame, held_out: Column, rule: ScoringRule = ScoringRule()
) -> DataFrame:
    """Score every row with models trained on the rows where ``held_out`` is false or null.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended, so an
    empty text has one token. Duplicate rows are kept for both training and scoring.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the log10 probabilities ``base_score`` (unigram) and ``score``. Both scores are
    0 if there are no training rows.
    """
    documents = select_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    word_counts = stage(count_words(documents.filter("NOT held_out"), WORD_RULE))
    n_train_tokens, n_distinct = word_counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    # Singletons share a symbol with unseen words so that the model learns the out-of-vocabulary rate.
    frequent_words = collect_frequent_words(
        word_counts.filter("count > 1"), rule.listed_words
    )
    symbols = _symbols(frequent_words["word"], rule.word_symbols)

    smoothed_total = n_train_tokens + rule.smoothing * (n_distinct + 1)
    smoothed_counts = frequent_words["count"].to_numpy() + rule.smoothing
    symbol_counts = np.bincount(
        symbols, np.append(smoothed_counts, smoothed_total - smoothed_counts.sum())
    )
    encoded = _encode_documents(
        documents,
        frequent_words["word"],
        symbols,
        np.append(np.log10(smoothed_counts), 0),
    )
    model = train_hidden_markov(
        encoded.filter("NOT held_out"),
        symbol_counts / smoothed_total,
        rule.states,
        rule.iterations,
    )

    rare_stats = encoded.select("row", explode("rare_words").alias("word")).join(
        word_counts, "word"
    )
    log_gain = F.sum(log10(col("count") / rule.smoothing + 1))
    rare_stats = rare_stats.groupBy("row").agg(
        count("*").alias("n_rare_known"), log_gain.alias("gain")
    )
    unseen_baseline = (col("n_tokens") - col("n_listed")) * math.log10(rule.smoothing)
    log_count_sum = col("listed_logs") + unseen_baseline + zeroifnull("gain")
    scored = _score_symbols(encoded, model, symbol_counts).join(
        rare_stats, "row", "left"
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_listed") + zeroifnull("n_rare_known")).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - col("n_tokens") * math.log10(smoothed_total)).alias(
            "base_score"
        ),
        (log_count_sum + col("symbol_logs")).alias("score"),
    )


def _symbols(frequent_words: pa.Array, max_word_symbols: int) -> np.ndarray:
    """Return the symbol id of each frequent word, followed by the fallback id for all other words."""
    n_word_symbols = min(max_word_symbols, len(frequent_words))
    bucketed_words = frequent_words[n_word_symbols:].to_numpy(zero_copy_only=False)
    suffix_buckets = [
        zlib.crc32(word[-_SUFFIX_BYTES:]) % _SUFFIX_SYMBOLS for word in bucketed_words
    ]
    bucket_indices = np.unique([*suffix_buckets, _SUFFIX_SYMBOLS], return_inverse=True)[
        1
    ]
    return np.concatenate(
        [np.arange(n_word_symbols), n_word_symbols + bucket_indices]
    ).astype(SYMBOL_DTYPE)


def _encode_documents(
    documents: DataFrame,
    frequent_words: pa.Array,
    symbols: np.ndarray,
    log_counts: np.ndarray,
) -> DataFrame:
    """Encode each text as ``symbols``, sum the log counts of its frequent words, and extract its ``rare_words``."""
    lookups_bc = documents.sparkSession.sparkContext.broadcast(
        (frequent_words, symbols, log_counts)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, symbols, log_counts = lookups_bc.value
        for block in blocks(batches):
            words = WORD_RULE.split(block["text"])
            word_ids = words.look_up(frequent_words, missing=len(frequent_words))
            rare_indices = np.flatnonzero(word_ids == len(frequent_words))
            rare_offsets = np.searchsorted(rare_indices, words.offsets)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "held_out": block["held_out"],
                    "n_tokens": np.diff(words.offsets),
                    "n_listed": np.diff(words.offsets - rare_offsets),
                    "listed_logs": np.add.reduceat(
                        log_counts[word_ids], words.offsets[:-1]
                    ),
                    "symbols": to_binary_array(symbols[word_ids], words.offsets),
                    "rare_words": to_list_array(
                        words.vocabulary.take(words.codes[rare_indices]), rare_offsets
                    ),
                }
            )

    encoded = documents.mapInArrow(
        encode_batches, f"{_DOC_STATS_SCHEMA}, symbols binary, rare_words array<binary>"
    )
    return stage(encoded.withColumn("row", monotonically_increasing_id()))


def _score_symbols(
    encoded: DataFrame, model: HiddenMarkovModel, symbol_counts: np.ndarray
) -> DataFrame:
    """Add ``symbol_logs``: each text's log probability minus the summed log counts of its words."""
    parameters = model.start, model.transition, model.emission / symbol_counts
    parameters_bc = encoded.sparkSession.sparkContext.broadcast(parameters)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled_model = HiddenMarkovModel(*parameters_bc.value)
        for block in blocks(batches, "symbols", scaled_model.block_bytes()):
            log_likelihoods = scaled_model.log10_likelihoods(
                *from_binary_array(block["symbols"], SYMBOL_DTYPE)
            )
            yield block.drop_columns("symbols").append_column(
                "symbol_logs", pa.array(log_likelihoods)
            )

    return encoded.drop("rare_words").mapInArrow(
        score_batches, f"{_DOC_STATS_SCHEMA}, row long, symbol_logs double"
    )
