"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model is estimated by aggregating and joining count tables, and is stored as a table partitioned by
n-gram. Each n-gram's ``weight`` is its log probability gain over backing off to its suffix, plus its own
log back-off weight. A text's log probability is then the sum of the weights of all its n-grams, so
scoring takes one join and one aggregation.

The most frequent n-grams would skew that join, so a bounded number of them are broadcast instead.
A Bloom filter drops most n-grams that are not in the model before the join.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    desc,
    element_at,
    explode,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from masthead.llm.arrays import (
    append_to_rows,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_list_array,
)
from masthead.llm.frames import stage, select_texts
from masthead.llm.words import WordRule, blocks, count_words, collect_frequent_words

# Number repeated words so that a rare run like "the the the the" scores low even though each word is common.
WORD_RULE = WordRule(number_repeats=True)

# An n-gram's word ids are bit-packed into one integer, with the last word in the lowest bits. Ids are never 0.
_BEGIN, _END, _UNKNOWN, _FIRST_WORD = 1, 2, 3, 4

# Unigrams are interpolated with a uniform distribution over this many words. Using the training
# vocabulary size instead would make a small model assign too much probability to unknown words.
POSSIBLE_WORDS = 10_000_000

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_MAX_BLOOM_FILTER_WORDS = 1 << 22


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained n-gram model.

    ``table`` has the columns ``gram``, ``weight`` and ``count``. ``floor`` is the baseline log probability
    added for every token. All logs are base 10.
    """

    order: int
    vocabulary: pa.Array
    table: DataFrame
    floor: float


def train_kneser_ney(
    docs: DataFrame, order: int = 3, vocabulary_size: int = 1 << 19
) -> KneserNeyModel:
    """Train a model on all given documents, without deduplicating rows.

    Out-of-vocabulary words map to a single unknown token. The vocabulary is also capped so that word ids
    fit in ``63 // order`` bits. Empty input gives a uniform distribution.
    """
    if not 2 <= order <= 5:
        raise ValueError("order must be from 2 to 5")
    bits = _bits_per_word(order)
    documents = select_texts(docs)
    max_words = min(vocabulary_size, (1 << bits) - _FIRST_WORD)
    vocabulary = collect_frequent_words(
        stage(count_words(documents, WORD_RULE)), max_words
    )["word"]
    counts_by_order = _compute_adjusted_counts(
        _count_longest_ngrams(documents, vocabulary, order), order
    )

    histograms = defaultdict(Counter)
    totals = Counter()
    all_counts = reduce(
        DataFrame.union,
        (df.withColumn("n", lit(n)) for n, df in counts_by_order.items()),
    )
    by_count = all_counts.groupBy("n", least("count", lit(5)))
    for n, count, n_distinct, total in by_count.agg(
        F.count("*"), F.sum("count")
    ).collect():
        histograms[n][count] = n_distinct
        totals[n] += total
    discounts = {n: estimate_discounts(histograms[n]) for n in counts_by_order}

    total_discount = sum(
        discounts[1][min(count, 3) - 1] * n_distinct
        for count, n_distinct in histograms[1].items()
    )
    floor = (total_discount / totals[1] if totals[1] else 1) / POSSIBLE_WORDS
    discounted_count = col("count") - _discount_for_count(discounts[1])
    probs = counts_by_order[1].withColumn(
        "probability", discounted_count / max(totals[1], 1) + floor
    )
    weight_dfs = [
        probs.select("gram", log10(col("probability") / floor).alias("weight"), "count")
    ]
    for n in range(2, order + 1):
        probs, contexts = _interpolate(
            counts_by_order[n], probs, _discount_for_count(discounts[n]), n, bits
        )
        weight_dfs.append(
            probs.select("gram", log10(col("probability") / col("backed_off")), "count")
        )
        weight_dfs.append(contexts.select("context", log10("backoff"), "total"))
    by_ngram = reduce(DataFrame.union, weight_dfs).groupBy("gram")
    table = by_ngram.agg(F.sum("weight").alias("weight"), F.max("count").alias("count"))
    return KneserNeyModel(order, vocabulary, stage(table), math.log10(floor))


def estimate_discounts(histogram: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from a count-of-counts histogram.

    Falls back to fixed discounts if the data is too sparse to give three positive values.
    """
    if not all(histogram.get(count) for count in (1, 2, 3, 4)):
        return _FALLBACK_DISCOUNTS
    scale = histogram[1] / (histogram[1] + 2 * histogram[2])
    discounts = tuple(
        c - (c + 1) * scale * histogram[c + 1] / histogram[c] for c in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, max_broadcast_ngrams: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens`` and ``perplexity`` for every row, including duplicates.

    The end-of-text marker counts as a token, so an empty text has one token. ``max_broadcast_ngrams``
    affects only performance.
    """
    order, floor = model.order, model.floor
    top_ngrams = (
        model.table.orderBy(desc("count"), "gram")
        .limit(max_broadcast_ngrams)
        .drop("count")
        .toArrow()
    )
    lookups_bc = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, top_ngrams, _build_bloom_filter(model.table))
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, top_ngrams, bloom = lookups_bc.value
        broadcast_weights = pd.Series(
            top_ngrams["weight"].to_numpy(), top_ngrams["gram"].to_numpy()
        )
        for block in blocks(batches):
            ids, offsets = _encode_word_ids(block["text"], vocabulary)
            weight_sums, rare_ngrams = _score_and_filter_ngrams(
                ids, offsets, order, broadcast_weights, bloom
            )
            n_tokens = np.diff(offsets) - 1
            columns = [
                block["doc_id"],
                block["lang"],
                n_tokens,
                weight_sums + floor * n_tokens,
                rare_ngrams,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "lang", "n_tokens", "common", "grams"]
            )

    lang = col("lang") if "lang" in docs.columns else lit(None)
    schema = "doc_id long, lang string, n_tokens long, common double, grams array<long>"
    partial_scores = select_texts(docs, lang.cast("string").alias("lang")).mapInArrow(
        score_batches, schema
    )
    partial_scores = stage(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    lookups_bc.unpersist()

    rare_weights = partial_scores.select("row", explode("grams").alias("gram")).join(
        model.table, "gram"
    )
    scored = partial_scores.join(
        rare_weights.groupBy("row").agg(F.sum("weight").alias("rare")), "row", "left"
    )
    perplexity = F.pow(lit(10), -(col("common") + zeroifnull("rare")) / col("n_tokens"))
    return scored.select("doc_id", "lang", "n_tokens", perplexity.alias("perplexity"))


def _score_and_filter_ngrams(
    ids: np.ndarray,
    offsets: np.ndarray,
    order: int,
    broadcast_weights: pd.Series,
    bloom: np.ndarray,
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each text's total broadcast n-gram weight and its remaining n-grams that pass the Bloom filter."""
    rows = offsets_to_row_indices(offsets)
    n_rows = len(offsets) - 1
    weights = np.append(broadcast_weights, 0)
    sums = np.zeros(n_rows)
    join_keys = []
    join_rows = []
    # Track the candidate n-grams and their end positions. Each iteration extends them by one word.
    ngrams, ends = ids, np.arange(len(ids))
    for _ in range(order):
        weight_indices = broadcast_weights.index.get_indexer(ngrams)
        sums += np.bincount(rows[ends], weights[weight_indices], n_rows)
        is_candidate = weight_indices >= 0
        rare_indices = np.flatnonzero(~is_candidate)
        word_indices, masks = _compute_bloom_bits(ngrams[rare_indices], len(bloom))
        rare_indices = rare_indices[bloom[word_indices] & masks == masks]
        join_keys.append(ngrams[rare_indices])
        join_rows.append(rows[ends[rare_indices]])

        is_candidate[rare_indices] = True
        ngrams = ngrams[is_candidate]
        ends = ends[is_candidate]
        prefix_indices = np.flatnonzero(
            (np.diff(ends) == 1) & (ids[ends[1:]] != _BEGIN)
        )
        ends = ends[prefix_indices] + 1
        ngrams = ngrams[prefix_indices] << _bits_per_word(order) | ids[ends]
    join_keys = np.concatenate(join_keys)
    join_rows = np.concatenate(join_rows)
    return sums, to_list_array(
        join_keys[np.argsort(join_rows)],
        lengths_to_offsets(np.bincount(join_rows, minlength=n_rows)),
    )


def _encode_word_ids(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened word ids, with begin and end markers around each text, and the per-text offsets."""
    words = WORD_RULE.split(texts)
    ids = (
        words.look_up(vocabulary, missing=_UNKNOWN - _FIRST_WORD).astype(np.int64)
        + _FIRST_WORD
    )
    ids, offsets = append_to_rows(ids, words.offsets, _END)
    return np.insert(ids, offsets[:-1], _BEGIN), offsets + np.arange(len(offsets))


def _count_longest_ngrams(
    documents: DataFrame, vocabulary: pa.Array, order: int
) -> DataFrame:
    """Count the longest n-gram ending at each token, which is shorter than ``order`` only at the start of a text."""
    vocabulary_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ngrams = ids = _encode_word_ids(block["text"], vocabulary_bc.value)[0]
            for _ in range(order - 1):
                ngrams = np.where(
                    ids == _BEGIN,
                    ids,
                    np.roll(ngrams, 1) << _bits_per_word(order) | ids,
                )
            unique_ngrams, counts = np.unique(ngrams[ids != _BEGIN], return_counts=True)
            yield pa.record_batch({"gram": unique_ngrams, "count": counts})

    counts = documents.select("text").mapInArrow(count_ngrams, "gram long, count long")
    return stage(counts.groupBy("gram").agg(F.sum("count").alias("count")))


def _compute_adjusted_counts(
    longest_ngrams: DataFrame, order: int
) -> dict[int, DataFrame]:
    """Return a count table per order, using continuation counts (distinct preceding words) for lower orders."""
    bits = _bits_per_word(order)

    def filter_by_order(n: int) -> DataFrame:
        return longest_ngrams.where(
            col("gram").between(1 << bits * (n - 1), (1 << bits * n) - 1)
        )

    counts_by_order = {order: filter_by_order(order)}
    for n in range(order - 1, 0, -1):
        continuation_counts = (
            counts_by_order[n + 1].groupBy(_ngram_suffix(n, bits).alias("gram")).count()
        )
        counts_by_order[n] = stage(continuation_counts.union(filter_by_order(n)))
    return counts_by_order


def _interpolate(
    counts: DataFrame, lower_order_probs: DataFrame, discount: Column, n: int, bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the interpolated probabilities for order ``n`` and the back-off weights of its contexts."""
    ngrams = counts.withColumns(
        {"context": shiftright("gram", bits), "suffix": _ngram_suffix(n - 1, bits)}
    )
    backoff = (F.sum(discount) / F.sum("count")).alias("backoff")
    contexts = stage(
        ngrams.groupBy("context").agg(F.sum("count").alias("total"), backoff)
    )
    suffixes = lower_order_probs.selectExpr("gram AS suffix", "probability AS shorter")
    joined = ngrams.join(contexts, "context").join(suffixes, "suffix")
    backoff_prob = col("backoff") * col("shorter")
    probability = (col("count") - discount) / col("total") + backoff_prob
    estimates = probability.alias("probability"), backoff_prob.alias("backed_off")
    return stage(joined.select("gram", "count", *estimates)), contexts


def _bits_per_word(order: int) -> int:
    return 63 // order


def _ngram_suffix(n: int, bits: int) -> Column:
    return col("gram").bitwiseAND((1 << bits * n) - 1)


def _discount_for_count(discounts: tuple[float, ...]) -> Column:
    return element_at(lit(list(discounts)), least("count", lit(3)).cast("int"))


def _build_bloom_filter(table: DataFrame) -> np.ndarray:
    """Build a Bloom filter with 16 bits per n-gram, up to a maximum size.

    Reaching the cap raises the false positive rate, which only sends more n-grams to the join.
    """
    n_words = min(table.count() // 4 + 1, _MAX_BLOOM_FILTER_WORDS)

    def compute_masks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_compute_bloom_bits(batch["gram"].to_numpy(), n_words)),
                ["word", "mask"],
            )

    masks = table.select("gram").mapInArrow(compute_masks, "word long, mask long")
    merged_masks = masks.groupBy("word").agg(bit_or("mask").alias("mask")).toArrow()
    bloom = np.zeros(n_words, np.int64)
    bloom[merged_masks["word"].to_numpy()] = merged_masks["mask"].to_numpy()
    return bloom


def _compute_bloom_bits(
    ngrams: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each n-gram's 64-bit Bloom filter word and the mask of its three hashed bits."""
    hashes = (splitmix64(ngrams) >> 1).view(np.int64)
    bit1, bit2, bit3 = (1 << (hashes >> shift & 63) for shift in (0, 6, 12))
    return (hashes >> 31) * n_words >> 32, bit1 | bit2 | bit3
