"""Exact top-k inner product search using the MaxScore algorithm of Turtle and Flood (1995).

Inputs are sparse integer vectors: ``vec_id``, distinct ``terms`` and their ``weights``, which may be
negative. The corpus is hash-partitioned into shards and the queries into blocks. Each (shard, block)
pair is a tile: a task indexes the shard and runs the block's queries, then the per-shard results are
merged. Nothing is broadcast or collected.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    isnotnull,
    lit,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
)

from masthead.llm.arrays import from_list_array, offsets_to_row_indices
from masthead.llm.frames import hash_bucket

_INT64_RANGE = range(-(2**63), 2**63)

_TILES_PER_CORE = 2
_SMALL_BLOCK_SIZE = 512
_QUERY_BATCH_SIZE = 256

_RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize (``vec_id``, ``embedding``) rows, giving term ``i`` the weight ``floor(scale * embedding[i])``.

    Shorter vectors omit the trailing terms, and empty vectors score 0. Rows with a null id, a null vector,
    or a null or non-finite component are dropped. A weight that overflows int64 raises an error.
    """

    def quantize_component(component: Column) -> Column:
        scaled = scale * component.cast("double")
        fits_int64 = (scaled >= float(_INT64_RANGE.start)) & (
            scaled < float(_INT64_RANGE.stop)
        )
        error_message = format_string(
            "a weight of vector %s does not fit 64 bits", embeddings["vec_id"]
        )
        return when(fits_int64, floor(scaled)).otherwise(raise_error(error_message))

    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return embeddings.filter(isnotnull("vec_id") & is_finite).select(
        col("vec_id").cast("long"),
        transform("embedding", lambda _, index: index.cast("long")).alias("terms"),
        transform("embedding", quantize_component).alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    shard_size: int = 16_384,
    block_size: int = 16_384,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Ties are broken by ascending ``vec_id``. A query never matches its own id, and gets fewer than ``k``
    rows if the corpus is too small. Duplicate ids on either side are deduplicated, keeping the highest
    score. ``shard_size`` and ``block_size`` bound per-task memory and do not affect the result. A score
    that overflows int64 raises an error.
    """
    n_shards = corpus.count() // shard_size + 1
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    # The corpus is shuffled once per block, so use smaller blocks only when needed for parallelism.
    n_queries = queries.count()
    blocks_for_parallelism = min(
        _TILES_PER_CORE * n_cores // n_shards, n_queries // _SMALL_BLOCK_SIZE
    )
    n_blocks = max(n_queries // block_size, blocks_for_parallelism) + 1

    def group_by_tile(
        vectors: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        replica_id = explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col)
        columns = (col(name).alias(name) for name in ("vec_id", "terms", "weights"))
        replicated = vectors.select(
            *columns, hash_bucket("vec_id", n_buckets).alias(bucket_col), replica_id
        )
        return replicated.groupBy("shard", "block")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            Shard(shard).answer(block, k)
            if len(block) and len(shard)
            else _RESULTS_SCHEMA.empty_table()
        )

    query_tiles = group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    corpus_tiles = group_by_tile(corpus, "shard", n_shards, "block", n_blocks)
    matches = query_tiles.cogroup(corpus_tiles).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class Postings:
    """The posting list for one term: row indices and weights. Indices are omitted if every row has the term."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, n_shard_rows: int):
        self.rows = slice(None) if len(rows) == n_shard_rows else rows
        self.weights = weights
        self._extremes = int(weights.min()), int(weights.max())
        self.magnitude = max(map(abs, self._extremes))

    def bound(self, query_weight: int) -> int:
        """Return an upper bound on this term's contribution to any row's score."""
        return max(0, query_weight * self._extremes[query_weight > 0])

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the weights of ``rows`` without a full scan, returning 0 where the term is missing."""
        if isinstance(self.rows, slice):
            return self.weights[rows]
        positions = np.searchsorted(self.rows[:-1], rows)
        return np.where(self.rows[positions] == rows, self.weights[positions], 0)


class Shard:
    """The inverted index of one shard. ``postings_read`` counts the postings accessed across all searches."""

    def __init__(self, vectors: pa.Table):
        self._ids = vectors["vec_id"].to_numpy()
        self._repeats = len(self._ids) - len(np.unique(self._ids))
        terms, offsets = from_list_array(vectors["terms"])
        order = np.argsort(terms, kind="stable")
        rows = offsets_to_row_indices(offsets)[order]
        weights = from_list_array(vectors["weights"])[0].astype(np.int64)[order]
        unique_terms, starts = np.unique(terms[order], return_index=True)
        posting_lists = zip(
            unique_terms.tolist(),
            np.split(rows, starts[1:]),
            np.split(weights, starts[1:]),
        )
        self._postings = {
            term: Postings(rows, weights, len(vectors))
            for term, rows, weights in posting_lists
        }
        self.postings_read = 0

    def answer(self, queries: pa.Table, k: int) -> pa.Table:
        """Return each query's top matches, keeping the highest score per (``query_id``, ``vec_id``).

        All rows for a pair of ids are co-located in one tile, so no further deduplication is needed.
        """
        matches = []
        for batch in queries.to_batches(_QUERY_BATCH_SIZE):
            for query in batch.to_pylist():
                ids, scores = self.search(
                    dict(zip(query["terms"], query["weights"])), k, query["vec_id"]
                )
                matches.append([np.full(len(ids), query["vec_id"]), ids, scores])
        pairs = pa.table(list(np.concatenate(matches, axis=1)), schema=_RESULTS_SCHEMA)
        deduplicated = pairs.group_by(
            ["query_id", "vec_id"], use_threads=False
        ).aggregate([("score", "max")])
        return deduplicated.rename_columns({"score_max": "score"})

    def search(
        self, query: dict[int, int], k: int, own_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores for a ``{term: weight}`` query, excluding ``own_id``."""
        terms = [
            (self._postings[t], weight)
            for t, weight in query.items()
            if weight and t in self._postings
        ]
        terms.sort(key=lambda term: term[0].bound(term[1]))
        # upper_bounds[n] is the sum of the n smallest term bounds. Terms are processed largest bound first.
        upper_bounds = list(
            accumulate(
                (postings.bound(weight) for postings, weight in terms), initial=0
            )
        )
        rows = np.flatnonzero(self._ids != own_id)
        scores = np.zeros(len(self._ids), np.int64)
        if (
            sum(abs(weight) * postings.magnitude for postings, weight in terms)
            >= _INT64_RANGE.stop
        ):
            return self._best(rows, self._wide_scores(terms, rows, own_id), k)

        # A term is essential if a row could reach the threshold using only it and terms with smaller bounds.
        threshold = np.iinfo(np.int64).min
        update_threshold_at = len(terms) * 3 // 4
        while terms and upper_bounds[len(terms)] >= threshold:
            postings, weight = terms.pop()
            scores[postings.rows] += weight * postings.weights
            self.postings_read += len(postings.weights)
            if len(terms) == update_threshold_at:
                threshold = self._threshold(rows, scores[rows], terms, k)
        scores = scores[rows]
        threshold = max(threshold, self._threshold(rows, scores, terms, k))

        # Probe non-essential terms only for rows that can still reach the threshold.
        while True:
            candidates = np.flatnonzero(scores >= threshold - upper_bounds[len(terms)])
            rows = rows[candidates]
            scores = scores[candidates]
            if not terms:
                return self._best(rows, scores, k)
            scores += self._probe([terms.pop()], rows)

    def _threshold(
        self,
        rows: np.ndarray,
        partial_scores: np.ndarray,
        terms: list[tuple[Postings, int]],
        k: int,
    ) -> int:
        """Return a lower bound on the top ``k`` distinct ids' scores by fully scoring the current best rows."""
        min_rows = k + self._repeats
        if len(rows) < min_rows:
            return np.iinfo(np.int64).min
        cutoff = max(0, len(rows) - 8 * min_rows)
        top_indices = np.argpartition(partial_scores, cutoff)[cutoff:]
        return int(
            np.sort(
                partial_scores[top_indices] + self._probe(terms, rows[top_indices])
            )[-min_rows]
        )

    def _probe(
        self, terms: list[tuple[Postings, int]], rows: np.ndarray
    ) -> np.ndarray | int:
        self.postings_read += len(terms) * len(rows)
        return sum(weight * postings.probe(rows) for postings, weight in terms)

    def _wide_scores(
        self, terms: list[tuple[Postings, int]], rows: np.ndarray, own_id: int
    ) -> np.ndarray:
        """Compute full scores with arbitrary-precision integers when partial sums could overflow int64."""
        self.postings_read += len(terms) * len(rows)
        scores = sum(
            weight * postings.probe(rows).astype(object) for postings, weight in terms
        )
        for vec_id, score in zip(self._ids[rows], scores):
            if score not in _INT64_RANGE:
                raise OverflowError(
                    f"the score of vectors {own_id} and {vec_id} does not fit 64 bits"
                )
        return scores.astype(np.int64)

    def _best(
        self, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids[rows]
        order = np.lexsort((ids, -scores))
        top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
        return ids[top_indices], scores[top_indices]
