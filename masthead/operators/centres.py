"""Cluster assignment and cost computation for a corpus against given centroids.

Spark's k-means neither accepts initial clusters nor reports per-cluster cost. Both are implemented
here: Spark partitions the titles, each task processes its Arrow batches with NumPy, and only
partial aggregates the size of the centroids are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from masthead.functions.evaluation import prevent_inlining
from masthead.operators.features import Corpus, TermRule, unpack_term_counts
from masthead.operators.topics import MAX_ITERATIONS, TOPICS
from masthead.runtime import cached, create_empty_df

CENTROID_REPORT_SCHEMA = (
    "k int, cluster int, size bigint, cost double, centre array<double>"
)

# Squared distances within this relative tolerance count as ties, to allow for floating-point error.
_TIE_TOLERANCE = 1e-12


class _SparseBatch:
    """Sparse term counts for an Arrow batch of titles, stored as flat arrays."""

    def __init__(self, buckets: pa.ListArray, counts: pa.ListArray):
        self.size = len(buckets)
        self.rows = np.repeat(np.arange(self.size), buckets.value_lengths().to_numpy())
        self.buckets = buckets.flatten().to_numpy().astype(np.intp)
        self.counts = counts.flatten().to_numpy()

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, minlength=self.size)

    def squared_distances(self, idf: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Return squared Euclidean distances, with one row per centroid and one column per title."""
        weights = self.counts * idf[self.buckets]
        distances = np.empty((len(centroids), self.size))
        for distance_row, centroid in zip(distances, centroids, strict=True):
            centroid_weights = centroid[self.buckets]
            # Sum in the same order as row_sums so that a title equal to its centroid gets exactly 0.
            absent_terms_sq = np.cumsum(centroid**2)[-1] - self.row_sums(
                centroid_weights**2
            )
            distance_row[:] = self.row_sums(
                (weights - centroid_weights) ** 2
            ) + np.maximum(absent_terms_sq, 0)
        return distances


def _find_nearest_centroids(distances: np.ndarray) -> np.ndarray:
    """Return the index of each title's nearest centroid, breaking ties by lowest index."""
    return np.argmax(distances <= distances.min(axis=0) * (1 + _TIE_TOLERANCE), axis=0)


def build_centroid_report(
    corpus: Corpus, centroids_by_k: Mapping[int, np.ndarray]
) -> DataFrame:
    """Report each cluster's centroid, size and cost for several clusterings in a single pass.

    Size is the number of sightings nearest to the centroid; cost is the sum of their squared distances.
    """
    spark = corpus.titles.sparkSession
    idf = corpus.idf
    if corpus.size == 0:
        return create_empty_df(spark, CENTROID_REPORT_SCHEMA)
    k_values = np.concatenate(
        [
            np.full(len(centroids), k, np.int32)
            for k, centroids in centroids_by_k.items()
        ]
    )
    cluster_ids = np.concatenate(
        [np.arange(len(c), dtype=np.int32) for c in centroids_by_k.values()]
    )
    all_centroids = np.concatenate(list(centroids_by_k.values()))

    def compute_partial_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(k_values), np.int64)
        costs = np.zeros(len(k_values))
        for batch in batches:
            sightings = batch["sightings"].to_numpy()
            distances = _SparseBatch(
                batch["buckets"], batch["counts"]
            ).squared_distances(idf, all_centroids)
            for centroid_indices in (
                np.flatnonzero(k_values == k) for k in np.unique(k_values)
            ):
                nearest = centroid_indices[
                    _find_nearest_centroids(distances[centroid_indices])
                ]
                np.add.at(sizes, nearest, sightings)
                np.add.at(
                    costs, nearest, sightings * distances[centroid_indices].min(axis=0)
                )
        yield pa.record_batch(
            {"k": k_values, "cluster": cluster_ids, "size": sizes, "cost": costs}
        )

    totals = (
        _get_term_vectors(corpus)
        .mapInArrow(
            compute_partial_costs, "k int, cluster int, size bigint, cost double"
        )
        .groupBy("k", "cluster")
        .agg(F.sum("size").alias("size"), F.sum("cost").alias("cost"))
    )
    lookup = spark.createDataFrame(
        pa.table({"k": k_values, "cluster": cluster_ids, "centre": list(all_centroids)})
    )
    return totals.join(lookup, ["k", "cluster"])


@dataclass(frozen=True)
class _ClusterMeans:
    """IDs and mean vectors of the non-empty clusters."""

    clusters: np.ndarray
    vectors: np.ndarray

    def same_as(self, other: _ClusterMeans) -> bool:
        return np.array_equal(self.clusters, other.clusters) and np.array_equal(
            self.vectors, other.vectors
        )


@dataclass(frozen=True)
class DeterministicKMeans:
    """Deterministic k-means: the same input always produces the same clusters and cluster IDs.

    A title's initial cluster is the sum of its terms' hash buckets, modulo ``k``. Centroids are
    derived from integer totals, so they do not depend on row order or partitioning. Ties go to
    the lowest cluster ID, and a cluster that becomes empty is dropped permanently.
    """

    rule: TermRule
    idf: np.ndarray
    centres: _ClusterMeans
    final_means: _ClusterMeans

    @classmethod
    def fit(
        cls, corpus: Corpus, k: int = TOPICS, max_iterations: int = MAX_ITERATIONS
    ) -> DeterministicKMeans:
        """Reassign titles to their nearest centroids until convergence or ``max_iterations``."""
        if max_iterations < 1:
            raise ValueError("at least one iteration is needed")
        with cached(_get_term_vectors(corpus)) as vectors:
            means = _compute_cluster_means(vectors, corpus.idf, k, None)
            for _ in range(max_iterations):
                centroids, means = means, _compute_cluster_means(
                    vectors, corpus.idf, k, means
                )
                if means.same_as(centroids):
                    break
        return cls(corpus.rule, corpus.idf, centroids, means)

    def label(self, headlines: DataFrame) -> DataFrame:
        """Return rows that have a title, with ``cluster`` and ``distance`` added; see :meth:`assign`."""
        return self.assign(self.rule.with_term_counts(headlines))

    def assign(self, features: DataFrame) -> DataFrame:
        """Replace ``tf`` with the title's ``cluster`` and its ``distance`` to that cluster's mean."""
        idf = self.idf
        centroids = self.centres
        means = self.final_means

        @arrow_udf("cluster int, distance double")
        def predict(buckets: pa.Array, counts: pa.Array) -> pa.Array:
            titles = _SparseBatch(buckets, counts)
            cluster_ids = centroids.clusters[
                _find_nearest_centroids(
                    titles.squared_distances(idf, centroids.vectors)
                )
            ]
            membership_mask = means.clusters[:, None] == cluster_ids
            distances = np.sqrt(
                (titles.squared_distances(idf, means.vectors) * membership_mask).sum(
                    axis=0
                )
            )
            return pa.StructArray.from_arrays(
                [cluster_ids, distances], ["cluster", "distance"]
            )

        predictions = unpack_term_counts(features).withColumn(
            "place", prevent_inlining(predict("buckets", "counts"))
        )
        return predictions.select(
            *(name for name in features.columns if name != "tf"), "place.*"
        )


def _get_term_vectors(corpus: Corpus) -> DataFrame:
    return unpack_term_counts(corpus.titles).select("sightings", "buckets", "counts")


def _compute_cluster_means(
    df: DataFrame, idf: np.ndarray, k: int, centroids: _ClusterMeans | None
) -> _ClusterMeans:
    """Compute cluster means, assigning titles to the nearest of ``centroids`` or, if None, to initial clusters."""
    num_features = len(idf)

    # One row per cluster: term counts per bucket, weighted by sightings, then total sightings.
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((k, num_features + 1), np.int64)
        for batch in batches:
            titles = _SparseBatch(batch["buckets"], batch["counts"])
            sightings = batch["sightings"].to_numpy()
            if centroids is None:
                labels = (
                    titles.row_sums(titles.buckets * titles.counts).astype(np.int64) % k
                )
            else:
                labels = centroids.clusters[
                    _find_nearest_centroids(
                        titles.squared_distances(idf, centroids.vectors)
                    )
                ]
            weighted_counts = titles.counts * sightings[titles.rows]
            np.add.at(
                partial_sums, (labels[titles.rows], titles.buckets), weighted_counts
            )
            np.add.at(partial_sums[:, num_features], labels, sightings)
        yield pa.record_batch(
            {"cell": np.arange(partial_sums.size), "total": partial_sums.ravel()}
        )

    partition_sums = df.mapInArrow(compute_partial_sums, "cell bigint, total bigint")
    cell_totals = (
        partition_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros((k, num_features + 1), np.int64)
    totals.flat[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    non_empty = np.flatnonzero(totals[:, num_features]).astype(np.int32)
    return _ClusterMeans(
        non_empty,
        totals[non_empty, :num_features] / totals[non_empty, num_features:] * idf,
    )
