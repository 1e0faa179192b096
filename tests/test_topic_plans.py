"""Tests for the topic queries against a dense-matrix reference implementation and k-means invariants."""

from __future__ import annotations

import numpy as np
import pytest

from masthead.plans import streams
from tests import brute_force
from tests.brute_force import DenseCorpus, squared_distances
from tests.support import assert_rows, group_rows, collect_records, table


@pytest.fixture(scope="module")
def titled(data_dir):
    return [row for row in table(data_dir, "headlines") if row.title is not None]


@pytest.fixture(scope="module")
def corpus(data_dir, titled):
    return DenseCorpus(data_dir, [row.title for row in titled])


def group_members_by_topic(data_dir, headlines):
    for row in headlines:
        row.cluster = brute_force.repeatable_topics(data_dir)[row.title][1]
    return group_rows(headlines, "cluster")


def assert_centroids_converged(rows, corpus, k):
    num_distinct_vectors = len({vector.tobytes() for vector in corpus.vectors})
    assert sorted(row.cluster for row in rows) == list(
        range(min(k, num_distinct_vectors))
    )
    if not rows:
        return
    assert len({tuple(row.centre) for row in rows}) == len(rows)
    distances = squared_distances(corpus.vectors, [row.centre for row in rows])
    assignments = distances.argmin(axis=0)
    costs = distances.min(axis=0) * corpus.sightings
    for index, row in enumerate(rows):
        assert row.size == corpus.sightings[assignments == index].sum()
        assert row.cost == pytest.approx(
            costs[assignments == index].sum(), rel=1e-9, abs=1e-6
        )

    cluster_indices, means = corpus.means(assignments)
    cost_reduction = sum(
        rows[i].size * ((mean - rows[i].centre) ** 2).sum()
        for i, mean in zip(cluster_indices, means)
    )
    assert cost_reduction <= 0.0005 * costs.sum() + 1e-9


def assert_valid_cluster_assignments(data_dir, rows, training, normalize=False):
    """Assert that equal vectors share a cluster, 2+ clusters are used, and 95%+ of rows get the nearest centroid."""
    if not rows:
        return
    cluster_by_title = {row.title: row.cluster for row in rows}
    assert all(
        row.cluster == cluster_by_title[row.title] and row.cluster in range(3)
        for row in rows
    )
    assert len(set(cluster_by_title.values())) >= 2

    training_corpus = DenseCorpus(data_dir, [row.title for row in training], normalize)
    labelled_corpus = DenseCorpus(data_dir, [row.title for row in rows], normalize)
    vectors = (
        labelled_corpus.vectors
        if training is rows
        else labelled_corpus.tf * training_corpus.idf
    )
    assignments = np.array(
        [cluster_by_title[title] for title in labelled_corpus.titles]
    )
    cluster_by_vector = dict(
        zip(map(np.ndarray.tobytes, labelled_corpus.tf), assignments)
    )
    assert [
        cluster_by_vector[tf.tobytes()] for tf in labelled_corpus.tf
    ] == assignments.tolist()

    cluster_ids, centroids = training_corpus.means(
        np.array([cluster_by_title[title] for title in training_corpus.titles])
    )
    in_nearest_cluster = (
        cluster_ids[squared_distances(vectors, centroids).argmin(axis=0)] == assignments
    )
    assert labelled_corpus.sightings[in_nearest_cluster].sum() >= 0.95 * len(rows)


def test_stream_topic_labels(spark, data_dir, titled):
    poll_ids = sorted({row.poll_id for row in table(data_dir, "headlines")})
    training_poll_ids = set(poll_ids[: (len(poll_ids) + 1) // 2])
    labelled_df = streams.stream_topic_labels(spark, data_dir)
    assert_rows(
        labelled_df.drop("cluster"),
        [(row.poll_id, row.source, row.title) for row in titled],
    )
    rows = collect_records(labelled_df)
    assert_valid_cluster_assignments(
        data_dir,
        rows,
        training=[row for row in rows if row.poll_id in training_poll_ids],
    )
