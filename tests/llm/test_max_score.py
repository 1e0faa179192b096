"""Tests for exact top-k search."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from masthead.llm.max_score import Shard, quantize, top_k_search
from tests.llm import brute_force
from tests.support import assert_rows

EMBEDDINGS = "vec_id long, embedding array<double>, terms string, score string"
SPARSE_VECTOR = st.dictionaries(st.integers(0, 9), st.integers(-4, 4))


def build_shard(corpus):
    terms = pa.array([list(vector) for vector in corpus.values()], pa.list_(pa.int64()))
    weights = pa.array(
        [list(vector.values()) for vector in corpus.values()], terms.type
    )
    return Shard(pa.table({"vec_id": list(corpus), "terms": terms, "weights": weights}))


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(0, 60), SPARSE_VECTOR, min_size=1),
    SPARSE_VECTOR,
    st.integers(1, 4),
)
def test_pruned_search_matches_brute_force(corpus, query, k):
    ids, scores = build_shard(corpus).search(query, k, own_id=0)
    assert list(zip(ids, scores)) == [
        row[2:] for row in brute_force.top_k({0: query}, corpus, k)
    ]


def test_avoids_full_scan_of_non_essential_posting_lists():
    corpus = {
        n: {0: 1, 1: 1 + n % 2, **({2: 50 + n % 7} if n % 100 == 0 else {})}
        for n in range(5_000)
    }
    shard = build_shard(corpus)
    ids, _ = shard.search({0: 1, 1: 1, 2: 1}, 3, own_id=-1)
    assert ids.tolist() == [300, 1_000, 1_700]
    assert shard.postings_read < 500


def test_merged_shard_and_block_results_match_brute_force(spark):
    rng = random.Random(1)
    valid = {n: [rng.gauss(0, 0.2) for _ in range(12)] for n in range(200)}
    valid |= {n: valid[10] for n in range(200, 300)} | {
        300: [],
        310: [0.0] * 12,
        320: [-0.001, 5e4],
    }
    invalid = {
        400: None,
        410: [1.0, None],
        420: [math.nan],
        430: [-math.inf],
        440: [math.inf],
        None: [1.0],
    }
    duplicates = [(10, valid[10]), (11, valid[11])]
    rows = [
        (*row, "other", "other")
        for row in (*valid.items(), *invalid.items(), *duplicates)
    ]
    vectors = quantize(spark.createDataFrame(rows, EMBEDDINGS))

    corpus = {
        n: {term: math.floor(256 * x) for term, x in enumerate(vector)}
        for n, vector in valid.items()
    }
    expected = brute_force.top_k(
        {n: vector for n, vector in corpus.items() if n % 10 == 0}, corpus, 5
    )
    queries = vectors.filter("vec_id % 10 = 0")
    assert_rows(
        top_k_search(queries, vectors, 5, shard_size=70, block_size=12), expected
    )


def test_supports_large_magnitude_vectors_as_queries_and_candidates(spark):
    rows = {1: [0.5, 0.25], 2: [2e7, 0.0], 3: [0.0, -2e7], 4: [-0.125, 0.5]}
    vectors = quantize(
        spark.createDataFrame([(*row, "", "") for row in rows.items()], EMBEDDINGS)
    )
    corpus = {
        n: {term: math.floor(256 * x) for term, x in enumerate(vector)}
        for n, vector in rows.items()
    }
    assert_rows(top_k_search(vectors, vectors), brute_force.top_k(corpus, corpus, 5))


def test_search_raises_only_when_final_score_overflows_int64():
    shard = build_shard({1: {0: 2**40, 1: 1 - 2**40}, 2: {0: 3}})
    ids, scores = shard.search({0: 2**40, 1: 2**40}, 2, own_id=0)
    assert list(zip(ids, scores)) == [(2, 3 * 2**40), (1, 2**40)]
    for weight in (2**40, -(2**40)):
        with pytest.raises(OverflowError, match="vectors 0 and 1"):
            shard.search({0: weight}, 2, own_id=0)


@pytest.mark.parametrize("component", [1e30, -1e308])
def test_quantize_raises_when_weight_overflows_int64(spark, component):
    with pytest.raises(PySparkException, match="vector 440 does not fit 64 bits"):
        quantize(
            spark.createDataFrame([(440, [component], "", "")], EMBEDDINGS)
        ).collect()


def test_deduplicates_ids_keeping_highest_score(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [3.0, 1.0]),
        (2, [0.0, 4.0]),
        (3, [2.0, 1.0]),
        (4, [1.0]),
    ]
    vectors = quantize(
        spark.createDataFrame([(*row, "", "") for row in rows], EMBEDDINGS), scale=1
    )
    actual = top_k_search(vectors.filter("vec_id = 1"), vectors, k=2, shard_size=2)
    assert_rows(actual, [(1, 1, 2, 4), (1, 2, 3, 2)])


def test_merge_applies_top_k_limit_before_single_shuffle(spark):
    vectors = quantize(spark.createDataFrame([(1, [1.0], "", "")], EMBEDDINGS))
    plan = (
        top_k_search(vectors, vectors)._jdf.queryExecution().executedPlan().toString()
    )
    merge_plan = plan.partition("FlatMapCoGroupsInArrow")[0]
    assert merge_plan.count("Exchange") == 1
    assert "WindowGroupLimit" in merge_plan.partition("Exchange")[2]


def test_handles_fewer_than_k_candidates(spark):
    vectors = quantize(
        spark.createDataFrame([(1, [1.0], "", ""), (2, [-1.0], "", "")], EMBEDDINGS)
    )
    assert_rows(
        top_k_search(vectors, vectors), [(1, 1, 2, -65_536), (2, 1, 1, -65_536)]
    )
    assert top_k_search(vectors, vectors.limit(0)).isEmpty()
    assert top_k_search(vectors.limit(0), vectors.limit(0)).isEmpty()
