"""Tests for the Jaccard similarity join and connected components."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import explode

from masthead.llm.components import connected_components
from masthead.llm.jaccard_join import (
    BLOCK_ENTRIES,
    _JaccardJoin,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_words,
    make_messy_documents,
    generate_text,
)
from tests.support import assert_rows


def numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def make_mixed_rows():
    """Build a large near/exact duplicate cluster, a similarity chain, texts sharing a passage, and singletons."""
    texts = [
        replace_words(generate_text("group", 120), seed, seed % 5)
        for seed in range(150)
    ]
    texts += [numbered_words(3 * step, 3 * step + 60) for step in range(25)]
    texts += [
        f"{generate_text('passage', 70)} {generate_text(seed, seed)}"
        for seed in range(30)
    ]
    texts += [generate_text(seed, seed % 9) for seed in range(100, 200)]
    texts += [replace_words(generate_text("long", 30_000), 1, 300)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "threshold", "block_entries"),
    [(4, 0.85, BLOCK_ENTRIES), (5, 0.8, 12_000), (1, 0.3, 30_000)],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, block_entries
):
    docs, rows = make_messy_documents(spark, make_mixed_rows())
    expected = brute_force.jaccard_join(rows, width, threshold)
    assert_rows(jaccard_join(docs, width, threshold, block_entries), expected)


def test_disabling_link_counts_preserves_components(spark):
    docs, rows = make_messy_documents(spark, make_mixed_rows())
    expected = [row[:3] for row in brute_force.jaccard_join(rows, 5, 0.8)]
    assert_rows(jaccard_join(docs, block_entries=4_000, count_links=False), expected)


def test_large_near_duplicate_cluster_avoids_pairwise_block_comparison(
    spark, monkeypatch
):
    original_multiply = _JaccardJoin.multiply
    partner_counts = []

    def multiply_spy(join, df):
        partner_counts.append(df.select(explode("partners")).count())
        return original_multiply(join, df)

    monkeypatch.setattr(_JaccardJoin, "multiply", multiply_spy)
    docs = documents(
        spark,
        [
            (seed, replace_words(generate_text("group", 200), seed, 2))
            for seed in range(2_000)
        ],
    )
    components = jaccard_join(docs, block_entries=20_000, count_links=False)
    assert_rows(components.groupBy("component_id").count(), [(0, 2_000)])
    assert sum(partner_counts) < 10 * 2_000


def test_similarity_threshold_is_inclusive(spark, never_broadcast):
    rows = [
        (1, numbered_words(0, 23)),
        (2, numbered_words(0, 20)),
        (3, numbered_words(100, 122)),
        (4, numbered_words(100, 119)),
    ]
    expected = [(1, 20, 1, 1), (2, 17, 1, 1), (3, 19, 3, 0), (4, 16, 4, 0)]
    assert_rows(jaccard_join(documents(spark, rows), 4, 0.85), expected)


def test_deduplication_keeps_smallest_id_per_component(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, replace_words(text, 1, 1)),
        (3, numbered_words(0, 100)),
        (9, text),
        (6, None),
        (None, "no id"),
    ]
    rows += 2 * [(7, None), (8, generate_text(2))]
    docs = documents(spark, rows)
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.dtypes == docs.dtypes
    assert_rows(deduplicated_docs.select("doc_id"), [(3,), (6,), (7,), (8,)])


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        jaccard_join(documents(spark, []), threshold=0)


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(500, 999)),
        (2_000, 2_000),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in range(501, 1_000)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
