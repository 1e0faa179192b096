"""Tests that sketch estimates match exact counts within their error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, concat, explode, lit, sequence, translate

from masthead.jobs.vocabulary import VOCABULARY_DIGESTS, merge_vocabulary_digests
from masthead.operators.keywords import count_by_word
from masthead.operators.sketches import (
    CountMinSketch,
    sketch_frequent_words,
    rank_frequent_words,
    estimate_vocabulary_growth,
)
from masthead.plans import sketches, streams
from masthead.sources.store import Load
from tests.brute_force import keyword_counts, keywords
from tests.support import assert_rows, group_rows, collect_records, table, parse_utc


def assert_top_k_within_error_bounds(ranking, exact_counts):
    rows = sorted(collect_records(ranking), key=lambda row: row.rank)
    error_bound = math.ceil(0.0005 * sum(exact_counts.values()))
    top_words = {row.word for row in rows}
    assert len(top_words) == len(rows) == min(15, len(exact_counts))
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (-row.estimate, row.word))
    assert all(
        row.word in exact_counts
        and abs(row.estimate - exact_counts[row.word]) <= error_bound
        for row in rows
    )
    max_omitted_count = max(
        (count for word, count in exact_counts.items() if word not in top_words),
        default=0,
    )
    assert all(
        max_omitted_count <= exact_counts[word] + 2 * error_bound for word in top_words
    )


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def create_distinct_titles(spark, count):
    """Return a DataFrame of distinct single-word titles."""
    suffix = translate(col("id").cast("string"), "0123456789", "bcdfgjkqxz")
    return spark.range(count).select(concat(lit("word"), suffix).alias("title"))


@pytest.mark.parametrize(
    "query", [sketches.approx_top_keywords, streams.stream_approx_top_keywords]
)
def test_top_keywords(spark, data_dir, query):
    assert_top_k_within_error_bounds(
        query(spark, data_dir), keyword_counts(data_dir, table(data_dir, "headlines"))
    )


@pytest.mark.parametrize("leaders", [0, 4, 40])
def test_top_keywords_when_vocabulary_exceeds_sketch_capacity(
    spark, monkeypatch, leaders
):
    monkeypatch.setattr("masthead.operators.sketches.SKETCHES_PER_MERGE", 3)
    heavy_hitters = create_distinct_titles(spark, leaders).withColumn(
        "copy", explode(sequence(lit(1), lit(2_000)))
    )
    headlines = create_distinct_titles(spark, 600_000).union(
        heavy_hitters.select("title")
    )
    exact_counts = {
        row.word: row.count for row in collect_records(count_by_word(headlines))
    }
    assert_top_k_within_error_bounds(
        rank_frequent_words(sketch_frequent_words(headlines)), exact_counts
    )


def test_keyword_counts(spark, data_dir):
    exact_counts = keyword_counts(data_dir, table(data_dir, "headlines"))
    watchlist_words = {
        word for row in table(data_dir, "keyword_lists") for word in row.keywords or []
    } - {None}
    rows = collect_records(sketches.approx_keyword_counts(spark, data_dir))
    assert sorted(row.word for row in rows) == sorted(watchlist_words)
    assert all(
        0
        <= row.estimate - exact_counts[row.word]
        <= math.ceil(0.0001 * exact_counts.total())
        for row in rows
    )


def test_count_min_sketch_bounds_size_and_error_at_high_cardinality(spark):
    sketch = CountMinSketch()
    digest = sketch.digest(create_distinct_titles(spark, 500_000))
    assert digest.count() <= sketch.depth * sketch.width
    estimates = collect_records(
        sketch.estimate(digest, create_distinct_titles(spark, 1_000).toDF("word"))
    )
    assert all(1 <= row.estimate <= 1 + 0.0001 * 500_000 for row in estimates)


def test_distinct_by_source(spark, data_dir):
    by_source = group_rows(table(data_dir, "headlines"), "source")
    rows = collect_records(sketches.approx_distinct_by_source(spark, data_dir))
    assert len(rows) == len(by_source)
    for row in rows:
        source_rows = by_source[row.source]
        assert row.sightings == len(source_rows)
        assert_close(row.articles, len({r.url for r in source_rows if r.url}))
        assert_close(row.unique_keywords, len(keyword_counts(data_dir, source_rows)))


def test_vocabulary_growth(spark, data_dir):
    keywords_by_day = {}
    for row in table(data_dir, "headlines"):
        if row.ts and keywords(data_dir, row.title):
            keywords_by_day.setdefault(row.ts.date(), set()).update(
                keywords(data_dir, row.title)
            )
    rows = sorted(
        collect_records(sketches.approx_vocabulary_growth(spark, data_dir)),
        key=lambda row: row.day,
    )
    assert [row.day for row in rows] == sorted(keywords_by_day)
    cumulative_keywords = set()
    for row in rows:
        cumulative_keywords |= keywords_by_day[row.day]
        assert_close(row.keywords_that_day, len(keywords_by_day[row.day]))
        assert_close(row.keywords_to_date, len(cumulative_keywords))


def test_late_arriving_data_merges_into_existing_daily_sketch(spark, store):
    day1_ts = parse_utc("2024-12-31T23:00:00")
    day2_ts = parse_utc("2025-01-01T01:00:00")
    loads = {
        "first": [("rain storm", day1_ts), ("rain", day2_ts)],
        "second": [("storm flood", day1_ts)],
    }
    for load_id, rows in loads.items():
        merge_vocabulary_digests(
            store,
            Load(load_id, spark.createDataFrame(rows, "title string, ts timestamp")),
        )
    assert_rows(
        estimate_vocabulary_growth(store.read(VOCABULARY_DIGESTS)),
        [(day1_ts.date(), 3, 3), (day2_ts.date(), 1, 3)],
    )
