"""Tests for deduplicating polled headlines into articles. URLs and titles are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import combinations, product

import pytest
from pyspark.sql.functions import timestamp_micros, unix_micros

from masthead import schemas
from masthead.operators import articles
from masthead.operators.articles import (
    count_article_keywords,
    get_latest_articles,
    title_revisions,
)
from masthead.sources.dataset import read_table
from tests.awkward_tables import START
from tests.support import assert_rows, parse_utc


def headlines(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.POLLED_HEADLINES)


def assert_hash_aggregation_before_shuffle(df, capsys):
    """Assert that the scan stage performs a map-side hash aggregation, with no sort, before the shuffle."""
    df.explain()
    scan_stage_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "HashAggregate" in scan_stage_plan and "Sort" not in scan_stage_plan


@pytest.fixture
def sorted_records(monkeypatch):
    """Track how many records each merge_articles call must sort to select the latest ones."""
    counts = []
    original_merge = articles.merge_articles

    def merge_spy(df):
        counts.append(df.count())
        return original_merge(df)

    monkeypatch.setattr(articles, "merge_articles", merge_spy)
    return counts


def test_counts_article_keywords_without_sorting_input(spark, capsys):
    rows = [
        ("wire", "Storm nears" if poll < 90 else "Storm storm", "a", START, poll)
        for poll in range(99)
    ]
    counts_df = count_article_keywords(
        headlines(spark, *rows, ("wire", "Storm ends", "b", START, 0))
    )
    assert_hash_aggregation_before_shuffle(counts_df, capsys)
    assert_rows(counts_df, [("storm", 3, 2), ("ends", 1, 1)])


def test_selects_latest_version_without_sorting_input(spark, capsys):
    later_ts = parse_utc("2030-01-01T00:00:00")
    rows = [("wire", "first", "a", START, poll) for poll in (1, 2, 2, 9)]
    rows += [("wire", "second", "a", later_ts, 5), ("zine", "third", "a", None, 9)]
    rows += [
        (None, None, "b", None, 4),
        ("wire", "gone", "b", later_ts, 3),
        ("wire", "unlinked", "", START, 1),
    ]
    latest_df = get_latest_articles(headlines(spark, *rows))
    assert_hash_aggregation_before_shuffle(latest_df, capsys)
    assert_rows(
        latest_df,
        [("a", "wire", "first", START, 6, 1, 9), ("b", None, None, None, 2, 3, 4)],
    )


def test_refetched_undated_article_is_deduplicated_before_sort(
    spark, sorted_records, capsys
):
    rows = [
        ("wire", "undated", "a", START + timedelta(hours=hour), hour * 10**9)
        for hour in range(500)
    ]
    latest_df = get_latest_articles(headlines(spark, *rows))
    assert sorted_records == [1]
    assert_hash_aggregation_before_shuffle(latest_df, capsys)
    assert_rows(
        latest_df,
        [("a", "wire", "undated", START + timedelta(hours=499), 500, 0, 499 * 10**9)],
    )


def test_orders_by_poll_id_then_timestamp_across_int64_range(spark):
    sorted_values = [None, -(2**63), -(2**63) + 1, -1, 0, 1, 2**63 - 2, 2**63 - 1]
    pairs = {
        str(pair): pair
        for pair in combinations(product(sorted_values, sorted_values), 2)
    }
    rows = [
        ("wire", "same", url, *sort_key)
        for url, pair in pairs.items()
        for sort_key in (*pair, pair[0])
    ]
    schema = "source string, title string, url string, poll_id bigint, micros bigint"
    headlines_df = spark.createDataFrame(rows, schema).withColumn(
        "ts", timestamp_micros("micros")
    )
    latest_df = get_latest_articles(headlines_df).select(
        "url", "last_poll_id", unix_micros("ts")
    )
    assert_rows(
        latest_df, [(url, *latest_key) for url, (_, latest_key) in pairs.items()]
    )


def test_tracks_revisions_across_arbitrary_poll_ids_without_sorting_input(
    spark, capsys
):
    rng = random.Random(7)
    polls = [None, -(2**63), *range(-70, 200), 2**63 - 2, 2**63 - 1]
    rows, expected = [], []
    for url, n_variants in {"steady": 1, "wavering": 2, "shared": 900}.items():
        old_title, revision = None, 0
        for poll in polls:
            titles = [
                f"take {rng.randrange(n_variants)}"
                for _ in range(rng.choice([0, 1, 1, 2, 5]))
            ]
            rows += [("wire", title, url, START, poll) for title in (None, *titles)]
            new_title = max(titles, default=old_title)
            if old_title not in (None, new_title):
                revision += 1
                expected.append((url, revision, poll, old_title, new_title))
            old_title = new_title
    rng.shuffle(rows)
    revisions_df = title_revisions(headlines(spark, *rows))
    assert_hash_aggregation_before_shuffle(revisions_df, capsys)
    assert_rows(revisions_df, expected)
