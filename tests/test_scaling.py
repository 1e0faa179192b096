"""Tests for the query plan and helper properties that jobs need to scale on a cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import format_string, lit, spark_partition_id

from masthead import schemas
from masthead.operators.counts import rank_sources
from masthead.operators.feed_reports import FETCH_BLOCK_SIZE, compute_feed_health
from masthead.operators.sketches import (
    build_daily_vocabulary_sketches,
    sketch_frequent_words,
)
from masthead.plans.catalog import QUERIES
from masthead.runtime import (
    CHECKPOINT_SETTING,
    materialize,
    settings,
    get_shared_folder,
    new_work_folder,
)
from masthead.sources.dataset import read_table
from masthead.sources.polls import split_into_loads
from tests.awkward_tables import START
from tests.support import assert_rows


@pytest.fixture
def plan_of(spark, recorded_dir, capsys):
    def explain(query):
        df = QUERIES[query](spark, recorded_dir) if isinstance(query, str) else query
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        ("parse_feed_entries", "from_xml("),
        ("feed_errors", "from_xml("),
        ("read_landed_headlines", "from_json("),
        ("read_snapshot_sections", "from_json("),
        ("snapshot_page_figures", "from_json("),
        ("headline_keywords", "split("),
        ("cap_text_lengths", "regexp_extract_all("),
    ],
)
def test_row_wise_queries_parse_once_in_jvm_without_shuffle(plan_of, query, parser):
    plan = plan_of(query)
    assert plan.count(parser) == 1
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "query", ["hourly_top_keywords", "source_keyword_lists", "daily_source_briefings"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        "rank_sources",
        "hourly_timeline",
        "source_hour_counts",
        "source_freshness",
        "title_revisions",
    ],
)
def test_plan_avoids_single_partition_and_cartesian_or_nested_loop_joins(
    plan_of, query
):
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan_of(query))


def test_keyword_counts_read_only_titles(plan_of):
    assert "ReadSchema: struct<title:string>" in plan_of("top_keywords")


@pytest.mark.parametrize(
    "query",
    [
        "keyword_counts",
        "top_keywords",
        "approx_keyword_counts",
        "approx_distinct_by_source",
    ],
)
def test_keyword_counts_and_sketches_do_not_shuffle_by_title(plan_of, query):
    assert not re.search(r"partitioning\([^)]*title", plan_of(query))


def test_daily_sketches_do_not_shuffle_by_title(spark, recorded_dir, plan_of):
    sketches = build_daily_vocabulary_sketches(
        read_table(spark, recorded_dir, "headlines")
    )
    assert not re.search(r"partitioning\([^)]*title", plan_of(sketches))


def test_sketch_shard_count_is_independent_of_k(spark, recorded_dir):
    assert (
        sketch_frequent_words(
            read_table(spark, recorded_dir, "headlines"), k=2, shards=40
        ).count()
        == 40
    )


def test_load_poll_range_filter_is_pushed_down(spark, recorded_dir, plan_of):
    first_load = split_into_loads(read_table(spark, recorded_dir, "headlines"))[0]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(poll_id.*LessThanOrEqual",
        plan_of(first_load.rows),
    )


def test_ranks_are_consecutive_across_partitions(spark):
    counts = (
        spark.range(5_000)
        .select(format_string("s%04d", "id"), lit(1))
        .toDF("source", "count")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked = rank_sources(counts)
    assert ranked.select(spark_partition_id()).distinct().count() > 1
    assert_rows(ranked, [(f"s{i:04d}", 1, i + 1) for i in range(5_000)])


def test_outage_is_merged_across_fetch_blocks(spark):
    history = "..x.xxxxxxxx.x..xxxx"
    fetches = [
        (
            1,
            i // 10,
            i * (FETCH_BLOCK_SIZE // 3),
            START,
            "fetch" if status == "x" else None,
        )
        for i, status in enumerate(history)
    ]
    schema = "feed_id bigint, poll_id bigint, fetch_id bigint, fetched_at timestamp, stage string"
    feeds = spark.createDataFrame([(1, "wire", "")], schemas.FEEDS)
    health = compute_feed_health(feeds, spark.createDataFrame(fetches, schema))
    assert_rows(health, [(1, "wire", 20, 14, 8, 4, START)])


def test_work_folders_and_checkpoints_use_shared_folder(spark):
    shared_folder = spark.conf.get(CHECKPOINT_SETTING)
    assert new_work_folder(spark, "job").startswith(f"{shared_folder}/job-")
    materialize(spark.range(1))
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_cluster_session_requires_shared_folder_config():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
