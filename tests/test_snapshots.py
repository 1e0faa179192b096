"""Tests for building, publishing and reading dashboard snapshots."""

from __future__ import annotations

import json
import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from masthead import schemas
from masthead.jobs.counts import read_counts
from masthead.jobs.snapshots import read_snapshot, write_snapshot
from masthead.operators.dashboard import count_headlines, build_dashboard_report
from masthead.plans import recovery_sql, snapshots, streams, streams_sql
from tests.brute_force import ranking
from tests.support import assert_rows, collect_records, run_sql, table, parse_utc


def get_view_counts(data_dir, sql):
    counts = {"by_source": {}, "by_window": {}, "top_words": {}}
    for view, item, count in run_sql(data_dir, sql)[1]:
        counts[view][item] = count
    return counts.values()


def assert_snapshot(snapshot, source_counts, hourly_counts, word_counts):
    assert_rows(
        snapshot.drop("updated_at"),
        [
            (
                ranking(source_counts),
                sorted(hourly_counts.items()),
                ranking(word_counts)[:15],
            )
        ],
    )
    assert re.fullmatch(r"\d\d:\d\d:\d\d", collect_records(snapshot)[0].updated_at)


def count_headlines_for_title(spark, title):
    rows = [(None, title, "", parse_utc("2025-03-09T02:30:00"))]
    return count_headlines(spark.createDataFrame(rows, schemas.HEADLINE))


def test_publish_snapshot(spark, data_dir):
    source_counts, hourly_counts, word_counts = get_view_counts(
        data_dir, recovery_sql.MERGE_COUNT_INCREMENTS
    )
    max_event_time = max(
        (row.ts for row in table(data_dir, "headlines") if row.ts), default=None
    )
    closed_windows = {
        hour: count
        for hour, count in hourly_counts.items()
        if parse_utc(hour) + timedelta(hours=3) <= max_event_time
    }
    assert_snapshot(
        snapshots.publish_snapshot(spark, data_dir),
        source_counts,
        closed_windows,
        word_counts,
    )


def test_live_snapshots(spark, data_dir):
    assert_snapshot(
        streams.live_snapshots(spark, data_dir),
        *get_view_counts(data_dir, streams_sql.LIVE_COUNTS),
    )


def test_returns_placeholder_when_no_snapshot_exists(store):
    assert_rows(read_snapshot(store), [([], [], [], "waiting...")])


def test_snapshot_is_single_json_object_and_preserves_null_sources(spark, store):
    write_snapshot(store, count_headlines_for_title(spark, "rain"))
    [file] = Path(store.folder.path).rglob("*.json")
    snapshot = json.loads(file.read_text())
    assert snapshot["by_source"] == [{"source": None, "count": 1}]
    assert snapshot["by_window"] == [
        {"window_start": "2025-03-09 02:00:00", "count": 1}
    ]


def test_failed_write_preserves_previous_snapshot(spark, store):
    write_snapshot(store, count_headlines_for_title(spark, "rain"))
    write_snapshot(store, count_headlines_for_title(spark, "storm"))
    counts = count_headlines_for_title(spark, "flood")
    failing_df = counts.by_source.withColumn(
        "count", raise_error(lit("disk lost")).cast("bigint")
    )
    with pytest.raises(Exception, match="disk lost"):
        write_snapshot(store, counts._replace(by_source=failing_df))
    assert_rows(read_snapshot(store).select("top_words"), [([("storm", 1)],)])


def test_report_treats_unpublished_tables_as_empty(store):
    report = build_dashboard_report(read_counts(store))
    assert_rows(report.select("panel", "value"), 4 * [("kpi", 0)] + [("summary", None)])
