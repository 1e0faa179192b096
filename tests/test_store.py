"""Tests for idempotent table loads and recovery from failed writes."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, when

from masthead.sources.files import Folder
from masthead.sources.store import Store, Table, batch_load_id
from tests.support import assert_rows, get_file_mtimes

SCHEMA = "key bigint, count bigint"
EVENT_LOG = Table("event_log", SCHEMA)
TOTALS = Table(
    "totals", SCHEMA, lambda df: df.groupBy("key").agg(F.sum("count").alias("count"))
)


def create_unit_counts(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).select(
        col("id").alias("key"), lit(1).alias("count")
    )


def list_file_kinds(store, table):
    return [
        path.name.split(".")[1]
        for path in sorted(Path(store.folder.path, table.name).glob("*/*"))
    ]


def test_table_is_empty_with_declared_schema_before_first_load(store):
    assert store.read(EVENT_LOG).dtypes == [("key", "bigint"), ("count", "bigint")]
    assert_rows(store.read(EVENT_LOG), [])


def test_appended_loads_keep_duplicates_and_are_queryable_via_sql(spark, store):
    store.add(EVENT_LOG, create_unit_counts(spark, 1), "a")
    store.add(EVENT_LOG, create_unit_counts(spark, 2), "b")
    store.register(EVENT_LOG)
    assert_rows(spark.sql("SELECT * FROM event_log"), [(0, 1), (0, 1), (1, 1)])
    assert_rows(store.read_last_load(EVENT_LOG), [(0, 1), (1, 1)])


def test_keyed_table_view_is_refreshed_after_each_load(spark, tmp_path):
    store = Store(spark, str(tmp_path / "with space, and comma"), view_prefix="news_")
    for total in (1, 2):
        store.add(TOTALS, create_unit_counts(spark, 1))
        assert_rows(spark.table("news_totals"), [(0, total)])


def test_duplicate_load_is_skipped_by_reopened_store_after_compaction(spark, store):
    for i in range(1, 6):
        assert store.add(TOTALS, create_unit_counts(spark, i), f"load-{i}")
    assert list_file_kinds(store, TOTALS).count("full") > 1

    mtimes_before = get_file_mtimes(store.folder.path)
    reopened_store = Store(spark, store.folder.path)
    assert not any(
        reopened_store.add(TOTALS, create_unit_counts(spark, 9), f"load-{i}")
        for i in range(1, 6)
    )
    assert get_file_mtimes(store.folder.path) == mtimes_before
    assert_rows(reopened_store.read(TOTALS), [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)])


def test_small_loads_do_not_rewrite_a_large_table(spark, store):
    for num_rows in (50_000, 2, 2, 2):
        store.add(TOTALS, create_unit_counts(spark, num_rows))
    assert list_file_kinds(store, TOTALS) == ["full", "part", "part", "part"]
    assert_rows(
        store.read(TOTALS).groupBy("count").agg(count("key")), [(1, 49_998), (4, 2)]
    )


def test_failed_load_leaves_table_unchanged_and_can_be_retried(spark, store):
    store.add(TOTALS, create_unit_counts(spark, 1), "a")
    failing_df = create_unit_counts(spark, 3).withColumn(
        "count", when(col("key") < 2, 1).otherwise(raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        store.add(TOTALS, failing_df, "b")
    assert_rows(store.read(TOTALS), [(0, 1)])
    assert store.add(TOTALS, create_unit_counts(spark, 1), "b")
    assert_rows(store.read(TOTALS), [(0, 2)])


def test_prune_respects_grace_period_and_keeps_versions_from_other_runs(spark, store):
    Store(spark, store.folder.path).replace(
        EVENT_LOG, create_unit_counts(spark, 1), "earlier-run"
    )
    store.replace(EVENT_LOG, create_unit_counts(spark, 2), "old")
    store.replace(EVENT_LOG, create_unit_counts(spark, 3), "new")
    store.prune(EVENT_LOG)
    assert store.has_load(EVENT_LOG, "old")
    store.prune(EVENT_LOG, grace=timedelta(0))
    assert [
        store.has_load(EVENT_LOG, load_id) for load_id in ("earlier-run", "old", "new")
    ] == [True, False, True]
    assert store.read(EVENT_LOG).count() == 3


def test_full_version_partitions_are_compacted_and_micro_batch_lists_only_latest(
    spark, store, monkeypatch, listed
):
    monkeypatch.setattr("masthead.sources.store.SHELF_VERSIONS", 4)
    store.add(EVENT_LOG, create_unit_counts(spark, 1), "named")
    for batch_id in range(5):
        store.add(EVENT_LOG, create_unit_counts(spark, 1), batch_load_id(batch_id))
    listed.clear()
    assert store.add(EVENT_LOG, create_unit_counts(spark, 1), batch_load_id(5))
    assert not store.add(EVENT_LOG, create_unit_counts(spark, 1), batch_load_id(5))
    assert {Path(path).name for path in listed} == {"event_log", "shelf=000002"}
    assert store.has_load(EVENT_LOG, "named")
    for _ in range(2):
        assert (
            store.read(EVENT_LOG).count(),
            len(store.read(EVENT_LOG).inputFiles()),
        ) == (7, 4)
        store.prune(EVENT_LOG, grace=timedelta(0))


def test_rejects_path_traversal_in_load_id(spark, store):
    with pytest.raises(ValueError, match="load id"):
        store.add(EVENT_LOG, create_unit_counts(spark, 1), "../elsewhere")


def test_folder_does_not_overwrite_or_delete_preexisting_files(spark, tmp_path):
    (tmp_path / "note").write_text("kept")
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.write_text("note", "replaced")
    folder.discard("note")
    assert folder.read_text("note") == "kept"
    assert [path.name for path in tmp_path.iterdir()] == ["note"]
