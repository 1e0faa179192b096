"""End-to-end tests that run CLI subcommands in sequence, as an operator would."""

from __future__ import annotations

import pytest

from masthead.cli import main
from masthead.jobs.articles import ARTICLES
from masthead.jobs.counts import LIVE_TABLES, read_counts
from masthead.jobs.snapshots import BOARD_PAYLOADS
from masthead.jobs.summaries import LIST_SUMMARIES
from masthead.operators.dashboard import union_counts
from masthead.plans import streams_sql
from masthead.plans.catalog import QUERIES
from masthead.runtime import settings
from masthead.sources.dataset import read_table
from masthead.sources.landing import write_lines
from masthead.streaming.loaders import ARCHIVE
from tests.brute_force import (
    assign_batch_numbers,
    expected_closed_hour_counts,
    expected_ingested_headlines,
)
from tests.support import assert_rows, get_file_mtimes, collect_records, run_sql, table


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout with spaces removed."""

    def run_command(*args):
        main(list(map(str, args)), spark)
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_backfill_counts_previously_landed_polls(run, recorded_dir, landing, store):
    run("ingest", f"{recorded_dir}/feed_docs.parquet", landing)
    output = run(
        "backfill", f"{recorded_dir}/feed_docs.parquet", landing, store.folder.path
    )
    assert (
        f"total_headlines|{len(expected_ingested_headlines(recorded_dir))}\n" in output
    )
    assert (
        f"windowed_headlines|{expected_closed_hour_counts(expected_ingested_headlines(recorded_dir)).total()}\n"
        in output
    )


@pytest.mark.parametrize("lines_per_file", ["0", "6"])
def test_live_counts_are_independent_of_files_per_poll(
    spark, run, recorded_dir, landing, store, lines_per_file
):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": lines_per_file}):
        write_lines(read_table(spark, recorded_dir, "landed_lines"), landing)
    run("live", landing, store.folder.path, "--drain")
    assert_rows(
        union_counts(read_counts(store)),
        run_sql(recorded_dir, streams_sql.LIVE_COUNTS)[1],
    )


def test_backfill_resumes_from_first_unread_poll_in_batches_of_ten(
    spark, run, recorded_dir, landing, store, tmp_path
):
    rows = expected_ingested_headlines(recorded_dir)
    first_unread_poll = sorted({row.poll_id for row in rows})[13]
    first_run_df = read_table(spark, recorded_dir, "feed_docs").filter(
        f"poll_id < {first_unread_poll}"
    )
    first_run_df.write.parquet(str(tmp_path / "earlier"))
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "6"}):
        run("backfill", tmp_path / "earlier", landing, store.folder.path)
        mtimes_before = {
            poll_dir: get_file_mtimes(poll_dir)
            for poll_dir in (tmp_path / "landing").glob("poll_id=*")
        }
        run("backfill", f"{recorded_dir}/feed_docs.parquet", landing, store.folder.path)
    assert {
        poll_dir: get_file_mtimes(poll_dir) for poll_dir in mtimes_before
    } == mtimes_before

    # The first run has two micro-batches, followed by a no-data batch that emits the closed hourly windows.
    resumed_batches = assign_batch_numbers(
        [row for row in rows if row.poll_id >= first_unread_poll]
    )
    batch_by_poll = assign_batch_numbers(rows) | {
        poll_id: 3 + batch for poll_id, batch in resumed_batches.items()
    }
    assert_rows(
        store.read(LIVE_TABLES.by_window).drop("window_end"),
        expected_closed_hour_counts(rows, batch_by_poll).items(),
    )
    assert sum(
        row.count for row in collect_records(store.read(LIVE_TABLES.by_source))
    ) == len(rows)


def test_scheduled_loads(run, recorded_dir, store):
    headlines = table(recorded_dir, "headlines")
    for _ in range(2):
        run("merge", f"{recorded_dir}/headlines.parquet", store.folder.path, "monday")
        run(
            "summarize",
            f"{recorded_dir}/keyword_lists.parquet",
            store.folder.path,
            "monday",
        )
    run("payloads", f"{recorded_dir}/snapshot_files.parquet", store.folder.path)

    assert f"|TotalHeadlines|{len(headlines)}|" in run(
        "report", store.folder.path, "--merged"
    )
    assert store.read(ARTICLES).count() == len(
        {row.url for row in headlines if row.url}
    )
    n_requests = sum(
        row.requests for row in collect_records(store.read(LIST_SUMMARIES))
    )
    assert n_requests == len(table(recorded_dir, "keyword_lists"))
    boards = {row.board for row in table(recorded_dir, "snapshot_files")}
    assert store.read(BOARD_PAYLOADS).count() == len(boards)


def test_query_writes_result_to_output_directory(spark, run, recorded_dir, tmp_path):
    run("query", "top_keywords", recorded_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 15


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
