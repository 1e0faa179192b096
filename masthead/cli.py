"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from masthead import schemas
from masthead.jobs.articles import upsert_articles
from masthead.jobs.clustering import cluster_landing
from masthead.jobs.counts import LIVE_TABLES, MERGED_TABLES, merge_counts, read_counts
from masthead.jobs.ingest import Ingester
from masthead.jobs.quarantine import QUARANTINE
from masthead.jobs.snapshots import serve_boards, serve_page
from masthead.jobs.summaries import summarize_new_lists
from masthead.jobs.vocabulary import merge_vocabulary_digests
from masthead.operators.dashboard import build_dashboard_report
from masthead.operators.entries import MAX_ENTRIES_PER_FETCH
from masthead.operators.summaries import PROMPT
from masthead.operators.topics import TOPICS
from masthead.plans.catalog import QUERIES
from masthead.runtime import build_session
from masthead.sources.fetchers import LiveFetcher, RecordedFetcher
from masthead.sources.polls import POLLS_PER_BATCH
from masthead.sources.providers import configured_providers
from masthead.sources.store import Load, Store
from masthead.streaming.admission import PollSource
from masthead.streaming.backfill import backfill
from masthead.streaming.live import SNAPSHOT_EVERY, run_live_counts
from masthead.streaming.loaders import archive_landing, validate_landing
from masthead.streaming.page import LivePage
from masthead.streaming.runner import StreamOptions

_ARGUMENT_HELP = {
    "feeds": f"Parquet registry ({schemas.FEEDS})",
    "feed_docs": "Parquet table of fetched documents",
    "headlines": "Parquet table of headlines with their poll_id",
    "requests": "Parquet table of keyword lists",
    "snapshot_files": "Parquet table of stored snapshots",
    "landing": "landing folder of JSON Lines files",
    "store": "folder of result tables and checkpoints",
    "load_id": "name of this delivery; one that was applied before is skipped",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the subcommand named in ``argv``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("masthead").setLevel(logging.INFO)
    args.run(spark or build_session(f"masthead-{args.command}"), args)


def _run_poll(spark: SparkSession, args: Namespace) -> None:
    """Fetch every registered feed once and land the headlines as the next poll."""
    fetcher = LiveFetcher()
    if args.recorded:
        fetcher = RecordedFetcher(
            _read_parquet(spark, args.recorded, schemas.FEED_DOCS)
        )
    ingester = Ingester(spark, args.landing, **_get_ingest_options(args))
    outcomes = ingester.poll(_read_parquet(spark, args.feeds, schemas.FEEDS), fetcher)
    outcomes.groupBy("status").agg({"*": "count", "landed": "sum"}).show()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Land the polls of a table of fetched documents that are not finished yet."""
    ingester = Ingester(spark, args.landing, **_get_ingest_options(args))
    ingester.ingest(_read_parquet(spark, args.feed_docs, schemas.FEED_DOCS))


def _run_live(spark: SparkSession, args: Namespace) -> None:
    """Watch a landing folder and keep the three counts, their snapshot and the page current."""
    store = Store(spark, args.store)
    run_live_counts(
        PollSource(spark, args.landing, polls_per_batch=args.polls_per_batch),
        store,
        options=StreamOptions(drain=args.drain),
        snapshot_every=timedelta(seconds=args.snapshot_seconds),
        page=LivePage(store, configured_providers(spark), args.prompt),
        keep_late_rows=args.late_rows,
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Take fetched documents through landing, live counts and snapshot to a summary."""
    feed_docs = _read_parquet(spark, args.feed_docs, schemas.FEED_DOCS)
    store = Store(spark, args.store)
    summary_options = {"providers": configured_providers(spark), "prompt": args.prompt}
    metrics = backfill(
        feed_docs, args.landing, store, **summary_options, **_get_ingest_options(args)
    )
    metrics.show(truncate=False, vertical=True)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Build the dashboard from a store's count tables."""
    counts = read_counts(
        Store(spark, args.store), MERGED_TABLES if args.merged else LIVE_TABLES
    )
    report = build_dashboard_report(counts, configured_providers(spark), args.prompt)
    _write_or_show(report.orderBy("panel", "position"), args)


def _run_page(spark: SparkSession, args: Namespace) -> None:
    """Write a store's newest snapshot, with a summary, as the JSON that a dashboard page loads."""
    serve_page(Store(spark, args.store), configured_providers(spark), args.prompt)


def _run_cluster(spark: SparkSession, args: Namespace) -> None:
    """Group the headlines of a landing folder into topics, and preview them or list one."""
    topics = cluster_landing(spark, args.landing, k=args.topics)
    if args.save_model:
        topics.model.save(spark, args.save_model)
    if args.members is None:
        _write_or_show(topics.preview().orderBy("cluster", "position"), args)
    else:
        _write_or_show(topics.members(args.members), args)


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Compact newly landed files into a table laid out by date."""
    archive_landing(args.landing, Store(spark, args.store))


def _run_validate(spark: SparkSession, args: Namespace) -> None:
    """Split newly landed lines into valid headlines and a quarantine."""
    store = Store(spark, args.store)
    validate_landing(args.landing, store)
    store.read(QUARANTINE).groupBy("reason").count().show()


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a load of headlines into the count tables, the article table and the daily digests."""
    store = Store(spark, args.store)
    load = Load(
        args.load_id, _read_parquet(spark, args.headlines, schemas.POLLED_HEADLINES)
    )
    merge_counts(store, load)
    upsert_articles(store, load)
    merge_vocabulary_digests(store, load)


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Summarise the keyword lists of a load of requests that are not stored yet."""
    load = Load(
        args.load_id, _read_parquet(spark, args.requests, schemas.KEYWORD_LISTS)
    )
    summarize_new_lists(
        Store(spark, args.store), load, configured_providers(spark), args.prompt
    )


def _run_payloads(spark: SparkSession, args: Namespace) -> None:
    """Write each board's newest complete snapshot, with a summary, as JSON."""
    snapshot_files = _read_parquet(spark, args.snapshot_files, schemas.SNAPSHOT_FILES)
    serve_boards(
        Store(spark, args.store),
        snapshot_files,
        configured_providers(spark),
        args.prompt,
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of recorded tables."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


def _get_ingest_options(args: Namespace) -> dict[str, int | bool]:
    return {"limit": args.limit, "clamp": args.clamp, "lenient": args.lenient}


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="masthead", description="Headline analytics on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *positionals: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=handler)
        for argument in positionals:
            command.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return command

    poll_cmd = add_command("poll", _run_poll, "feeds", "landing")
    poll_cmd.add_argument(
        "--recorded",
        help="answer from this table of fetched documents, not the network",
    )
    ingest_cmd = add_command("ingest", _ingest, "feed_docs", "landing")
    backfill_cmd = add_command(
        "backfill", _run_backfill, "feed_docs", "landing", "store"
    )
    for command in (poll_cmd, ingest_cmd, backfill_cmd):
        command.add_argument(
            "--limit",
            type=int,
            default=MAX_ENTRIES_PER_FETCH,
            help="entries taken per feed",
        )
        command.add_argument(
            "--clamp", action="store_true", help="date no headline later than its fetch"
        )
        command.add_argument(
            "--lenient", action="store_true", help="also read damaged and older feeds"
        )

    live_cmd = add_command("live", _run_live, "landing", "store")
    live_cmd.add_argument(
        "--drain", action="store_true", help="end once the files present are counted"
    )
    live_cmd.add_argument(
        "--polls-per-batch", type=int, default=POLLS_PER_BATCH, help="while catching up"
    )
    live_cmd.add_argument(
        "--late-rows",
        action="store_true",
        help="keep the rows that the hourly count drops",
    )
    live_cmd.add_argument(
        "--snapshot-seconds", type=float, default=SNAPSHOT_EVERY.total_seconds()
    )

    report_cmd = add_command("report", _run_report, "store")
    report_cmd.add_argument(
        "--merged",
        action="store_true",
        help="use the tables kept by merge, not by live",
    )
    page_cmd = add_command("page", _run_page, "store")

    cluster_cmd = add_command("cluster", _run_cluster, "landing")
    cluster_cmd.add_argument("--topics", type=int, default=TOPICS)
    cluster_cmd.add_argument(
        "--members", type=int, metavar="CLUSTER", help="list this topic's headlines"
    )
    cluster_cmd.add_argument("--save-model", metavar="FOLDER")

    add_command("archive", _run_archive, "landing", "store")
    add_command("validate", _run_validate, "landing", "store")
    add_command("merge", _run_merge, "headlines", "store", "load_id")
    summarize_cmd = add_command("summarize", _summarize, "requests", "store", "load_id")
    payloads_cmd = add_command("payloads", _run_payloads, "snapshot_files", "store")
    for command in (
        live_cmd,
        backfill_cmd,
        report_cmd,
        page_cmd,
        summarize_cmd,
        payloads_cmd,
    ):
        command.add_argument(
            "--prompt",
            default=PROMPT,
            help="what to ask providers; %%s is the keywords",
        )

    query_cmd = add_command("query", _run_query)
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query_cmd.add_argument("data_dir", help="folder of recorded Parquet tables")
    query_cmd.epilog = "\n".join(
        f"{name:30}{query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )

    for command in (report_cmd, cluster_cmd, query_cmd):
        command.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result as Parquet to a new folder",
        )
        command.add_argument(
            "--rows", type=int, default=100, help="rows to print otherwise"
        )
    return parser
