"""Incrementally maintain the articles table, which holds the latest record per URL."""

from __future__ import annotations

from pyspark.sql.functions import lit

from masthead.operators.articles import get_latest_articles, merge_articles
from masthead.sources.store import Load, Store, Table

ARTICLES = Table(
    "articles",
    "url string, source string, title string, ts timestamp, sightings bigint, "
    "first_poll_id bigint, last_poll_id bigint, loads bigint",
    merge=lambda records: merge_articles(records, "loads"),
)


def upsert_articles(store: Store, load: Load) -> bool:
    """Upsert a load's headlines into the articles table.

    Loads may arrive out of order. Returns False and makes no changes if the load was already applied.
    """
    return store.add(
        ARTICLES,
        get_latest_articles(load.rows).withColumn("loads", lit(1)),
        load.load_id,
    )
