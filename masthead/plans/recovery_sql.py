"""DuckDB SQL for the expected results of the scenarios in :mod:`masthead.plans.recovery`."""

from masthead.plans.articles_sql import LATEST_ARTICLES
from masthead.plans.shared_sql import (
    HEADLINES_SUBQUERY,
    counted,
    parsed_lines,
    union_count_views,
    with_batch,
    with_hour_window,
)
from masthead.plans.summaries_sql import GENERATE_SUMMARIES, REQUESTS

LIVE_COUNTS_AFTER_RESTART = f"""
    WITH halves AS (
        SELECT poll_id, ntile(2) OVER (ORDER BY poll_id) AS batch FROM landed_lines GROUP BY poll_id),
    landed AS {parsed_lines("(SELECT * FROM landed_lines JOIN halves USING (poll_id))")}
    {union_count_views("landed", counted("landed", lag=1))}"""

STREAM_LANDING_TO_TABLE = f"""
    SELECT poll_id, source, title, url, ts FROM {parsed_lines("landed_lines")}"""

ARCHIVE_LANDING_BY_DAY = f"""
    SELECT ts::DATE AS day, count(*) AS count, count(DISTINCT source) AS sources,
        min(ts) AS oldest_ts, max(ts) AS newest_ts
    FROM {parsed_lines("landed_lines")} GROUP BY day"""

MERGE_COUNT_INCREMENTS = union_count_views(
    "headlines", with_hour_window(HEADLINES_SUBQUERY)
)

UPSERT_ARTICLES = f"""
    SELECT * FROM ({LATEST_ARTICLES})
    JOIN (SELECT url, count(DISTINCT batch) AS loads FROM {with_batch("headlines")} GROUP BY url)
    USING (url)"""

STORE_SUMMARIES_ONCE = f"""
    SELECT keyword_text, request_id, origin, summary, requests, last_requested_at
    FROM (
        SELECT keyword_text, first(request_id ORDER BY requested_at, request_id) AS request_id,
            count(*) AS requests, max(requested_at) AS last_requested_at
        FROM {REQUESTS} GROUP BY keyword_text)
    JOIN ({GENERATE_SUMMARIES}) USING (request_id)"""
