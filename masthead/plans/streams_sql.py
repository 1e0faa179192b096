"""DuckDB SQL for the expected final output of the streams in :mod:`masthead.plans.streams`."""

from masthead.plans.counts_sql import KEYWORD_COUNTS
from masthead.plans.shared_sql import (
    HEADLINES_SUBQUERY,
    counted,
    dashboard,
    unnest_keywords,
    parsed_lines,
    union_count_views,
    with_batch,
    with_watermark_status,
)

_BATCHED = with_batch(HEADLINES_SUBQUERY)

LIVE_COUNTS = f"""
    WITH landed AS {parsed_lines(with_batch("landed_lines"))}
    {union_count_views("landed", counted("landed"))}"""

LIVE_DASHBOARD_REPORT = dashboard(LIVE_COUNTS)

STREAM_SOURCE_COUNTS = "SELECT source, count(*) AS count FROM headlines GROUP BY source"

STREAM_HOURLY_COUNTS = f"""
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS count
    FROM {counted(_BATCHED)} GROUP BY window_start"""

STREAM_KEYWORD_COUNTS = KEYWORD_COUNTS

STREAM_LATE_ROWS = f"""
    SELECT source, count(*) FILTER (closed AND NOT late) AS counted,
        count(*) FILTER (NOT closed AND NOT late) AS pending, count(*) FILTER (late) AS late,
        count(*) FILTER (ts IS NULL) AS untimed
    FROM {with_watermark_status(_BATCHED)} GROUP BY source"""

STREAM_HOURLY_KEYWORDS = f"""
    SELECT window_start, word, count(*) AS count
    FROM {unnest_keywords(counted(_BATCHED))} GROUP BY window_start, word"""

STREAM_HOURLY_ARTICLES = f"""
    WITH linked AS (SELECT * FROM {_BATCHED} WHERE url <> '')
    SELECT window_start, count(DISTINCT url) AS articles
    FROM {counted("linked")} GROUP BY window_start"""

STREAM_TOP_KEYWORD_HISTORY = f"""
    SELECT last_poll_id,
        (row_number() OVER (PARTITION BY last_poll_id ORDER BY count(*) DESC, word))::INT AS rank,
        word, count(*) AS count
    FROM (SELECT max(poll_id) AS last_poll_id FROM {_BATCHED} GROUP BY batch)
    JOIN {unnest_keywords("headlines")} ON poll_id <= last_poll_id
    GROUP BY last_poll_id, word QUALIFY rank <= 15"""
