"""DuckDB SQL equivalents of the queries in :mod:`masthead.plans.landing`."""

from masthead.plans.feeds_sql import CLEAN_FEED_ENTRIES
from masthead.plans.shared_sql import HEADLINES_SUBQUERY, parsed_lines, strip

WRITE_HEADLINE_FILES = f"""
    SELECT poll_id, source, title, url, date_trunc('second', ts) AS ts FROM {HEADLINES_SUBQUERY}"""

READ_LANDED_HEADLINES = (
    f"SELECT source, title, url, ts FROM {parsed_lines('landed_lines')}"
)

QUARANTINE_LANDED_LINES = f"""
    SELECT poll_id, line,
        CASE WHEN record IS NULL THEN 'malformed'
            WHEN source IS NULL THEN 'no_source'
            WHEN coalesce({strip("title")}, '') = '' THEN 'no_title'
            WHEN url IS NULL THEN 'no_url'
            WHEN ts IS NULL THEN 'bad_time' END AS reason
    FROM {parsed_lines("landed_lines")} WHERE reason IS NOT NULL"""

UNION_HEADLINE_INPUTS = f"""
    SELECT 'headlines' AS origin, source, title, url, ts FROM {HEADLINES_SUBQUERY}
    UNION ALL SELECT 'feed_entries', source, title, url, ts FROM ({CLEAN_FEED_ENTRIES})
    UNION ALL SELECT 'landed_lines', source, title, url, ts FROM ({READ_LANDED_HEADLINES})"""
