"""DuckDB SQL fragments shared by the ``*_sql`` modules. All timestamps are timezone-naive UTC."""

from __future__ import annotations

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"

HEADLINES_SUBQUERY = (
    "(SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM headlines)"
)


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def words(text: str) -> str:
    """Return SQL that splits ``text`` into a list of words on Unicode whitespace."""
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def array_join(items: str, separator: str) -> str:
    """Return SQL that joins a list with ``separator``, giving '' for an empty list."""
    return f"if(len({items}) = 0, '', array_to_string({items}, '{separator}'))"


def capped(text: str, squeeze: bool) -> str:
    """Return SQL that truncates ``text`` to 80 words."""
    untruncated = array_join(words(text), " ") if squeeze else text
    return f"if(len({words(text)}) > 80, array_to_string({words(text)}[:80], ' ') || '...', {untruncated})"


def template_summary(keywords: str) -> str:
    """Return SQL for the report's fallback summary. ``keywords`` must not contain nulls."""
    return f"""if(len({keywords}) > 0,
        'Top news themes right now: ' || array_to_string({keywords}[:10], ', ')
            || '. Full LLM summary unavailable, so this fallback summary is based only on '
            || 'keyword frequency.',
        'No keyword data is available yet. Start the ingester and wait for Spark to process '
            || 'headlines.')"""


def unnest_keywords(relation: str) -> str:
    """Return a subquery with one row per keyword occurrence: ``word`` at token position ``place`` in the title."""
    return rf"""(
        SELECT * FROM (
            SELECT * EXCLUDE (tokens), unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
            FROM (
                SELECT *, regexp_extract_all(
                    regexp_replace(lower(title), '[^a-z \t-\r]', '', 'g'), '[a-z]{{3,}}') AS tokens
                FROM {relation}))
        WHERE word NOT IN (SELECT word FROM stop_words WHERE list_name = 'keyword'))"""


def ranked_words(relation: str, partition_cols: str = "") -> str:
    """Return a subquery with each keyword's ``count`` and ``rank``, overall or per ``partition_cols``."""
    group_keys, partition_clause = (
        (f"{partition_cols}, word", f"PARTITION BY {partition_cols}")
        if partition_cols
        else ("word", "")
    )
    return f"""(
        SELECT {group_keys}, count(*) AS count,
            (row_number() OVER ({partition_clause} ORDER BY count(*) DESC, word))::INT AS rank
        FROM {unnest_keywords(relation)} GROUP BY {group_keys})"""


def with_hour_window(relation: str) -> str:
    """Return a subquery that drops rows with a null ``ts`` and adds the hourly ``window_start``."""
    return f"(SELECT *, date_trunc('hour', ts) AS window_start FROM {relation} WHERE ts IS NOT NULL)"


def with_batch(relation: str) -> str:
    """Return a subquery that adds a ``batch`` number, with ten polls per batch."""
    return f"(SELECT *, (dense_rank() OVER (ORDER BY poll_id) - 1) // 10 AS batch FROM {relation})"


def with_watermark_status(batched_relation: str, lag: int = 2) -> str:
    """Return a subquery that adds ``window_start`` and flags ``late`` rows and ``closed`` windows."""
    return f"""(
        WITH batched AS (SELECT * FROM {batched_relation}),
        newest AS (SELECT batch, max(ts) AS ts FROM batched GROUP BY batch),
        clocks AS (
            SELECT batch, (SELECT max(ts) FROM newest WHERE batch <= own.batch - {lag}) AS clock,
                (SELECT max(ts) FROM newest) AS final_clock
            FROM newest own)
        SELECT batched.*, date_trunc('hour', ts) AS window_start,
            coalesce(window_start + INTERVAL 3 HOUR <= clock, false) AS late,
            window_start + INTERVAL 3 HOUR <= final_clock AS closed
        FROM batched JOIN clocks USING (batch))"""


def counted(batched_relation: str, lag: int = 2) -> str:
    """Return a subquery of the rows a streaming hourly count includes: on-time rows in closed windows."""
    return f"(SELECT * FROM {with_watermark_status(batched_relation, lag)} WHERE closed AND NOT late)"


def union_count_views(relation: str, hourly_relation: str) -> str:
    """Return a query that unions the source, hourly and keyword counts as ``(view_name, item, count)``."""
    return f"""
        SELECT 'by_source' AS view_name, source AS item, count(*) AS count FROM {relation} GROUP BY source
        UNION ALL
        SELECT 'by_window', window_start::VARCHAR, count(*) FROM {hourly_relation} GROUP BY window_start
        UNION ALL
        SELECT 'top_words', word, count(*) FROM {unnest_keywords(relation)} GROUP BY word"""


def dashboard(counts_sql: str) -> str:
    """Return a query that builds the dashboard panels from a :func:`union_count_views` query."""
    return f"""
        WITH views AS (
            SELECT *, (row_number() OVER (PARTITION BY view_name
                ORDER BY if(view_name = 'by_window', 0, count) DESC, item NULLS LAST))::INT AS place
            FROM ({counts_sql})),
        shown AS (SELECT * FROM views WHERE view_name = 'top_words' AND place <= 10)
        SELECT 'kpi' AS panel, unnest([1, 2, 3, 4]) AS position,
            unnest(['Total Headlines', 'Active Sources', 'Time Windows', 'Unique Keywords']) AS label,
            unnest([coalesce(sum(count) FILTER (view_name = 'by_source'), 0)::BIGINT,
                count(*) FILTER (view_name = 'by_source'), count(*) FILTER (view_name = 'by_window'),
                count(*) FILTER (view_name = 'top_words')]) AS value
        FROM views
        UNION ALL SELECT 'sources', place, item, count FROM views WHERE view_name = 'by_source'
        UNION ALL SELECT 'timeline', place, item[12:16], count FROM views WHERE view_name = 'by_window'
        UNION ALL SELECT 'keywords', place, item, count FROM shown
        UNION ALL SELECT 'summary', 1,
            if(keywords IS NULL, 'Waiting for keyword data to arrive.', {template_summary("keywords")}),
            NULL
        FROM (SELECT list(item ORDER BY place) AS keywords FROM shown)"""


def parse_iso_timestamp(text: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp to second precision, giving null if invalid."""
    offset = (
        rf"regexp_extract({text}, '([+-])(\d\d):(\d\d)$', ['sign', 'hours', 'minutes'])"
    )
    return rf"""if(
        regexp_full_match({text},
            '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?')
            AND NOT starts_with({text}, '0000'),
        try_cast({text}[:19] AS TIMESTAMP) - to_minutes(coalesce(if({offset}.sign = '-', -1, 1)
            * (60 * try_cast({offset}.hours AS INT) + try_cast({offset}.minutes AS INT)), 0)),
        NULL)"""


def parsed_lines(relation: str) -> str:
    """Return a subquery that parses non-blank lines into a JSON ``record`` and its four headline fields."""
    return rf"""(
        SELECT *, {parse_iso_timestamp("ts_text")} AS ts FROM (
            SELECT *, record ->> 'source' AS source, record ->> 'title' AS title,
                record ->> 'url' AS url, record ->> 'ts' AS ts_text
            FROM (
                SELECT *, {parse_json_object("line")} AS record
                FROM {relation} WHERE NOT regexp_full_match(line, '[ \t]*'))))"""


def parse_json_object(text: str) -> str:
    """Return SQL that parses ``text`` as JSON, giving null unless it is a single complete object."""
    return f"if(json_type(try_cast({text} AS JSON)) = 'OBJECT', try_cast({text} AS JSON), NULL)"
