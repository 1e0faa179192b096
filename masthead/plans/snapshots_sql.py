"""DuckDB SQL for the queries in :mod:`masthead.plans.snapshots` that do not depend on the current time."""

from masthead.plans.shared_sql import capped, parse_json_object
from masthead.plans.summaries_sql import EXTRACT_COMPLETIONS


def _section_sql(section: str, field: str) -> str:
    json_schema = f'[{{"{field}": "VARCHAR", "count": "BIGINT"}}]'
    return f"coalesce(from_json(json_extract(snapshot, '{section}'), '{json_schema}'), []) AS {section}"


def _section_items_sql(section: str, field: str) -> str:
    return f"""
        SELECT snapshot_id, '{section}' AS section, (place - 1)::INT AS position, board,
            entry.{field} AS item, entry.count AS count
        FROM (
            SELECT snapshot_id, board, unnest({section}) AS entry, generate_subscripts({section}, 1) AS place
            FROM snapshots)"""


_SNAPSHOTS = f"""(
    SELECT *, snapshot IS NOT NULL AS readable, {_section_sql("by_source", "source")},
        {_section_sql("by_window", "window_start")}, {_section_sql("top_words", "word")},
        snapshot ->> 'updated_at' AS updated_at
    FROM (SELECT * EXCLUDE (body), {parse_json_object("body")} AS snapshot FROM snapshot_files))"""

READ_SNAPSHOT_SECTIONS = f"""
    WITH snapshots AS {_SNAPSHOTS}
    {_section_items_sql("by_source", "source")}
    UNION ALL {_section_items_sql("by_window", "window_start")}
    UNION ALL {_section_items_sql("top_words", "word")}"""

SNAPSHOT_PAGE_FIGURES = f"""
    SELECT snapshot_id, readable,
        coalesce(list_sum([entry.count FOR entry IN by_source]), 0)::BIGINT AS total_headlines,
        len(by_source) AS active_sources, len(by_window) AS time_windows,
        len(top_words) AS keyword_count,
        [coalesce(entry.window_start[12:16], '') FOR entry IN by_window] AS hour_labels,
        [entry.word FOR entry IN top_words[:10]] AS shown_keywords
    FROM {_SNAPSHOTS}"""

SUMMARIZE_SNAPSHOTS = f"""
    SELECT snapshot_id, keywords, coalesce(provider, 'fallback') AS origin,
        CASE WHEN len(keywords) = 0 THEN 'Waiting for live keyword data.'
            WHEN provider IS NOT NULL THEN {capped("text", squeeze=True)}
            ELSE 'Top themes: ' || array_to_string(keywords[:10], ', ')
                || '. Set an API key for a full AI summary.' END AS llm_summary
    FROM (
        SELECT *, [entry.word FOR entry IN top_words IF entry.word IS NOT NULL] AS keywords
        FROM {_SNAPSHOTS} WHERE readable) snapshots
    LEFT JOIN ({EXTRACT_COMPLETIONS}) replies ON replies.request_id = snapshots.request_id
        AND len(keywords) > 0 AND outcome = 'usable' AND provider = 'primary'"""

SERVE_LATEST_SNAPSHOTS = f"""
    SELECT board, summaries.snapshot_id, by_source, by_window, top_words,
        if(readable, updated_at, 'waiting...') AS updated_at,
        coalesce(llm_summary, 'Waiting for data.') AS llm_summary
    FROM (
        SELECT * FROM {_SNAPSHOTS}
        QUALIFY row_number() OVER (
            PARTITION BY board ORDER BY readable DESC, written_at DESC, snapshot_id DESC) = 1) newest
    LEFT JOIN ({SUMMARIZE_SNAPSHOTS}) summaries ON summaries.snapshot_id = newest.snapshot_id"""
