"""DuckDB SQL equivalents of the queries in :mod:`masthead.plans.counts`."""

from masthead.plans.shared_sql import (
    HEADLINES_SUBQUERY,
    dashboard,
    unnest_keywords,
    ranked_words,
    union_count_views,
    with_hour_window,
)

RANK_SOURCES = """
    SELECT source, count(*) AS count,
        (row_number() OVER (ORDER BY count(*) DESC, source NULLS LAST))::INT AS rank
    FROM headlines GROUP BY source"""

HOURLY_TIMELINE = f"""
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS count,
        strftime(window_start, '%H:%M') AS label,
        (row_number() OVER (ORDER BY window_start))::INT AS position
    FROM {with_hour_window(HEADLINES_SUBQUERY)} GROUP BY window_start"""

SOURCE_HOUR_COUNTS = f"""
    SELECT window_start, source, count(*) AS count,
        count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
    FROM {with_hour_window(HEADLINES_SUBQUERY)} GROUP BY window_start, source"""

HEADLINE_KEYWORDS = f"""
    WITH numbered AS (SELECT *, row_number() OVER () AS sighting FROM {HEADLINES_SUBQUERY})
    SELECT source, url, ts,
        (row_number() OVER (PARTITION BY sighting ORDER BY place) - 1)::INT AS position, word
    FROM {unnest_keywords("numbered")}"""

KEYWORD_COUNTS = (
    f"SELECT word, count(*) AS count FROM {unnest_keywords('headlines')} GROUP BY word"
)

TOP_KEYWORDS = f"""
    SELECT rank, word AS keyword, count AS mentions, rank <= 10 AS shown
    FROM {ranked_words("headlines")} WHERE rank <= 15"""

RELATED_KEYWORDS = f"""
    WITH numbered AS MATERIALIZED (SELECT title, row_number() OVER () AS sighting FROM headlines),
    mentions AS (SELECT DISTINCT sighting, word FROM {unnest_keywords("numbered")})
    SELECT word, (row_number() OVER (PARTITION BY word ORDER BY together DESC, related))::INT AS rank,
        related, together, together / sightings AS share
    FROM (
        SELECT a.word, b.word AS related, count(*) AS together
        FROM mentions a JOIN mentions b ON a.sighting = b.sighting AND a.word <> b.word GROUP BY ALL)
    JOIN (SELECT word, count(*) AS sightings FROM mentions GROUP BY word) USING (word)
    QUALIFY rank <= 10"""

HOURLY_TOP_KEYWORDS = f"""
    SELECT window_start, rank, word, count
    FROM {ranked_words(with_hour_window(HEADLINES_SUBQUERY), "window_start")} WHERE rank <= 10"""

TOP_KEYWORD_TIMELINE = f"""
    WITH hourly AS (
        SELECT word, window_start, count(*) AS count
        FROM {unnest_keywords(with_hour_window(HEADLINES_SUBQUERY))} GROUP BY word, window_start)
    SELECT now.word, now.window_start, leaders.rank, now.count,
        now.count - coalesce(earlier.count, 0) AS change
    FROM hourly now
    JOIN {ranked_words("headlines")} leaders ON leaders.word = now.word AND leaders.rank <= 15
    LEFT JOIN hourly earlier
        ON earlier.word = now.word AND earlier.window_start = now.window_start - INTERVAL 1 HOUR"""

SOURCE_KEYWORD_LISTS = f"""
    SELECT sources.source, coalesce(keywords, []) AS keywords, coalesce(counts, []) AS counts
    FROM (SELECT DISTINCT source FROM headlines) sources
    LEFT JOIN (
        SELECT source, list(word ORDER BY rank) AS keywords, list(count ORDER BY rank) AS counts
        FROM {ranked_words("headlines", "source")} WHERE rank <= 15 GROUP BY source) lists
    ON lists.source IS NOT DISTINCT FROM sources.source"""

OVERVIEW_KPIS = f"""
    SELECT count(*) AS total_headlines,
        (SELECT count(*) FROM ({RANK_SOURCES})) AS active_sources,
        count(DISTINCT date_trunc('hour', ts)) AS time_windows,
        (SELECT count(*) FROM ({KEYWORD_COUNTS})) AS unique_keywords,
        count(*) = 0 AS is_empty
    FROM {HEADLINES_SUBQUERY}"""

DASHBOARD_REPORT = dashboard(
    union_count_views("headlines", with_hour_window(HEADLINES_SUBQUERY))
)
