"""DuckDB SQL equivalents of the queries in :mod:`masthead.plans.articles`."""

from masthead.plans.shared_sql import HEADLINES_SUBQUERY, unnest_keywords

LATEST_ARTICLES = f"""
    SELECT url, source, title, ts, count(*) OVER article AS sightings,
        min(poll_id) OVER article AS first_poll_id, poll_id AS last_poll_id
    FROM {HEADLINES_SUBQUERY} WHERE url <> ''
    WINDOW article AS (PARTITION BY url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY poll_id DESC, ts DESC NULLS LAST,
        title DESC NULLS LAST, source DESC NULLS LAST) = 1"""

ARTICLE_COUNTS_BY_SOURCE = """
    SELECT source, count(*) AS sightings, count(*) - count(nullif(url, '')) AS unlinked,
        count(DISTINCT nullif(url, '')) AS articles, count(DISTINCT title) AS titles,
        (sightings - unlinked) / nullif(articles, 0) AS sightings_per_article
    FROM headlines GROUP BY source"""

ARTICLE_KEYWORD_COUNTS = f"""
    SELECT word, count(*) AS count, count(DISTINCT url) AS articles
    FROM {unnest_keywords(f"({LATEST_ARTICLES})")} GROUP BY word"""

TITLE_REVISIONS = """
    SELECT url, (row_number() OVER (PARTITION BY url ORDER BY poll_id))::INT AS revision, poll_id,
        old_title, new_title
    FROM (
        SELECT url, poll_id, max(title) AS new_title,
            lag(max(title)) OVER (PARTITION BY url ORDER BY poll_id) AS old_title
        FROM headlines WHERE url <> '' AND title IS NOT NULL GROUP BY url, poll_id)
    WHERE old_title <> new_title"""
