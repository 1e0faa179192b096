"""DuckDB SQL equivalents of the queries in :mod:`masthead.plans.feeds` that need no XML parser."""

from masthead.plans.shared_sql import parse_iso_timestamp, strip

_DATED_ENTRIES = rf"""(
    WITH parts AS (
        SELECT *, date_trunc('second', make_timestamp(epoch_us(fetched_at))) AS fetched,
            {strip("published")} AS text,
            regexp_extract(text,
                '^(?:[A-Za-z]+, ?)?(\d\d? [A-Za-z]{{3}} \d{{4}} \d\d:\d\d)(:\d\d)? (\S+)$',
                ['minute', 'second', 'zone']) AS rfc
        FROM feed_entries),
    zones(zone, hours) AS (
        VALUES ('GMT', 0), ('UT', 0), ('UTC', 0), ('Z', 0), ('EST', -5), ('EDT', -4), ('CST', -6),
            ('CDT', -5), ('MST', -7), ('MDT', -6), ('PST', -8), ('PDT', -7))
    SELECT parts.*, coalesce(
        try_strptime(rfc.minute || coalesce(nullif(rfc.second, ''), ':00'), '%d %b %Y %H:%M:%S')
            - to_minutes(if(regexp_full_match(rfc.zone, '[+-]\d\d[0-5]\d'),
                try_cast(rfc.zone AS INT) // 100 * 60 + try_cast(rfc.zone AS INT) % 100,
                60 * zones.hours)),
        {parse_iso_timestamp("text")}) AS published_at
    FROM parts LEFT JOIN zones ON zones.zone = rfc.zone)"""

RESOLVE_ENTRY_TIMES = f"""
    SELECT feed_id, poll_id, pos, published_at IS NOT NULL AS dated,
        coalesce(published_at, fetched) AS ts, replace(ts::VARCHAR, ' ', 'T') AS ts_text,
        least(ts, fetched) AS ts_clamped
    FROM {_DATED_ENTRIES}"""

CLEAN_FEED_ENTRIES = f"""
    SELECT poll_id, source, {strip("title")} AS title, coalesce({strip("link")}, '') AS url,
        coalesce(published_at, fetched) AS ts
    FROM {_DATED_ENTRIES} WHERE pos < 20 AND {strip("title")} <> ''"""

SOURCE_FRESHNESS = f"""
    SELECT source, count(*) AS entries, count(*) - count(age) AS undated,
        count(*) FILTER (age < 0) AS future, count(*) FILTER (age > 7200) AS delayed,
        list(age ORDER BY age NULLS LAST)[(count(age) + 1) // 2] AS median_age, max(age) AS max_age
    FROM (SELECT source, date_diff('second', published_at, fetched) AS age FROM {_DATED_ENTRIES})
    GROUP BY source"""
