"""DuckDB SQL for the queries in :mod:`masthead.plans.summaries`."""

from masthead.plans.shared_sql import (
    HEADLINES_SUBQUERY,
    capped,
    array_join,
    ranked_words,
    strip,
    template_summary,
    words,
)

REQUESTS = f"""(
    SELECT request_id, make_timestamp(epoch_us(requested_at)) AS requested_at,
        coalesce([word FOR word IN keywords IF word IS NOT NULL], []) AS present,
        {array_join("present[:15]", ", ")} AS keyword_text
    FROM keyword_lists)"""

SUMMARY_PROMPTS = f"""
    SELECT request_id, keyword_text, if(len(present) > 0, concat_ws(chr(10),
        'Based ONLY on these news keywords, write ONE paragraph, max 80 words.',
        'Mention at least 3 named storylines. Use journalistic present-tense style. No bullets.',
        'Keywords: ' || keyword_text), NULL) AS prompt
    FROM {REQUESTS}"""

FALLBACK_SUMMARIES = (
    f"SELECT request_id, {template_summary('present')} AS summary FROM {REQUESTS}"
)

EXTRACT_COMPLETIONS = f"""
    SELECT request_id, provider,
        CASE WHEN status IS NULL OR elapsed_ms > 15000 THEN 'no_answer'
            WHEN status >= 400 THEN 'http_error'
            WHEN json_type(found) = 'VARCHAR' THEN 'usable'
            ELSE 'bad_body' END AS outcome,
        if(outcome = 'usable', {strip("(found ->> '$')")}, NULL) AS text
    FROM (
        SELECT *, json_extract(try_cast(body AS JSON),
            if(provider = 'primary', '$.content[0].text', '$.choices[0].message.content')) AS found
        FROM (SELECT DISTINCT * FROM provider_replies))"""

AUDIT_SUMMARIES = f"""
    SELECT request_id, provider, len(words)::INT AS word_count,
        text <> '' AND NOT contains(text, chr(10)) AND NOT contains(text, chr(13)) AS one_paragraph,
        len(list_intersect(sent, [regexp_replace(lower(word), '[^a-z]', '', 'g') FOR word IN words]))::INT
            AS keywords_named,
        one_paragraph AND word_count <= 80 AND keywords_named >= least(3, len(sent)) AS passed
    FROM (
        SELECT *, {words("text")} AS words, list_distinct(present[:15]) AS sent
        FROM ({EXTRACT_COMPLETIONS}) JOIN {REQUESTS} USING (request_id)
        WHERE outcome = 'usable' AND len(present) > 0)"""

GENERATE_SUMMARIES = f"""
    SELECT requests.request_id, coalesce(provider, 'fallback') AS origin,
        coalesce({capped("text", squeeze=False)}, {template_summary("present")}) AS summary
    FROM {REQUESTS} requests
    LEFT JOIN ({EXTRACT_COMPLETIONS}) replies ON replies.request_id = requests.request_id
        AND len(present) > 0 AND outcome = 'usable' AND provider IN ('primary', 'secondary')
    QUALIFY row_number() OVER (PARTITION BY requests.request_id ORDER BY provider <> 'primary') = 1"""

PROVIDER_CALL_REPORT = f"""
    SELECT provider, outcome, count(*) AS calls,
        count(*) / sum(count(*)) OVER (PARTITION BY provider) AS share
    FROM ({EXTRACT_COMPLETIONS})
    JOIN ({GENERATE_SUMMARIES}) USING (request_id) JOIN {REQUESTS} USING (request_id)
    WHERE len(present) > 0 AND (provider = 'primary' OR provider = 'secondary' AND origin <> 'primary')
    GROUP BY provider, outcome"""

DAILY_SOURCE_BRIEFINGS = f"""
    WITH dated AS (SELECT *, ts::DATE AS day FROM {HEADLINES_SUBQUERY} WHERE ts IS NOT NULL)
    SELECT volumes.*, coalesce(leaders, []) AS keywords, {template_summary("leaders")} AS summary
    FROM (SELECT source, day, count(*) AS headlines FROM dated GROUP BY source, day) volumes
    LEFT JOIN (
        SELECT source, day, list(word ORDER BY rank) AS leaders
        FROM {ranked_words("dated", "source, day")} WHERE rank <= 15 GROUP BY source, day) lists
    ON lists.source IS NOT DISTINCT FROM volumes.source AND lists.day = volumes.day"""

CAP_TEXT_LENGTHS = f"""
    SELECT doc_id, len({words("text")})::INT AS word_count,
        {capped("text", squeeze=False)} AS capped, {capped("text", squeeze=True)} AS squeezed,
        if(length(text) > 80, text[:77] || '...', text) AS preview
    FROM documents"""
