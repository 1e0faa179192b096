"""Summarize keyword lists using a chain of LLM providers, with a template fallback."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    format_string,
    inline,
    least,
    lit,
    replace,
    size,
    struct,
    transform,
    when,
)

from masthead.functions.evaluation import bind_once, prevent_inlining
from masthead.functions.json_text import extract_completion
from masthead.functions.text import (
    MAX_SUMMARY_WORDS,
    truncate_words,
    join_keywords,
    normalize_text,
    drop_null_items,
    split_unicode_words,
)
from masthead.operators.counts import with_day
from masthead.operators.keywords import (
    DEFAULT_RULE,
    DISPLAY_WORDS_LIMIT,
    TOP_WORDS_LIMIT,
    KeywordRule,
    count_by_word,
    with_keyword_lists,
)
from masthead.sources.providers import (
    CHOICE_TEXT_PATH,
    CONTENT_TEXT_PATH,
    PRIMARY,
    CallLimits,
    Provider,
    deduplicate_replies,
)

# Default prompt template. In any prompt, "%s" is the placeholder for the keywords.
PROMPT = (
    "Based ONLY on these news keywords, write ONE paragraph, max 80 words.\n"
    "Mention at least 3 named storylines. Use journalistic present-tense style. No bullets.\n"
    "Keywords: %s"
)

MIN_STORYLINES = 3

FALLBACK = "fallback"
USABLE = "usable"
DEFAULT_LIMITS = CallLimits()
FAILED_CALLS_SCHEMA = (
    "array<struct<provider string, outcome string, status int, elapsed_ms int>>"
)


@dataclass(frozen=True)
class SummaryStyle:
    """Fallback summary text and formatting options for provider output."""

    template: str
    without_keywords: str
    squeeze: bool = False

    def fallback(self, keywords: Column) -> Column:
        """Render the template with the first ten keywords, or return ``without_keywords`` if empty."""
        rendered = format_string(
            self.template, join_keywords(keywords, DISPLAY_WORDS_LIMIT)
        )
        return when(has_keywords(keywords), rendered).otherwise(self.without_keywords)


# Fallback templates: REPORT_STYLE for reports and briefings, PAGE_STYLE for the dashboard page.
REPORT_STYLE = SummaryStyle(
    template=(
        "Top news themes right now: %s. "
        "Full LLM summary unavailable, so this fallback summary is based only on keyword frequency."
    ),
    without_keywords=(
        "No keyword data is available yet. "
        "Start the ingester and wait for Spark to process headlines."
    ),
)
PAGE_STYLE = SummaryStyle(
    template="Top themes: %s. Set an API key for a full AI summary.",
    without_keywords="Waiting for live keyword data.",
    squeeze=True,
)


def has_keywords(keywords: Column) -> Column:
    """Return whether the array has any non-null element."""
    return size(drop_null_items(keywords)) > 0


def build_summary_prompt(keywords: Column, template: str = PROMPT) -> Column:
    """Build a prompt from the first 15 keywords. An empty list yields null, so no request is sent."""
    if "%s" not in template:
        raise ValueError('a prompt needs "%s" where the keywords go')
    prompt = replace(lit(template), lit("%s"), join_keywords(keywords, TOP_WORDS_LIMIT))
    return when(has_keywords(keywords), prompt)


def classify_reply(
    reply: Column, text_path: Column | str, limits: CallLimits = DEFAULT_LIMITS
) -> Column:
    """Return a struct with the reply's ``outcome`` and, if it is "usable", its stripped ``text``.

    The other outcomes are "no_answer" (no response or a timeout), "http_error" and "bad_body".
    """
    timed_out = reply["elapsed_ms"] > 1000 * limits.timeout_seconds
    failure = when(reply["status"].isNull() | timed_out, "no_answer").when(
        reply["status"] >= 400, "http_error"
    )

    def build_result(text: Column) -> Column:
        outcome = coalesce(failure, when(text.isNull(), "bad_body").otherwise(USABLE))
        return struct(outcome.alias("outcome"), text.alias("text"))

    return bind_once(
        extract_completion(when(failure.isNull(), reply["body"]), text_path),
        build_result,
    )


def classify_recorded_replies(
    provider_replies: DataFrame, limits: CallLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return ``(request_id, provider, outcome, text)`` for each recorded call."""
    text_path = when(col("provider") == PRIMARY, CONTENT_TEXT_PATH).otherwise(
        CHOICE_TEXT_PATH
    )
    result = prevent_inlining(
        classify_reply(struct("status", "elapsed_ms", "body"), text_path, limits)
    )
    classified = deduplicate_replies(provider_replies).withColumn("result", result)
    return classified.select("request_id", "provider", "result.*")


def audit_replies(requests: DataFrame, classified_replies: DataFrame) -> DataFrame:
    """Validate usable replies against the prompt's constraints, skipping requests without keywords.

    A reply has ``passed`` if it is ``one_paragraph``, its ``word_count`` is at most 80, and
    ``keywords_named`` is at least three, or all if fewer were sent. Words are normalized the same way
    as titles, then matched exactly against the keywords.
    """
    keywords = array_distinct(
        F.slice(drop_null_items(col("keywords")), 1, TOP_WORDS_LIMIT)
    )
    sent_requests = requests.filter(has_keywords(col("keywords"))).select(
        "request_id", keywords.alias("keywords")
    )
    replies = classified_replies.filter(col("outcome") == USABLE).join(
        sent_requests, "request_id"
    )
    text, words = col("text"), col("words")
    metrics = {
        "word_count": size(words),
        "one_paragraph": text.rlike(r"\A[^\n\r]+\z"),
        "keywords_named": size(
            array_intersect("keywords", transform(words, normalize_text))
        ),
    }
    has_min_keywords = col("keywords_named") >= least(
        size("keywords"), lit(MIN_STORYLINES)
    )
    passed = (
        col("one_paragraph")
        & (col("word_count") <= MAX_SUMMARY_WORDS)
        & has_min_keywords
    )
    audited = replies.withColumn(
        "words", prevent_inlining(split_unicode_words(text))
    ).withColumns(metrics)
    return audited.select("request_id", "provider", *metrics, passed.alias("passed"))


def generate_summaries(
    requests: DataFrame,
    providers: Sequence[Provider] = (),
    style: SummaryStyle = REPORT_STYLE,
    limits: CallLimits = DEFAULT_LIMITS,
    prompt: str = PROMPT,
) -> DataFrame:
    """Summarize each row's ``keywords``, adding ``origin``, ``summary`` and ``failed_calls``.

    Providers are called in order, each only for the rows that still have no usable text. The first
    usable text is truncated to 80 words; rows without any fall back to the style's template.
    Every action on the result calls the providers again, so write it to storage before reusing it.
    """
    df = requests.withColumns(
        {
            "prompt": build_summary_prompt(col("keywords"), prompt),
            "origin": lit(FALLBACK),
            "summary": lit(None).cast("string"),
            "failed_calls": array().cast(FAILED_CALLS_SCHEMA),
        }
    )
    for provider in providers:
        df = _apply_replies(provider.ask(df, limits), provider, limits)
    truncated = truncate_words(col("summary"), squeeze=style.squeeze)
    return df.withColumn(
        "summary", coalesce(truncated, style.fallback(col("keywords")))
    ).drop("prompt")


def _apply_replies(df: DataFrame, provider: Provider, limits: CallLimits) -> DataFrame:
    """Record usable replies and failed calls. Clear the prompt on success so later providers skip the row."""
    reply, result = col("reply"), col("result")
    is_usable = result["outcome"] == USABLE
    call = struct(
        lit(provider.name).alias("provider"),
        result["outcome"].alias("outcome"),
        reply["status"].alias("status"),
        reply["elapsed_ms"].alias("elapsed_ms"),
    )
    updates = {
        "prompt": when(~is_usable, col("prompt")),
        "origin": when(is_usable, provider.name).otherwise(col("origin")),
        "summary": coalesce(result["text"], "summary"),
        "failed_calls": when(
            reply.isNotNull() & ~is_usable, concat("failed_calls", array(call))
        ).otherwise(col("failed_calls")),
    }
    classified = df.withColumn(
        "result", prevent_inlining(classify_reply(reply, provider.text_path, limits))
    )
    return classified.withColumns(updates).drop("reply", "result")


def build_call_report(summaries: DataFrame) -> DataFrame:
    """Return ``(provider, outcome, calls, share)`` for the calls recorded in stored summaries.

    ``share`` is the fraction of the provider's calls with that outcome.
    """
    failed = summaries.select(inline("failed_calls")).select("provider", "outcome")
    succeeded = summaries.filter(col("origin") != FALLBACK).select(
        "origin", lit(USABLE)
    )
    call_counts = (
        failed.union(succeeded)
        .groupBy("provider", "outcome")
        .agg(count("*").alias("calls"))
    )
    return call_counts.withColumn(
        "share", col("calls") / F.sum("calls").over(Window.partitionBy("provider"))
    )


def build_briefings(
    groups: DataFrame, word_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add each group's top ``keywords`` and a template-based ``summary``."""
    keyword_lists = with_keyword_lists(groups, word_counts, group_cols).drop("counts")
    return keyword_lists.withColumn("summary", REPORT_STYLE.fallback(col("keywords")))


def build_daily_briefings(
    headlines: DataFrame, rule: KeywordRule = DEFAULT_RULE
) -> DataFrame:
    """Run :func:`build_briefings` per ``source`` and UTC ``day``, including a ``headlines`` count."""
    group_cols = ["source", "day"]
    dated = with_day(headlines)
    headline_counts = dated.groupBy(group_cols).agg(count("*").alias("headlines"))
    return build_briefings(
        headline_counts, count_by_word(dated, rule, group_cols), group_cols
    )
