"""Queries that turn keyword lists into prompts and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from masthead.functions import text
from masthead.functions.evaluation import prevent_inlining
from masthead.jobs.summaries import REQUEST_SUMMARIES, summarize_requests
from masthead.operators import summaries
from masthead.operators.keywords import TOP_WORDS_LIMIT
from masthead.plans.inputs import load_keyword_rule
from masthead.sources.dataset import read_table
from masthead.sources.providers import (
    Provider,
    configured_providers,
    recorded_providers,
)
from masthead.sources.store import Load, Store


def summary_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider prompt for each keyword list."""
    return read_table(spark, data_dir, "keyword_lists").select(
        "request_id",
        text.join_keywords(col("keywords"), TOP_WORDS_LIMIT).alias("keyword_text"),
        summaries.build_summary_prompt(col("keywords")).alias("prompt"),
    )


def fallback_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the fallback summary template for each keyword list."""
    summary = summaries.REPORT_STYLE.fallback(col("keywords")).alias("summary")
    return read_table(spark, data_dir, "keyword_lists").select("request_id", summary)


def extract_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcome of each recorded provider call and extract its text if usable."""
    return summaries.classify_recorded_replies(
        read_table(spark, data_dir, "provider_replies")
    )


def audit_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each usable reply is one paragraph of at most 80 words and mentions three of its keywords."""
    requests = read_table(spark, data_dir, "keyword_lists")
    return summaries.audit_replies(requests, extract_completions(spark, data_dir))


def generate_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a summary per keyword list, trying two recorded providers in order, then a template."""
    providers = recorded_providers(read_table(spark, data_dir, "provider_replies"))
    return _stored_summaries(spark, data_dir, providers).drop("failed_calls")


def provider_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes of the summarization calls per provider."""
    providers = recorded_providers(read_table(spark, data_dir, "provider_replies"))
    return summaries.build_call_report(_stored_summaries(spark, data_dir, providers))


def write_live_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a summary per keyword list using the LLMs in ``spark.masthead.providers``.

    ``origin`` holds the provider name. If no provider is configured or reachable, it is "fallback"
    and the summary comes from the template.
    """
    return _stored_summaries(spark, data_dir, configured_providers(spark)).drop(
        "failed_calls"
    )


def daily_source_briefings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline count, top keywords and template summary per source and day."""
    headlines = read_table(spark, data_dir, "headlines")
    return summaries.build_daily_briefings(
        headlines, load_keyword_rule(spark, data_dir)
    )


def cap_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each document to the 80-word summary limit and the 80-character preview limit."""
    full_text, words = col("text"), col("words")
    documents = read_table(spark, data_dir, "documents")
    return documents.withColumn(
        "words", prevent_inlining(text.split_unicode_words(full_text))
    ).select(
        "doc_id",
        array_size(words).alias("word_count"),
        text.join_truncated_words(
            words, text.MAX_SUMMARY_WORDS, if_short=full_text
        ).alias("capped"),
        text.join_truncated_words(words, text.MAX_SUMMARY_WORDS).alias("squeezed"),
        text.truncate_chars(full_text).alias("preview"),
    )


def _stored_summaries(
    spark: SparkSession, data_dir: str, providers: Sequence[Provider]
) -> DataFrame:
    store = Store.scratch(spark, "summaries")
    summarize_requests(
        store, Load("requests", read_table(spark, data_dir, "keyword_lists")), providers
    )
    return store.read(REQUEST_SUMMARIES)
