"""Tests for trigram queries, the trigram index and secret scanning."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from masthead.llm.secret_scan import (
    DEFAULT_RULES,
    GENERIC_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from masthead.llm.trigram_index import build_trigram_index, search_trigram_index
from masthead.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    build_trigram_query,
    trigrams_of,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, make_messy_documents, generate_text, runs_python
from tests.support import assert_rows

# These are fake credentials for testing.
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "MADEUP" * 3
SECRET_SAMPLES = [
    f'😀 é TOKEN = "{HEX}{HEX}" and Api_Key:\'{"x" * 12}\'',
    f"password: short, passwd={'y' * 11}, apikey  =  {'z' * 12}",
    f"token=secret: {'w' * 14}",
    f"{ACCESS} AKIA{'A' * 13} {ACCESS.lower()} xAKIA{ACCESS}",
    f"{HEX[:15]} {HEX.upper()} g{HEX}g",
    f"to\u212aen = {'k' * 12}",
    "-----BEGIN RSA PRIVATE KEY-----\nmadeup\n-----END RSA PRIVATE KEY----- tail",
    f"eyJ{'m' * 8}.eyJmade.up Bearer {'b' * 5}{'Q' * 30} ghp_{'Z' * 36}",
    f"{generate_text(1, 5_000)} " + f"é {HEX} " * 700,
]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_trigram_query_follows_regex_structure():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert build_trigram_query("(abc|x.*def)+") == AnyOf(frozenset({"abc", "def"}))
    assert trigrams_of(build_trigram_query("api_?key")) == {
        "api",
        "pi_",
        "i_k",
        "_ke",
        "key",
        "pik",
        "ike",
    }


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{16,}", "(secret)?x", "secret|ab", r"\p{Alpha}key", "[^a]bc"]
)
def test_patterns_without_mandatory_trigrams_match_any_text(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


@settings(deadline=None, max_examples=30)
@given(data=st.data())
@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in DEFAULT_RULES),
        "a(bc){0,2}d[e-g]{2}",
        "(?i)(ab|c+)déf(gh|)ij",
        "ab[^c]de",
    ],
)
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_query(build_trigram_query(pattern), text)


def test_index_search_returns_exactly_the_matching_documents(spark):
    docs_df, rows = make_messy_documents(spark, list(enumerate(SECRET_SAMPLES, 60)))
    queries = [
        build_trigram_query(pattern)
        for pattern in (GENERIC_RULES[0].pattern, "AKIA", "est id", "-----B")
    ]
    expected = {
        (i, n)
        for i, text in rows
        for n, query in enumerate(queries)
        if matches_query(query, text or "")
    }
    for trigram_filter in (None, set().union(*map(trigrams_of, queries))):
        result_df = search_trigram_index(
            build_trigram_index(docs_df, trigram_filter), queries
        )
        assert not runs_python(result_df)
        assert_rows(result_df, expected)


def test_secret_spans_match_brute_force_scan(spark):
    docs_df, rows = make_messy_documents(spark, list(enumerate(SECRET_SAMPLES)))
    result_df = find_secrets(docs_df)
    assert not runs_python(result_df)
    assert_rows(
        result_df,
        [
            (doc_id, brute_force.find_secret_spans(text, DEFAULT_RULES))
            for doc_id, text in rows
        ],
    )
    assert {span.rule for row in result_df.collect() for span in row.spans} == set(
        range(len(DEFAULT_RULES))
    )


@pytest.mark.parametrize(
    "rules", [[], [SecretRule("pin", "[0-9]{4}")], [SecretRule("tail", "KEY-+ tail")]]
)
def test_stored_index_supports_custom_rules(spark, tmp_path, never_broadcast, rules):
    rows = list(enumerate(SECRET_SAMPLES[:-1]))
    build_trigram_index(documents(spark, rows)).write.parquet(str(tmp_path / "index"))
    result_df = find_secrets(
        documents(spark, rows), rules, spark.read.parquet(str(tmp_path / "index"))
    )
    assert_rows(
        result_df,
        [(doc_id, brute_force.find_secret_spans(text, rules)) for doc_id, text in rows],
    )


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_data(spark):
    rows = [
        (1, f'é token = "{HEX}" 😀 {ACCESS}'),
        *2 * [(2, "clean")],
        (3, None),
        (4, ""),
        (None, HEX),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(-1).cast("long"))
    redacted_df = redact_secrets(docs_df, mask="#", length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (1, 'é #" 😀 #', 8),
        (2, "clean", -1),
        (2, "clean", -1),
        (3, None, -1),
        (4, "", -1),
    ]
    assert_rows(redacted_df.select("doc_id", "text", "n_chars"), expected)


def test_redaction_preserves_characters_between_secrets(spark):
    rules = [SecretRule("outer", "<[^>]*>"), SecretRule("inner", "[0-9]+")]
    rows = [
        (1, "<1 2 3>x4"),
        (2, "<a><b>"),
        (3, "\ufeffa1\ufeff\ufffe2\x00😀"),
        (4, "7"),
    ]
    redacted_df = redact_secrets(documents(spark, rows), rules, mask="$1")
    expected = [
        (1, "$1x$1"),
        (2, "$1$1"),
        (3, "\ufeffa$1\ufeff\ufffe$1\x00😀"),
        (4, "$1"),
    ]
    assert_rows(redacted_df.select("doc_id", "text"), expected)


def test_redacts_all_secrets_in_large_document(spark):
    [row] = redact_secrets(
        documents(spark, [(1, f"é {HEX}\n" * 100_000)]), mask="#"
    ).collect()
    assert row.text == "é #\n" * 100_000


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
    assert redact_secrets(documents(spark, [])).isEmpty()
