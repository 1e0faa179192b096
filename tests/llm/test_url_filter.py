"""Tests for URL rules and host reputation. All hosts are synthetic."""

from __future__ import annotations

import random

import pytest

from masthead.llm.queries import URL_RULES
from masthead.llm.url_filter import compute_host_reputation, classify_urls
from tests.llm.corpus import runs_python
from tests.support import assert_rows

PAGE_SCHEMA = "page_id long, url string, bad boolean, host string, verdict string"


def pages(spark, rows):
    page_rows = [
        (page_id, url, is_bad, "other", "other")
        for page_id, (url, is_bad) in enumerate(rows)
    ]
    return spark.createDataFrame(page_rows, PAGE_SCHEMA)


def labelled(host, n_bad, n_good):
    return [
        (f"https://{host}/page", label)
        for label in [True] * n_bad + [False] * n_good + [None]
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://Blog.EXAMPLE.org/es/7?x=/y#z",
            "blog.example.org",
            "/es/7",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/29", "example.org", "/en/29", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?next=http://a.com/de/", "example.org", "", None, "allow"),
        ("x://com/de/\nmore", "com", "/de/\nmore", "com/de/", "block"),
        ("http://É.example.com:80/de/", "É.example.com:80", "/de/", None, "allow"),
        ("://" + "h" * 100_000, "h" * 100_000, "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = pages(spark, [(case[0], None) for case in cases])
    verdicts_df = classify_urls(pages_df, compute_host_reputation(pages_df), URL_RULES)
    assert not runs_python(verdicts_df)
    assert_rows(
        verdicts_df.drop("bad_rate", "bad_rate_bound"),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )


@pytest.mark.parametrize(
    "cases",
    [
        pytest.param(
            {
                "new.spam.co.uk": (0, 0, "block"),
                "user@new.spam.co.uk.:8080": (0, 0, "block"),
                "new.site1.co.uk": (0, 0, "allow"),
                "unlucky.site2.co.uk": (2, 0, "allow"),
                "unknown.test": (0, 0, "allow"),
                "192.0.2.1": (60, 0, "block"),
                "198.0.2.1": (0, 0, "allow"),
            },
            id="a host with few pages inherits from its domain",
        ),
        pytest.param(
            {
                "reformed.spam.co.uk": (5, 400, "allow"),
                "hacked.site3.co.uk": (300, 5, "block"),
                "new.site3.co.uk": (0, 0, "allow"),
            },
            id="a host with many pages speaks for itself alone",
        ),
    ],
)
def test_host_reputation(spark, never_broadcast, cases):
    rows = [
        row
        for n in range(30)
        for subdomain in "ab"
        for row in labelled(f"{subdomain}.site{n}.co.uk", 1, 19)
    ]
    rows += [
        row
        for subdomain in "abcdef"
        for row in labelled(f"{subdomain}.spam.co.uk", 19, 1)
    ]
    rows += [
        row
        for host, (n_bad, n_good, _) in cases.items()
        for row in labelled(host, n_bad, n_good)
    ]
    pages_df = pages(spark, rows)
    verdicts = {
        row.host: row.verdict
        for row in classify_urls(pages_df, compute_host_reputation(pages_df)).collect()
    }
    assert {host: verdicts[host] for host in cases} == {
        host: case[2] for host, case in cases.items()
    }


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = random.Random(0)
    true_rates = {}
    observed_rates = {}
    rows = []
    for domain in range(60):
        domain_rate = rng.betavariate(2, 4)
        for host in (f"h{n}.d{domain}.s{domain % 4}" for n in range(8)):
            true_rates[host] = rng.betavariate(30 * domain_rate, 30 * (1 - domain_rate))
            n_bad = rng.binomialvariate(6, true_rates[host])
            observed_rates[host] = n_bad / 6
            rows += labelled(host, n_bad, 6 - n_bad)
    estimates = compute_host_reputation(pages(spark, rows), confidence=0.95).collect()
    shrinkage_error = sum(
        (row.bad_rate - true_rates[row.host]) ** 2 for row in estimates
    )
    assert shrinkage_error < 0.4 * sum(
        (observed_rates[host] - true_rates[host]) ** 2 for host in true_rates
    )
    assert (
        0.88
        < sum(0 <= row.bad_rate_bound < true_rates[row.host] for row in estimates)
        / len(true_rates)
        < 0.99
    )


def test_empty_pages_or_reputation(spark):
    empty_reputation_df = compute_host_reputation(pages(spark, []))
    assert classify_urls(pages(spark, []), empty_reputation_df).isEmpty()
    verdicts_df = classify_urls(
        pages(spark, [("http://a.test/", True)]), empty_reputation_df
    )
    assert_rows(verdicts_df, [(0, "a.test", "/", None, "allow", None, None)])
