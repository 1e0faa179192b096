"""Allow or block URLs by explicit rules and host reputation, using DataFrame functions only.

Reputation is a hierarchical model of bad-page rates. A host's beta prior is centred on its registered
domain, the domain's on its public suffix, and the suffix's on the whole crawl. Prior strength at each
level is estimated from the data. Hosts with few labelled pages are therefore shrunk towards related
hosts, while hosts with many are scored mostly on their own labels.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from masthead.llm.frames import stage_lookup_table, stage

# Common two-label public suffixes. For any other host, the suffix is its last label.
COMMON_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)

# Bounds on the estimated intraclass correlation, equivalent to prior strengths of 1 to 999 pages.
_MIN_CORRELATION = 0.001
_MAX_CORRELATION = 0.5
_DEFAULT_CORRELATION = 0.1

# Cap on a group's weight, in pages, in its parent's totals and in the correlation estimate. Prevents
# one large host from dominating its domain.
_FULL_WEIGHT_PAGES = 30

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path in one, such as ``example.org/es/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Compute ``labelled``, ``bad_rate`` and ``bad_rate_bound`` per ``host`` from ``url`` and ``bad`` columns.

    ``bad`` is null for unlabelled pages; their hosts still appear in the output. Rows are not
    deduplicated. ``bad_rate`` is the posterior mean and ``bad_rate_bound`` is a lower bound on the true
    rate at the given confidence. URLs without a host are grouped under ``""``.
    """
    by_host = outcomes.groupBy(extract_url_host(col("url")).alias("host"))
    host_counts = by_host.agg(
        F.count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    weighted_sums = [
        zeroifnull(F.sum(_weighted_count(name))).alias(name)
        for name in ("labelled", "bad")
    ]
    hosts = stage(
        host_counts.withColumns(_extract_domain_and_suffix(col("host"), suffixes))
    )
    domain_counts = hosts.groupBy("suffix", "domain").agg(*weighted_sums)
    suffix_counts = domain_counts.groupBy("suffix").agg(*weighted_sums)

    crawl_counts = suffix_counts.agg(*weighted_sums).first()
    global_prior = {
        "parent_bad": lit(crawl_counts.bad + 1.0),
        "parent_pages": lit(crawl_counts.labelled + 2.0),
    }
    posteriors = _add_beta_posterior(suffix_counts.withColumns(global_prior))
    for join_keys, groups in (
        (["suffix"], domain_counts),
        (["suffix", "domain"], hosts),
    ):
        parents = posteriors.selectExpr(
            *join_keys, "posterior_bad AS parent_bad", "posterior_pages AS parent_pages"
        )
        posteriors = _add_beta_posterior(
            groups.join(stage_lookup_table(parents), join_keys)
        )

    bad_rate = col("posterior_bad") / col("posterior_pages")
    lower_bound = _wilson_lower_bound(
        bad_rate, col("posterior_pages") + 1, NormalDist().inv_cdf(confidence)
    )
    return posteriors.select(
        "host",
        "labelled",
        bad_rate.alias("bad_rate"),
        lower_bound.alias("bad_rate_bound"),
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's rates for every row.

    The longest matching rule takes precedence, with ties going to the earlier rule. If none matches, a
    page is blocked when its host's ``bad_rate_bound`` exceeds ``max_bad_rate``. Hosts missing from
    ``reputation`` are allowed by default.
    """
    host, path = col("host"), col("path")
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    rule_matches = (
        when(rule.fits(host, path), lit([rule.name, rule.verdict]))
        for rule in longest_first
    )
    matched_rule = coalesce(*rule_matches, lit(None).cast("array<string>"))
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )

    urls = pages.select(
        "page_id",
        extract_url_host(col("url")).alias("host"),
        extract_url_path(col("url")).alias("path"),
    )
    host_rates = stage_lookup_table(
        reputation.select("host", "bad_rate", "bad_rate_bound")
    )
    return urls.join(host_rates, "host", "left").select(
        "page_id",
        "host",
        "path",
        matched_rule[0].alias("rule"),
        coalesce(matched_rule[1], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def _extract_domain_and_suffix(
    host: Column, suffixes: Collection[str]
) -> dict[str, Column]:
    """Extract the registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    depths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    matched_depths = (
        when(substring_index(hostname, ".", -depth).isin(list(suffixes)), depth)
        for depth in depths
    )
    suffix_depth = coalesce(*matched_depths, lit(1))
    is_ip_address = hostname.rlike(r"^(\[|[0-9.]+\z)")

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -count)

    return {
        "domain": when(is_ip_address, hostname).otherwise(
            get_last_labels(suffix_depth + 1)
        ),
        "suffix": when(is_ip_address, "").otherwise(get_last_labels(suffix_depth)),
    }


def _weighted_count(count_col: str) -> Column:
    """Scale a group's ``labelled`` or ``bad`` count to its capped contribution to the parent."""
    return col(count_col) / greatest(col("labelled") / _FULL_WEIGHT_PAGES, lit(1))


def _add_beta_posterior(groups: DataFrame) -> DataFrame:
    """Add each group's beta posterior as pseudo-counts of bad and total pages.

    The prior is the parent's posterior excluding the group's own pages, which would otherwise be counted
    once per level. It is widened by the variance between siblings, estimated by the method of moments.
    """
    groups = stage(groups)
    pages, bad = col("labelled"), col("bad")
    other_pages = col("parent_pages") - _weighted_count("labelled")
    prior_mean = (col("parent_bad") - _weighted_count("bad")) / other_pages
    uncertainty = 1 / (other_pages + 1)

    overdispersion = (
        (bad - pages * prior_mean) ** 2 / (pages * prior_mean * (1 - prior_mean)) - 1
    ) / (pages - 1)
    weight = least(pages - 1, lit(_FULL_WEIGHT_PAGES))
    correlation_expr = F.sum(weight * (overdispersion - uncertainty)) / F.sum(
        weight * (1 - uncertainty)
    )
    [estimate] = groups.filter(pages > 1).agg(correlation_expr).first()
    correlation = _DEFAULT_CORRELATION if estimate is None else estimate
    correlation = min(max(correlation, _MIN_CORRELATION), _MAX_CORRELATION)

    strength = 1 / (correlation + (1 - correlation) * uncertainty) - 1
    return groups.withColumns(
        {
            "posterior_bad": strength * prior_mean + bad,
            "posterior_pages": strength + pages,
        }
    )


def _wilson_lower_bound(mean: Column, sample_size: Column, z: float) -> Column:
    """Approximate a lower beta quantile with the Wilson score bound, which always lies in ``[0, mean]``."""
    margin = z * sqrt(mean * (1 - mean) / sample_size + (z / (2 * sample_size)) ** 2)
    return (mean + z * z / (2 * sample_size) - margin) / (1 + z * z / sample_size)
