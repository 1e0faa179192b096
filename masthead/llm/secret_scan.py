"""Credential detection and redaction using only DataFrame functions.

Each rule's pattern is compiled to a Boolean trigram query. A trigram index selects the candidate documents
that satisfy it, and the regex runs only on those. A rule without required trigrams runs on every
document. Each input row produces one output row, so duplicates are preserved.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    find_in_set,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from masthead.functions.evaluation import bind_once, prevent_inlining
from masthead.llm.frames import stage_lookup_table, select_texts
from masthead.llm.trigram_index import build_trigram_index, search_trigram_index
from masthead.llm.trigram_query import MATCH_ALL, build_trigram_query, trigrams_of


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags the leftmost non-overlapping matches of ``pattern`` as secrets of this ``kind``.

    A match is dropped if capture group ``value_group`` has fewer than ``min_value_length`` characters. The
    pattern must behave the same in Java and Python, and must not match the empty string.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_value_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Published formats: PEM private keys, JSON web tokens, HTTP bearer credentials and GitHub tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*-----END [A-Z ]*KEY-----)?",
    ),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*",
    ),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{32,}=*"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES

_SPANS_SCHEMA = "array<struct<start: long, rule: int, end: long, kind: string>>"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, a sorted array of (``start``, ``rule``, ``end``, ``kind``) structs.

    A span covers a whole match, in zero-based code point offsets with an exclusive end; ``rule`` is an index
    into ``rules``. ``index`` is an optional prebuilt trigram index of the same documents.
    """
    return _with_spans(select_texts(docs), rules, index).select("doc_id", "spans")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret, or each group of overlapping secrets, with ``mask``.

    If ``length_column`` exists, it is updated with the length of each redacted text. Other texts, including
    nulls, and all other columns are unchanged.
    """
    text = col("document.text")
    spans = col("spans")
    redacted = when(
        F.size(spans) > 0,
        array_join(_extract_substrings(text, _find_gaps(text, spans)), mask),
    )
    redacted = redacted.otherwise(text)
    columns = {name: col("document")[name] for name in docs.columns} | {
        "text": col("redacted")
    }
    if length_column in docs.columns:
        length = when(
            F.size("spans") > 0,
            F.length("redacted").cast(docs.schema[length_column].dataType),
        )
        columns[length_column] = length.otherwise(columns[length_column])
    scanned = _with_spans(docs, rules, None).withColumn(
        "redacted", prevent_inlining(redacted)
    )
    return scanned.select(*(column.alias(name) for name, column in columns.items()))


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    index_queries = list(
        dict.fromkeys(query for query in queries if query != MATCH_ALL)
    )
    if index is None:
        index = build_trigram_index(
            docs, only=set().union(*map(trigrams_of, index_queries))
        )
    matched_queries = concat_ws(",", collect_list("query")).alias("queries")
    candidates = stage_lookup_table(
        search_trigram_index(index, index_queries)
        .groupBy("doc_id")
        .agg(matched_queries)
    )

    spans_by_rule = []
    for rule_index, (rule, query) in enumerate(zip(rules, queries)):
        spans = _find_rule_spans(col("document.text"), rule, rule_index)
        if query != MATCH_ALL:
            spans = when(
                find_in_set(lit(str(index_queries.index(query))), "queries") > 0, spans
            )
        spans_by_rule.append(spans)
    spans = sort_array(
        flatten(array_compact(array(*spans_by_rule).cast(f"array<{_SPANS_SCHEMA}>")))
    )
    nested_docs = docs.filter(isnotnull("doc_id")).select(
        "doc_id", struct("*").alias("document")
    )
    return nested_docs.join(candidates, "doc_id", "left").select(
        "doc_id", "document", prevent_inlining(spans).alias("spans")
    )


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the rule's spans, or null if nothing matches. Ends are prefix sums of gap and match lengths."""

    def get_group_lengths(group: int) -> Column:
        return transform(regexp_extract_all(text, lit(rule.pattern), group), F.length)

    def build_spans(match_lengths: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, F.size(match_lengths))
        ends = _prefix_scan(
            zip_with(gaps, match_lengths, lambda gap, size: F.length(gap) + size), add
        )
        value_lengths = get_group_lengths(rule.value_group)
        matches = arrays_zip(
            ends.alias("end"), match_lengths.alias("size"), value_lengths.alias("value")
        )
        valid_matches = F.filter(
            matches, lambda match: match.value >= rule.min_value_length
        )
        return transform(
            valid_matches,
            lambda m: struct(m.end - m.size, lit(rule_index), m.end, lit(rule.kind)),
        )

    return bind_once(
        get_group_lengths(0),
        lambda lengths: when(
            F.size(lengths) > 0, build_spans(lengths).cast(_SPANS_SCHEMA)
        ),
    )


def _find_gaps(text: Column, spans: Column) -> Column:
    """Return ``start`` and ``end`` of the gaps before, between and after sorted, possibly overlapping spans."""
    starts = array_prepend(_prefix_scan(spans["end"], greatest), lit(0).cast("long"))
    ends = array_append(spans["start"], F.length(text).cast("long"))
    return F.filter(
        arrays_zip(starts.alias("start"), ends.alias("end")),
        lambda gap: gap.start <= gap.end,
    )


def _extract_substrings(text: Column, spans: Column) -> Column:
    """Extract each span's text. Uses fixed-width UTF-32, since each UTF-8 slice would scan from the start."""

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substr(utf32, 4 * span.start + 1, 4 * (span.end - span.start))
        return decode(concat(lit(BOM_UTF32_BE), span_bytes), "UTF-32")

    return bind_once(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda span: extract_span(utf32, span)),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative values.

    Uses recursive doubling, since appending one element at a time would be quadratic.
    """

    def apply_scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), F.length(F.bin(F.size(initial))) - 1),
            initial,
            apply_scan_step,
        )

    return bind_once(values, scan)
