"""An inverted index from trigrams to documents, built and searched with DataFrame functions only.

Each posting list is a bitmap, stored as one row per 64 consecutive document ids: ``trigram``, ``block``
and the ``members`` bitmask. This avoids skew by spreading frequent trigrams across all tasks, and lets
intersections and unions run one machine word at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    getbit,
    lit,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    struct,
    zeroifnull,
)

from masthead.functions.evaluation import prevent_inlining
from masthead.llm.frames import select_texts
from masthead.llm.trigram_query import AllOf, Query, trigrams_of


def build_trigram_index(
    docs: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Build posting lists for all trigrams in the lowercased texts, or just those in ``only``.

    A full index can be persisted and reused for future rules. A one-off scan only needs the trigrams
    that its rules reference.
    """
    pattern = "(?s)(?=(...))" if only is None else _build_trigram_pattern(sorted(only))
    trigrams = array_distinct(regexp_extract_all(lower("text"), lit(pattern), 1))
    postings = select_texts(docs).select("doc_id", explode(trigrams).alias("trigram"))
    by_block = postings.groupBy("trigram", shiftright("doc_id", 6).alias("block"))
    return by_block.agg(
        expr("bit_or(shiftleft(1L, int(doc_id & 63)))").alias("members")
    )


def search_trigram_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``doc_id`` and ``query`` (an index into ``queries``) for each matching document-query pair."""
    query_trigrams = sorted(set().union(*map(trigrams_of, queries)))
    posting_lists = map_from_entries(collect_list(struct("trigram", "members"))).alias(
        "lists"
    )
    by_block = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(posting_lists)
    )
    bitmaps = array(*(_evaluate_query(query, col("lists")) for query in queries)).cast(
        "array<long>"
    )
    evaluated = by_block.select("block", prevent_inlining(bitmaps).alias("answers"))
    matched_blocks = evaluated.select(
        "block", posexplode("answers").alias("query", "members")
    ).filter("members != 0")
    set_bits = F.filter(
        sequence(lit(0), lit(63)), lambda bit: getbit("members", bit) == 1
    )
    matches = matched_blocks.select("block", "query", explode(set_bits).alias("bit"))
    return matches.select((shiftleft("block", 6) + col("bit")).alias("doc_id"), "query")


def _evaluate_query(query: Query, posting_lists: Column) -> Column:
    if isinstance(query, str):
        return zeroifnull(posting_lists[query])
    bitmaps = (_evaluate_query(subquery, posting_lists) for subquery in query.parts)
    if isinstance(query, AllOf):
        return reduce(lambda left, right: left.bitwiseAND(right), bitmaps)
    return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)


def _build_trigram_pattern(trigrams: Sequence[str]) -> str:
    """Build a regex that captures the trigrams, including overlaps. A prefilter lookahead rejects most positions."""
    if not trigrams:
        return "^(?!)()"
    prefilter = "".join(
        f"[{_escape_regex(sorted(set(chars)))}]" for chars in zip(*trigrams)
    )
    by_prefix = groupby(trigrams, lambda trigram: trigram[0])
    trie = (
        f"{_escape_regex(char)}(?:{'|'.join(_escape_regex(t[1:]) for t in group)})"
        for char, group in by_prefix
    )
    return f"(?={prefilter})(?=({'|'.join(trie)}))"


def _escape_regex(chars: Iterable[str]) -> str:
    return "".join(
        char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in chars
    )
