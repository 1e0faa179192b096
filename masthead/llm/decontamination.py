"""Benchmark decontamination: detect documents containing benchmark text to prevent test set leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    collect_set,
    expr,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from masthead.llm.frames import exclude_documents
from masthead.llm.positional_index import (
    build_positional_index,
    find_phrases,
    get_indexed_documents,
)


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids`` for every row, including duplicates.

    ``n_hit`` counts the words covered by any benchmark phrase match, as defined by :func:`find_phrases`.
    ``item_ids`` lists the distinct ids of the matched items as sorted strings. An item with a null id
    counts towards ``n_hit`` but is not listed.
    """
    index = build_positional_index(docs)
    matches_by_doc = find_phrases(index, benchmark, window, slop).groupBy(
        "segment", "place"
    )
    hits = matches_by_doc.agg(
        _span_union_length(flatten(collect_set(arrays_zip("starts", "ends")))).alias(
            "n_hit"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    report = get_indexed_documents(index).join(hits, ["segment", "place"], "left")
    item_ids = coalesce("item_ids", array()).alias("item_ids")
    return report.select(
        "doc_id", "n_words", zeroifnull("n_hit").alias("n_hit"), item_ids
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that contain a benchmark phrase. Rows sharing an id are kept or dropped together."""
    # Null out the item ids so that items sharing an instruction do not each emit the same matches.
    anonymous_items = benchmark.select(lit(None).alias("item_id"), "text")
    return exclude_documents(
        docs, find_phrases(build_positional_index(docs), anonymous_items, window, slop)
    )


def _span_union_length(spans: Column) -> Column:
    """Return the total length covered by ``spans``, counting overlaps once."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.ends)
        word_count = acc.words + end - greatest(acc.end, span.starts)
        return struct(word_count.alias("words"), end.alias("end"))

    return aggregate(
        sort_array(spans), expr("struct(0L AS words, 0L AS end)"), merge_span
    )["words"]
