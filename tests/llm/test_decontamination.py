"""Tests for the positional index and benchmark decontamination."""

from __future__ import annotations

import pytest

from masthead.llm.decontamination import measure_contamination, drop_contaminated
from masthead.llm.positional_index import (
    PARQUET_OPTIONS,
    build_positional_index,
    find_phrases,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, make_messy_documents, generate_text
from tests.support import assert_rows

QUESTION = "Which river runs past the old mill, and in what year was its bridge built?"
ITEMS = [
    (9, QUESTION),
    (9, QUESTION),
    (10, f"Again: {QUESTION}"),
    (11, "ka lo ka"),
    (12, "ÉTÉ"),
    (13, "?!"),
    (14, None),
    (None, "mi mi"),
    (15, "split over two documents"),
    *((20 + n, generate_text(n, 14)) for n in range(10)),
]
ROWS = [
    (
        100,
        f"{generate_text(100)} {QUESTION.upper().replace(' ', ' - ')} {generate_text(101)}",
    ),
    (101, " ".join(QUESTION.split()[:9])),
    (102, QUESTION.replace("old", "very old")),
    *((103 + n, "two documents, split over") for n in range(6)),
    *((n, generate_text(n, 80)) for n in range(5, 30)),
]


def benchmark(spark, items):
    rows = [(*item, "other") for item in items]
    return spark.createDataFrame(rows, "item_id long, text string, doc_id string")


@pytest.mark.parametrize(("window", "slop"), [(10, 0), (3, 0), (10, 1), (4, 3)])
def test_contamination_report_matches_brute_force(spark, window, slop):
    docs, rows = make_messy_documents(spark, ROWS)
    expected = brute_force.find_contamination(rows, ITEMS, window, slop)
    assert_rows(
        measure_contamination(docs, benchmark(spark, ITEMS), window, slop), expected
    )


def test_searches_persisted_index_in_benchmark_batches(spark, tmp_path):
    index = build_positional_index(
        documents(spark, [(1, "a b c a b"), (2, "b x a y b"), (3, "")])
    )
    index.write.options(**PARQUET_OPTIONS).parquet(str(tmp_path / "index"))
    items = benchmark(spark, [(1, "a b"), (2, "c"), (3, "absent")])
    matches = find_phrases(
        spark.read.parquet(str(tmp_path / "index")), items, slop=1, share_bytes=8
    )
    expected = [(1, "1", [0, 3], [2, 5]), (2, "1", [2], [5]), (1, "2", [2], [3])]
    assert_rows(matches.select("doc_id", "item_id", "starts", "ends"), expected)


def test_deduplicates_phrases_per_item_id(spark):
    index = build_positional_index(documents(spark, [(1, "x a b")]))
    items = benchmark(
        spark,
        [(1, "a b a b"), (1, "c a b"), (2, "a b"), (None, "a b d"), (None, "a b e")],
    )
    matches = find_phrases(index, items, window=2).select("item_id", "starts", "ends")
    assert_rows(matches, [("1", [1], [3]), ("2", [1], [3]), (None, [1], [3])])


def test_handles_long_repeated_word_run_in_document_and_item(spark):
    report = measure_contamination(
        documents(spark, [(1, "la " * 100_000)]), benchmark(spark, [(5, "la " * 200)])
    )
    assert_rows(report, [(1, 100_000, 100_000, ["5"])])


def test_drops_only_contaminated_documents(spark):
    docs = documents(spark, [*ROWS[:3], (7, None), (None, "no id")])
    clean_docs = drop_contaminated(docs, benchmark(spark, ITEMS[:3]))
    assert clean_docs.dtypes == docs.dtypes
    assert_rows(clean_docs.select("doc_id"), [(101,), (7,)])


def test_handles_empty_corpus_or_benchmark(spark):
    assert measure_contamination(
        documents(spark, []), benchmark(spark, ITEMS)
    ).isEmpty()
    assert_rows(
        measure_contamination(documents(spark, [(1, "a b")]), benchmark(spark, [])),
        [(1, 2, 0, [])],
    )
