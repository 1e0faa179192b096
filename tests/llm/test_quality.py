"""Tests for the Kneser-Ney model and the quality classifier."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, lit, when

from masthead.llm.kneser_ney import (
    POSSIBLE_WORDS,
    estimate_discounts,
    compute_perplexities,
    train_kneser_ney,
)
from masthead.llm.quality import QualityRule, classify_quality, drop_low_quality
from tests.llm import brute_force
from tests.llm.corpus import documents, make_messy_documents, generate_text
from tests.support import assert_rows

TRAINING_TEXTS = [generate_text(seed, seed) for seed in range(70)] + [
    "again again again",
    None,
]


def junk(seed):
    """Generate deliberately corrupted synthetic text."""
    words = generate_text(seed, 120).split()
    repetitive_text = " ".join(word for word in words[:3] for _ in range(40))
    return ["!! ".join(words), "### ".join(words), repetitive_text][seed % 3]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        estimate_discounts({1: 3})
        == estimate_discounts({1: 9, 2: 1, 3: 9, 4: 1})
        == (0.5, 1.0, 1.5)
    )


def test_reference_model_probabilities_sum_to_one():
    model = brute_force.KneserNey(TRAINING_TEXTS, 3)
    for context in ((), ("begin",), (("ka", 0), ("lo", 0)), (("never", 0), ("ka", 0))):
        vocab_probs = [model.probability(context, token) for token in model.counts[()]]
        oov_mass = (POSSIBLE_WORDS - len(vocab_probs)) * model.probability(
            context, "unknown"
        )
        assert math.fsum(vocab_probs) + oov_mass == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "copied"), [(2, [30]), (3, [0, 200, 10**6]), (4, [200])]
)
def test_perplexities_match_reference_model(spark, order, copied):
    model = train_kneser_ney(documents(spark, list(enumerate(TRAINING_TEXTS))), order)
    docs, rows = make_messy_documents(
        spark, [(seed, generate_text(seed, 50)) for seed in range(60, 80)]
    )
    reference_model = brute_force.KneserNey(TRAINING_TEXTS, order)
    expected = sorted(
        (doc_id, reference_model.perplexity(text)) for doc_id, text in rows
    )
    for max_broadcast_ngrams in copied:
        actual = sorted(
            compute_perplexities(docs, model, max_broadcast_ngrams)
            .select("doc_id", "perplexity")
            .collect()
        )
        assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
        assert [row.perplexity for row in actual] == pytest.approx(
            [value for _, value in expected]
        )


def test_keeps_unseen_prose_and_rejects_low_quality_text(spark):
    good = [
        (n, generate_text(n, 150) if n % 3 else generate_text(n, 150).replace("a", "ø"))
        for n in range(900)
    ]
    bad = [(n, junk(n)) for n in range(1_000, 1_300)] + [
        (2_000, None),
        (2_001, " "),
        (2_001, " "),
    ]
    lang = when(
        col("doc_id") % 50 != 49, when(col("doc_id") % 3 == 0, "yy").otherwise("xx")
    )
    docs = documents(spark, good + bad).withColumn("lang", lang)
    trusted = spark.range(-5, 600).select(col("id").alias("doc_id"))

    rule = QualityRule(max_training_documents=250)
    results = classify_quality(docs, trusted.union(trusted), rule).collect()
    assert len(results) == len(good + bad)
    assert {row.doc_id for row in results if row.keep} == {doc_id for doc_id, _ in good}
    thresholds = {(row.lang, row.n_tokens): row.max_perplexity for row in results}
    assert thresholds["xx", 121] > thresholds["xx", 151] != thresholds["yy", 151]


def test_calibrates_rare_language_and_flags_language_without_trusted_text(spark):
    def make_language_docs(lang, ids):
        """Build documents in a synthetic language whose vocabulary is disjoint from the others."""
        rows = [
            (n, " ".join(lang + word for word in generate_text(n, 150).split()))
            for n in ids
        ]
        return documents(spark, rows).withColumn("lang", lit(lang))

    bad = documents(spark, [(4_000, junk(0)), (4_001, junk(1))]).withColumn(
        "lang", lit("rare")
    )
    docs = (
        make_language_docs("common", range(1_500))
        .union(make_language_docs("rare", range(2_000, 2_060)))
        .union(bad)
    )
    docs = docs.union(make_language_docs("untrusted", range(3_000, 3_020)))
    results = classify_quality(docs, docs.filter("doc_id < 2010")).collect()
    assert len(results) == 1_582
    assert {row.doc_id for row in results if not row.keep} == {4_000, 4_001}
    assert {row.doc_id for row in results if not row.calibrated} == set(
        range(3_000, 3_020)
    )


def test_calibrates_short_texts_against_trusted_texts_of_similar_length(spark):
    good = [(n, generate_text(n, 150 if n % 3 else 15)) for n in range(900)]
    # Short synthetic texts with some deliberately corrupted words.
    bad = [
        (n, f"{generate_text(n, 11)} q1## q2## q3## q4##") for n in range(1_000, 1_020)
    ]
    docs = documents(spark, good + bad)
    results = classify_quality(docs, docs.filter("doc_id < 750")).collect()
    assert {row.doc_id for row in results if not row.keep} == {
        doc_id for doc_id, _ in bad
    }


@pytest.mark.parametrize("trusted", [[], [(n, generate_text(0)) for n in range(3, 9)]])
def test_drops_only_empty_documents_when_trusted_text_is_insufficient(
    spark, never_broadcast, trusted
):
    docs = documents(
        spark, [(1, junk(1)), (1, junk(1)), (2, None), (None, "no id"), *trusted]
    )
    filtered_docs = drop_low_quality(docs, documents(spark, trusted))
    assert filtered_docs.dtypes == docs.dtypes
    assert_rows(
        filtered_docs.select("doc_id"), [(1,), (1,), *(row[:1] for row in trusted)]
    )


def test_handles_empty_input(spark):
    assert classify_quality(documents(spark, []), documents(spark, [(1, "")])).isEmpty()
