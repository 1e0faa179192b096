"""Tests for the hidden Markov model and text scoring."""

from __future__ import annotations

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod

from masthead.llm.arrays import lengths_to_offsets
from masthead.llm.hidden_markov import (
    SYMBOL_DTYPE,
    HiddenMarkovModel,
    sum_expected_counts,
    train_hidden_markov,
)
from masthead.llm.lm_scoring import ScoringRule, score_texts
from tests.llm import brute_force
from tests.llm.corpus import documents, make_messy_documents, generate_text

SEQUENCES = [[0, 1, 3], [2], [3, 3, 0, 1, 2, 2], [1, 0, 0]]
SHAPES = (None, 3), (3, 3), (3, 4)
MODEL = HiddenMarkovModel(
    *(np.random.default_rng(m).dirichlet(np.ones(m), n) for n, m in SHAPES)
)


def flat(sequences):
    return np.concatenate(sequences).astype(SYMBOL_DTYPE), lengths_to_offsets(
        list(map(len, sequences))
    )


def make_sequences_df(spark, sequences):
    rows = [(np.array(sequence, SYMBOL_DTYPE).tobytes(),) for sequence in sequences]
    return spark.createDataFrame(rows, "symbols binary").coalesce(3)


def path_probabilities(sequence):
    """Return the joint probability of the sequence and each hidden state path."""
    return {
        states: MODEL.start[states[0]]
        * math.prod(MODEL.transition[step] for step in pairwise(states))
        * math.prod(MODEL.emission[pair] for pair in zip(states, sequence))
        for states in product(range(3), repeat=len(sequence))
    }


def test_forward_algorithm_sums_over_all_paths():
    expected = [
        math.log10(sum(path_probabilities(sequence).values())) for sequence in SEQUENCES
    ]
    assert MODEL.log10_likelihoods(*flat(SEQUENCES)) == pytest.approx(expected)


def test_scaling_prevents_underflow_on_long_sequence():
    uniform_model = MODEL._replace(emission=np.full((3, 4), 0.25))
    assert uniform_model.log10_likelihoods(*flat([[1] * 5_000])) == pytest.approx(
        [5_000 * math.log10(0.25)]
    )


@pytest.mark.parametrize("segment_length", [1, 2, 4, 100])
def test_expected_counts_across_partitions_match_brute_force(spark, segment_length):
    expected = HiddenMarkovModel(*map(np.zeros_like, MODEL))
    for sequence in SEQUENCES:
        joint_probs = path_probabilities(sequence)
        for states, joint_prob in joint_probs.items():
            posterior = joint_prob / sum(joint_probs.values())
            expected.start[states[0]] += posterior
            np.add.at(expected.emission, (states, sequence), posterior)
            for step in pairwise(states):
                expected.transition[step] += posterior
    for actual_counts, expected_counts in zip(
        sum_expected_counts(make_sequences_df(spark, SEQUENCES), MODEL, segment_length),
        expected,
    ):
        assert actual_counts == pytest.approx(expected_counts, rel=1e-5)


def test_segmentation_preserves_counts_with_rare_state_transitions():
    sticky_model = MODEL._replace(transition=np.eye(3) * (1 - 3e-9) + 1e-9)
    sequences = flat(
        [[0] * 3_000 + [3] * 2_000, [1], random.Random(0).choices(range(4), k=700)]
    )
    unsegmented, segmented = (
        sticky_model.expected_counts(*sequences, length) for length in (10_000, 64)
    )
    assert segmented.transition.sum() == pytest.approx(4_999 + 699, rel=1e-4)
    for actual, expected in zip(segmented, unsegmented):
        assert actual == pytest.approx(expected, rel=1e-3, abs=1e-6)


def test_training_increases_likelihood(spark):
    rng = random.Random(0)
    sequences = [
        rng.choices(range(4), [[6, 3, 1, 0], [0, 1, 3, 6]][n % 2], k=400)
        for n in range(60)
    ]
    models = (
        train_hidden_markov(
            make_sequences_df(spark, sequences), np.full(4, 0.25), 2, steps
        )
        for steps in (0, 1, 3)
    )
    initial_score, one_step_score, three_step_score = (
        model.log10_likelihoods(*flat(sequences)).sum() for model in models
    )
    assert initial_score < one_step_score < three_step_score


@pytest.mark.parametrize("listed_words", [0, 40, 10**5])
def test_unigram_scores_match_brute_force_and_single_state_hmm(spark, listed_words):
    docs, rows = make_messy_documents(
        spark, [(n, generate_text(n, n)) for n in range(40)]
    )
    rule = ScoringRule(
        states=1, iterations=1, word_symbols=15, listed_words=listed_words
    )
    actual = sorted(score_texts(docs, pmod("doc_id", 5) == 4, rule).collect())
    expected = sorted(brute_force.unigram_scores(rows, lambda doc_id: doc_id % 5 == 4))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert [row.score for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=0.02
    )


def test_hmm_outperforms_unigram_model_on_held_out_text(spark):
    rows = [
        (n, " ".join(f"{word}{n % 3}" for word in generate_text(n, 200).split()))
        for n in range(300)
    ]
    scores = (
        score_texts(documents(spark, rows), col("doc_id") % 10 == 0)
        .filter("held_out")
        .collect()
    )
    assert len(scores) == 30
    assert all(row.base_score + 0.3 * row.n_tokens < row.score < 0 for row in scores)


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = score_texts(
        documents(spark, [(1, "a b")]), lit(True), ScoringRule(iterations=1)
    ).collect()
    assert tuple(row) == (1, True, 3, 0, 0, pytest.approx(0), pytest.approx(0))
    assert score_texts(
        documents(spark, []), lit(None), ScoringRule(iterations=1)
    ).isEmpty()
