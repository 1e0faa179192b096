"""Tests for word splitting and token encoding of text batches."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from masthead.llm.tables import get_tokenizer_path
from masthead.llm.tokenizer import TextEncoder
from masthead.llm.words import (
    NOT_ALPHANUMERIC,
    WordRule,
    blocks,
    count_words,
    collect_frequent_words,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents

CHARACTERS = st.sampled_from("aAb' \n\v.7Éß\u0301\u00a0中") | st.characters(
    codec="utf-8"
)
TEXTS = st.lists(st.text(CHARACTERS), max_size=6)


def split(rule, texts):
    words = rule.split(pa.array(["sliced away", *texts], "string")[1:])
    flat_words = [
        word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
    ]
    return [flat_words[start:stop] for start, stop in pairwise(words.offsets)]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, "string"))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(deadline=None)
@given(TEXTS)
def test_split_matches_regex_reference(texts):
    assert split(WordRule(), texts) == list(map(brute_force.words, texts))
    assert split(WordRule(NOT_ALPHANUMERIC), texts) == list(
        map(brute_force.alphanumeric_words, texts)
    )


def test_split_numbers_repeated_words_and_appends_end_marker_per_text():
    actual = split(
        WordRule(with_end=True, number_repeats=True), ["a A a b b", "", "b a"]
    )
    assert actual == [["a", "a 1", "a 2", "b", "b 1", ""], [""], ["b", "a", ""]]


def test_blocks_limit_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", "bb", "c" * 9, "", "d"]})
    assert [len(block) for block in blocks([batch], size=4)] == [2, 1, 2]


def test_frequent_words_exclude_ties_spanning_the_cutoff(spark):
    counts_df = count_words(
        documents(spark, [(1, "a a a b b c c d"), (2, f"{'w' * 99} " * 9)]), WordRule()
    )
    assert collect_frequent_words(counts_df, 2)["word"].to_pylist() == [b"a"]
    assert collect_frequent_words(counts_df, 3).to_pydict() == {
        "word": [b"a", b"b", b"c"],
        "count": [3, 2, 2],
    }


@settings(deadline=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, token_ids, texts):
    assert encode_texts(encoder, texts) == [token_ids(text) for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_underlying_tokenizer(spark, name):
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert (
        encode_texts(TextEncoder(spark, get_tokenizer_path(name), end_id=7), texts)
        == expected
    )
