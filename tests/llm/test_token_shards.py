"""Tests for perfect hashing and for writing and reading token shards."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from masthead.llm.perfect_hash import PerfectHash
from masthead.llm.tables import WORD_TOKENIZER_FILE, get_tokenizer_path
from masthead.llm.token_shards import TokenShards, write_token_shards
from masthead.llm.tokenizer import TOKEN_ID_DTYPE, TextEncoder
from tests.llm.corpus import documents, make_messy_documents, generate_text
from tests.support import assert_rows, get_file_mtimes


@settings(deadline=None)
@given(st.sets(st.integers(-(2**63), 2**63 - 1)))
def test_perfect_hash_assigns_unique_slots(keys):
    keys = np.array(list(keys), np.int64)
    deserialized = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(deserialized.slots(keys)) == list(range(len(keys)))


def test_perfect_hash_is_compact_and_rejects_duplicate_keys():
    keys = np.arange(100_000) * 64
    perfect_hash = PerfectHash.build(keys)
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), np.arange(len(keys)))
    assert 8 * len(perfect_hash.to_bytes()) < 3.5 * len(keys)
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([5, 5]))


def test_round_trip(spark, tmp_path, encoder, token_ids):
    docs_df, rows = make_messy_documents(
        spark, [(3 * n, generate_text(n, n)) for n in range(150)]
    )
    expected = {doc_id: token_ids(text) for doc_id, text in sorted(dict(rows).items())}
    write_token_shards(docs_df, str(tmp_path / "a b"), encoder, shards=4)

    payload = [np.fromfile(file, "<u2") for file in sorted(tmp_path.glob("a b/*.ids"))]
    assert len(payload) == 4
    assert np.concatenate(payload).tolist() == [
        token for ids in expected.values() for token in ids
    ]

    shards = TokenShards(spark, str(tmp_path / "a b"))
    assert {doc_id: shards.get(doc_id).tolist() for doc_id in expected} == expected
    assert all(shards.get(missing_id) is None for missing_id in range(1, 450, 3))

    offsets = np.cumsum([0, *map(len, expected.values())]).tolist()
    blobs = [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in expected.values()]
    expected_rows = zip(expected, offsets, map(len, expected.values()), blobs)
    assert_rows(
        shards.read(docs_df.select("doc_id").union(spark.range(500))), expected_rows
    )


def test_index_part_size_is_bounded_regardless_of_shard_size(
    spark, tmp_path, encoder, token_ids
):
    docs_df = documents(spark, [(n, f"word {n}") for n in range(600)])
    shards = write_token_shards(
        docs_df, str(tmp_path / "one"), encoder, shards=1, keys_per_part=100
    )
    sizes = [file.stat().st_size for file in tmp_path.glob("one/*.slots")]
    assert len(sizes) == 6 and max(sizes) < sum(sizes) / 4
    assert all(shards.get(n).tolist() == token_ids(f"word {n}") for n in range(600))
    lengths = [(n, len(token_ids(f"word {n}"))) for n in range(600)]
    assert_rows(shards.read(docs_df).select("doc_id", "n_tokens"), lengths)


def test_supports_32_bit_token_ids_and_deduplicates_by_doc_id(
    spark, tmp_path, token_ids
):
    encoder = TextEncoder(spark, get_tokenizer_path(WORD_TOKENIZER_FILE), end_id=70_000)
    shards = write_token_shards(
        documents(spark, [(1, "b"), (1, "a")]), str(tmp_path / "wide"), encoder
    )
    assert shards.get(1).tolist() == [*token_ids("a")[:-1], 70_000]


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path, encoder):
    shards = write_token_shards(documents(spark, []), str(tmp_path / "none"), encoder)
    assert shards.get(1) is None
    assert shards.read(documents(spark, [(1, "a")])).isEmpty()
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        write_token_shards(
            documents(spark, [(1, "a")]), str(tmp_path / "none"), encoder
        )
    assert get_file_mtimes(tmp_path) == mtimes_before
