"""Tests for the built-in corpus queries on recorded tables and the pipeline on synthetic data."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from masthead.llm import queries, queries_sql
from masthead.llm.__main__ import main
from masthead.llm.secret_scan import GENERIC_RULES
from masthead.llm.tokenizer import TOKEN_ID_DTYPE
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_words,
    make_messy_documents,
    generate_text,
)
from tests.support import (
    assert_rows,
    get_file_mtimes,
    group_rows,
    collect_records,
    table,
)


def checksum(ids):
    return zlib.crc32(np.array(ids, TOKEN_ID_DTYPE).tobytes())


@pytest.fixture(scope="module")
def recorded_texts(recorded_dir):
    return dict(
        sorted((row.doc_id, row.text) for row in table(recorded_dir, "documents"))
    )


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "benchmark_overlap", "near_duplicate_groups"]
)
def test_queries_match_reference_sql(spark, recorded_dir, name):
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{recorded_dir}/{view}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        result_df = getattr(queries, name)(spark, recorded_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_secret_spans(spark, recorded_dir, recorded_texts):
    expected = []
    for doc_id, text in recorded_texts.items():
        spans = brute_force.find_secret_spans(text, GENERIC_RULES)
        counts = Counter(span[3] for span in spans)
        serialized = ",".join(f"{k}:{a}:{b}" for a, _, b, k in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest,
                serialized,
            )
        )
    assert_rows(queries.secret_spans(spark, recorded_dir), expected)


def test_token_shard_contents(spark, recorded_dir, recorded_texts, token_ids):
    encoded = [token_ids(text) for text in recorded_texts.values()]
    offsets = np.cumsum([0, *map(len, encoded)]).tolist()
    expected = zip(recorded_texts, offsets, map(len, encoded), map(checksum, encoded))
    assert_rows(queries.token_shard_contents(spark, recorded_dir), expected)


def test_packed_pieces(spark, recorded_dir, recorded_texts, token_ids):
    expected = [
        (
            doc_id,
            start,
            len(piece := ids[start : start + 4096]),
            checksum(piece),
            len(ids),
        )
        for doc_id, ids in zip(recorded_texts, map(token_ids, recorded_texts.values()))
        for start in range(0, len(ids), 4096)
    ]
    assert_rows(
        queries.packed_pieces(spark, recorded_dir).drop("sequence_id", "offset"),
        expected,
    )


def test_language_model_scores(spark, recorded_dir, recorded_texts):
    expected = brute_force.unigram_scores(
        recorded_texts.items(), lambda n: zlib.crc32(b"%d" % n) % 10 == 0
    )
    actual = sorted(queries.language_model_scores(spark, recorded_dir).collect())
    assert [row[:6] for row in actual] == [
        (*row[:5], pytest.approx(row[5])) for row in expected
    ]
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_quality_verdicts_agree_with_labels(spark, recorded_dir):
    keep_by_doc = {
        row.doc_id: row.keep
        for row in queries.quality_verdicts(spark, recorded_dir).collect()
    }
    labels = group_rows(table(recorded_dir, "labels"), "quality")
    assert np.mean([keep_by_doc[label.doc_id] for label in labels[1]]) > 0.98
    assert np.mean([keep_by_doc[label.doc_id] for label in labels[0]]) < 0.3


@pytest.mark.parametrize(
    ("name", "source"),
    [("unigram_token_counts", "documents"), ("url_verdicts", "pages")],
)
def test_cli_writes_one_row_per_input_row(spark, recorded_dir, tmp_path, name, source):
    main([name, recorded_dir, str(tmp_path / "result.parquet")], spark)
    assert len(table(tmp_path, "result")) == len(table(recorded_dir, source))


def test_pipeline_applies_all_stages(spark, tmp_path, token_ids):
    clean_texts = {n: generate_text(n, 200) for n in range(300)}
    # The low-quality text, the credential and the benchmark item are synthetic.
    dirty_texts = {
        1_000: "### ".join(clean_texts[0].split()),
        1_001: None,
        1_002: clean_texts[1],
        1_003: replace_words(clean_texts[2], 0, 2),
        1_004: f"{generate_text('before', 150)} {generate_text('item', 20)}",
        1_005: f"{generate_text('leak', 200)} password={'p' * 16}",
    }
    docs_df = documents(spark, [*clean_texts.items(), *dirty_texts.items()]).withColumn(
        "n_chars", length("text")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.range(250).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, generate_text("item", 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    pieces = collect_records(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    )
    expected = clean_texts | {1_005: f"{generate_text('leak', 200)} [REDACTED]"}
    actual = sorted(
        (piece.doc_id, np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist())
        for piece in pieces
    )
    assert actual == [(doc_id, token_ids(text)) for doc_id, text in expected.items()]

    mtimes_before = get_file_mtimes(tmp_path)
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "stages")
    ).count() == len(pieces)
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, recorded_dir, tmp_path, name, apply
):
    docs_df, rows = make_messy_documents(spark, [])
    apply(spark, docs_df, recorded_dir).write.parquet(str(tmp_path / name))
    result_df = spark.read.parquet(str(tmp_path / name))
    dropped_ids = {"quality_classifier": {-7, 900, 901}, "jaccard_join": {903}}.get(
        name, set()
    )
    assert {row.doc_id for row in result_df.collect()} == {
        doc_id for doc_id, _ in rows
    } - dropped_ids
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert apply(spark, documents(spark, []), recorded_dir).isEmpty()
