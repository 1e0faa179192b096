"""Predefined queries of the form ``query(spark, data_dir)``, each applying one operator to a whole table.

Large outputs, such as token ids, are reported as checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_extract,
    sha2,
    size,
    transform,
)

from masthead.llm.decontamination import measure_contamination
from masthead.llm.frames import stage_lookup_table
from masthead.llm.jaccard_join import jaccard_join
from masthead.llm.lm_scoring import score_texts
from masthead.llm.max_score import quantize, top_k_search
from masthead.llm.packing import split_documents, pack_pieces
from masthead.llm.quality import classify_quality
from masthead.llm.secret_scan import GENERIC_RULES, find_secrets
from masthead.llm.tables import (
    PIECE_MODEL_FILE,
    read_corpus_table,
    read_outcomes,
    read_trusted_ids,
    get_tokenizer_path,
    load_word_encoder,
)
from masthead.llm.token_counts import count_tokens, read_piece_scores
from masthead.llm.token_shards import write_token_shards
from masthead.llm.url_filter import (
    UrlRule,
    compute_host_reputation,
    classify_urls,
    extract_url_path,
)
from masthead.runtime import new_work_folder

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the generic kinds."""
    secrets = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return secrets.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read each back by id and report its offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    shards = write_token_shards(
        docs, new_work_folder(spark, "tokens"), load_word_encoder(spark)
    )
    return shards.read(docs).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every fiftieth vector, by inner product after quantization."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether to keep it."""
    return classify_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_trusted_ids(spark, data_dir),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on 90% of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    return score_texts(read_corpus_table(spark, data_dir, "documents"), held_out)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = split_documents(
        read_corpus_table(spark, data_dir, "documents"), load_word_encoder(spark)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose four-word shingles have Jaccard similarity >= 0.85."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using unigram segmentation with a public 32,000-piece vocabulary."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, read_piece_scores(get_tokenizer_path(PIECE_MODEL_FILE)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to host reputation computed from page labels.

    A page takes the label of the document whose id ends its path, as in ``/en/17`` or ``/en/17.html``.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    doc_id = regexp_extract(
        extract_url_path(col("url")), r"/([0-9]+)(\.html?|/)?\z", 1
    ).try_cast("long")
    outcomes = pages.select("url", doc_id.alias("doc_id")).join(
        stage_lookup_table(read_outcomes(spark, data_dir)), "doc_id", "left"
    )
    return classify_urls(pages, compute_host_reputation(outcomes), URL_RULES)
