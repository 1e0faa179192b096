"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last returns the retained documents with their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from masthead.llm.decontamination import drop_contaminated
from masthead.llm.jaccard_join import drop_near_duplicates
from masthead.llm.packing import split_documents, pack_pieces
from masthead.llm.quality import drop_low_quality
from masthead.llm.secret_scan import redact_secrets
from masthead.llm.tables import read_corpus_table, read_trusted_ids, load_word_encoder
from masthead.runtime import new_work_folder
from masthead.sources.files import Folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are much less similar to trusted text than others in the same language."""
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for the affected documents."""
    return redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 4,096-token sequence."""
    return pack_pieces(split_documents(docs, load_word_encoder(spark)))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet under ``output``.

    Each stage is committed atomically and completed stages are skipped, so rerunning with the same
    ``output`` resumes the pipeline. ``output`` defaults to a new folder in ``spark.checkpoint.dir``.
    """
    folder = Folder(spark, output or new_work_folder(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in PIPELINE_STAGES:
        if not folder.exists(stage_name):
            with folder.staging() as staging_dir:
                stage_fn(spark, docs, sf_dir).write.parquet(folder.path_of(staging_dir))
                folder.commit(staging_dir, stage_name)
        docs = spark.read.parquet(folder.path_of(stage_name))
    return docs
