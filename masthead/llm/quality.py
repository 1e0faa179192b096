"""Quality filtering by perplexity under an n-gram model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    log10,
    log2,
    percentile,
    sqrt,
    try_divide,
    xxhash64,
)

from masthead.llm.frames import (
    hash_bucket,
    stage_lookup_table,
    stage,
    select_texts,
    exclude_documents,
)
from masthead.llm.kneser_ney import compute_perplexities, train_kneser_ney

# One band for each power of two that a 64-bit token count can reach.
_LENGTH_BANDS = 64


@dataclass(frozen=True)
class QualityRule:
    """Settings for training the model and calibrating each language's perplexity threshold.

    The model is trained on half of the trusted documents, capped at ``max_training_documents`` and sampled
    by a hash of their ids. The other trusted documents are held out to measure the perplexity of good text.
    A language's threshold is ``margin`` times the ``quantile`` of its deduplicated held-out documents.
    Small samples underestimate a high quantile, so a threshold based on ``m`` documents is raised by
    ``widening / (m - 1)`` in log10 space. A single document gives no estimate of spread, and no threshold.

    A few rare words can give a good short text a high perplexity, so the threshold for ``n`` tokens is raised
    by ``spread / sqrt(n)`` in log10 space, with the spread measured on trusted documents of similar length.
    To stabilize rare lengths, it is smoothed toward the overall spread, which has weight ``prior_documents``.
    This allowance is subtracted before computing a language's quantile to avoid counting it twice.
    """

    order: int = 3
    max_training_documents: int = 2_000
    quantile: float = 0.99
    margin: float = 1.5
    widening: float = 4.0
    prior_documents: int = 10


def classify_quality(
    docs: DataFrame, trusted: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``max_perplexity``, ``keep`` and ``calibrated``.

    ``trusted`` lists the ``doc_id`` of documents known to be good. A document is kept if it has words and
    its perplexity is at or below the threshold. A language with too little trusted text gets an infinite
    threshold, and ``calibrated`` is false. A null or missing ``lang`` is treated as a separate language.
    Every row is classified, and duplicate rows get the same result.
    """
    trusted_ids = stage(
        docs.select("doc_id")
        .join(trusted.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    training_pool = trusted_ids.filter(hash_bucket("doc_id", 2) == 0)
    training_ids = stage_lookup_table(
        training_pool.orderBy(xxhash64("doc_id"), "doc_id").limit(
            rule.max_training_documents
        )
    )
    model = train_kneser_ney(
        stage(select_texts(docs).join(training_ids, "doc_id", "left_semi")), rule.order
    )
    scored = stage(compute_perplexities(docs, model))

    held_out = scored.join(trusted_ids, "doc_id", "left_semi").join(
        training_ids, "doc_id", "left_anti"
    )
    # Round before deduplicating: floating-point summation order changes the last digits of duplicates' scores.
    log_perplexity = F.round(log10("perplexity"), 9).alias("surprise")
    samples = stage(
        held_out.filter("n_tokens > 1")
        .select("lang", "n_tokens", log_perplexity)
        .distinct()
    )
    allowance = _length_allowance(samples, rule)

    quantile = _quantile(col("surprise") - allowance, rule.quantile)
    adjusted_quantile = quantile + try_divide(lit(rule.widening), F.count("*") - 1)
    with_thresholds = _with_language_aggregate(
        scored, samples, adjusted_quantile.alias("limit")
    )
    max_perplexity = coalesce(
        rule.margin * F.pow(lit(10), col("limit") + allowance), lit(float("inf"))
    )
    keep = (col("n_tokens") > 1) & (col("perplexity") <= max_perplexity)
    calibrated = isnotnull("limit").alias("calibrated")
    return with_thresholds.select(
        *scored.columns,
        max_perplexity.alias("max_perplexity"),
        keep.alias("keep"),
        calibrated,
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Drop documents that fail :func:`classify_quality`. If one row fails, all rows with its id are dropped."""
    return exclude_documents(
        docs, classify_quality(docs, trusted, rule).filter(~col("keep"))
    )


def _length_allowance(samples: DataFrame, rule: QualityRule) -> Column:
    """Return how far the log10 perplexity of a good text of ``n_tokens`` may exceed its language's median.

    Lengths are banded by powers of two. Each band pools its samples with those of the two adjacent bands.
    """
    band = floor(log2("n_tokens")).cast("int")
    with_median = _with_language_aggregate(
        samples, samples, _quantile(col("surprise"), 0.5).alias("median")
    )
    excess = greatest(col("surprise") - col("median"), lit(0.0)) * sqrt("n_tokens")
    # The null band aggregates over all lengths.
    bands = explode(array(band - 1, band, band + 1, lit(None))).alias("band")
    by_band = with_median.select(bands, excess.alias("excess")).groupBy("band")
    stats_rows = by_band.agg(
        F.count("*"), _quantile(col("excess"), rule.quantile)
    ).collect()
    band_stats = {band_id: (count, spread) for band_id, count, spread in stats_rows}
    _, overall_spread = band_stats.pop(None, (0, 0.0))

    def smooth_spread(count: int, spread: float) -> float:
        return (count * spread + rule.prior_documents * overall_spread) / (
            count + rule.prior_documents
        )

    spreads = [
        smooth_spread(*band_stats[n]) if n in band_stats else overall_spread
        for n in range(_LENGTH_BANDS)
    ]
    return get(lit(spreads), band) / sqrt("n_tokens")


def _quantile(values: Column, probability: float) -> Column:
    """Compute an exact quantile of rounded values. Only thousands remain distinct, which limits memory use."""
    return percentile(F.round(values, 3), probability)


def _with_language_aggregate(
    df: DataFrame, samples: DataFrame, agg_expr: Column
) -> DataFrame:
    """Join a per-language aggregate of ``samples`` onto ``df``; it is null for languages without samples."""
    lang_stats = stage_lookup_table(
        samples.groupBy(col("lang").alias("sampled_lang")).agg(agg_expr)
    )
    return df.join(
        lang_stats, col("lang").eqNullSafe(col("sampled_lang")), "left"
    ).drop("sampled_lang")
