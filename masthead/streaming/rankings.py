"""All-time top keywords of a stream: an exact ranking history, or estimates with bounded state."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from masthead.operators.groups import frequency_order
from masthead.operators.keywords import DEFAULT_RULE, TOP_WORDS_LIMIT, KeywordRule
from masthead.operators.sketches import (
    VOCABULARY_SHARDS,
    sketch_frequent_words,
    rank_frequent_words,
)
from masthead.sources.store import Store, Table, batch_load_id
from masthead.streaming.runner import (
    CONTINUOUS,
    StreamOptions,
    publish_table,
    start_stream,
)

KEYWORD_HISTORY = Table(
    "keyword_history", "last_poll_id bigint, rank int, word string, count bigint"
)
KEYWORD_ESTIMATES = Table("keyword_estimates", "rank int, word string, estimate bigint")


def start_keyword_history(
    stream: DataFrame,
    store: Store,
    rule: KeywordRule = DEFAULT_RULE,
    options: StreamOptions = CONTINUOUS,
    k: int = TOP_WORDS_LIMIT,
) -> StreamingQuery:
    """Append the exact cumulative top ``k`` keywords to ``keyword_history`` after each batch.

    Counts never decrease, so there are at most ``2 * k`` candidates: the previous top ``k`` and the
    top ``k`` of the words updated by this batch. The rest of the vocabulary is never read.
    """
    # Also count every row under a null word, so that a poll without keywords is still reported.
    words = rule.explode(stream.select("poll_id", "title"))
    totals = (
        words.unionByName(stream.select("poll_id"), allowMissingColumns=True)
        .groupBy("word")
        .agg(count("*").alias("count"), F.max("poll_id").alias("poll_id"))
    )

    def append_ranking(updated_counts: DataFrame, batch_id: int) -> None:
        top_rows = updated_counts.orderBy(
            isnotnull("word"), *frequency_order("word")
        ).take(k + 1)
        if not top_rows or store.has_load(KEYWORD_HISTORY, batch_load_id(batch_id)):
            return
        total_row, *updated_top_k = top_rows
        previous_top_k = store.read_last_load(KEYWORD_HISTORY).collect()
        candidates = {
            row.word: row["count"] for row in (*previous_top_k, *updated_top_k)
        }
        words = sorted(candidates, key=lambda word: (-candidates[word], word))[:k]
        ranking = [
            {
                "last_poll_id": total_row.poll_id,
                "rank": rank,
                "word": word,
                "count": candidates[word],
            }
            for rank, word in enumerate(words, start=1)
        ]
        if ranking:
            ranking_df = store.spark.createDataFrame(pa.Table.from_pylist(ranking))
            store.add(KEYWORD_HISTORY, ranking_df.coalesce(1), batch_load_id(batch_id))

    return start_stream(
        totals, store, KEYWORD_HISTORY.name, append_ranking, "update", options
    )


def start_keyword_estimates(
    stream: DataFrame,
    store: Store,
    rule: KeywordRule = DEFAULT_RULE,
    options: StreamOptions = CONTINUOUS,
    k: int = TOP_WORDS_LIMIT,
    shards: int = VOCABULARY_SHARDS,
) -> StreamingQuery:
    """Overwrite ``keyword_estimates`` with the approximate top ``k`` keywords after each batch.

    State is one sketch per shard, so up to ``shards`` tasks can merge sketches in parallel.
    """
    sketches = sketch_frequent_words(stream, rule, k, shards=shards)
    rank_words = partial(rank_frequent_words, k=k)
    return publish_table(
        sketches, store, KEYWORD_ESTIMATES, "complete", options, rank_words
    )
