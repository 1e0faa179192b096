"""Rank, number and join aggregated results without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from masthead.runtime import materialize

# monotonically_increasing_id stores the row number in the lower 33 bits and the partition ID above them.
_ROW_BITS = 33


def frequency_order(key_col: str) -> list[Column]:
    """Return the sort order for all rankings: ``count`` descending, then ``key_col`` by code point, nulls last."""
    return [desc("count"), asc_nulls_last(key_col)]


def top_k(counts: DataFrame, key_col: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows, overall or per ``by`` group, with a 1-based ``rank``.

    Each task emits only its local top ``k`` per group, regardless of group size.
    """
    if not by:
        top_rows = counts.orderBy(frequency_order(key_col)).limit(k)
        ranking = top_rows.agg(
            collect_by_frequency(key_col, struct(*counts.columns)).alias("ranking")
        )
        exploded = ranking.select(posexplode("ranking").alias("place", "row"))
        return exploded.select("row.*", (col("place") + 1).alias("rank"))
    rank = row_number().over(Window.partitionBy(*by).orderBy(frequency_order(key_col)))
    return counts.withColumn("rank", rank).filter(col("rank") <= k)


def collect_ordered_list(
    value: Column, *order_by: Column, where: Column | None = None
) -> Column:
    """Aggregate ``value`` into an array sorted by ``order_by`` ascending. Intended for groups of bounded size."""
    sort_keys = (key.alias(f"key{i}") for i, key in enumerate(order_by))
    item = struct(*sort_keys, value.alias("value"))
    return sort_array(collect_list(item if where is None else when(where, item)))[
        "value"
    ]


def collect_by_frequency(
    key_col: str, value: Column, where: Column | None = None
) -> Column:
    """Apply :func:`collect_ordered_list` with the sort order of :func:`frequency_order`."""
    return collect_ordered_list(
        value, -col("count"), isnull(key_col), col(key_col), where=where
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number in the given sort order.

    An unpartitioned window would move every row to a single task. Instead, rows are sorted in
    parallel and each partition's row numbers are offset by the row count of the preceding partitions.
    """
    ordered = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    local_index = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return ordered.withColumn(
        output_col, (lit(list(offsets))[partition_id] + local_index).cast("int")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, so null keys match each other."""
    right_aliases = {key: f"{key}_right" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
