"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from masthead.plans import (
    articles,
    counts,
    feeds,
    landing,
    recovery,
    sketches,
    snapshots,
    streams,
    summaries,
    topics,
)

QUERY_MODULES = (
    feeds,
    landing,
    counts,
    articles,
    snapshots,
    summaries,
    streams,
    recovery,
    sketches,
    topics,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
