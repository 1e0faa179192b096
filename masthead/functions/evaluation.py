"""Helpers that prevent Spark from re-evaluating expensive expressions, such as parsers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, which may reference it multiple times."""
    return transform(array(value), func)[0]


def prevent_inlining(value: Column) -> Column:
    """Return ``value`` as a new column whose expression is not inlined into downstream filters.

    Predicate pushdown through a projection copies the projected expression into the filter.
    Spark does not push such a filter through a generator, so the value is wrapped in a single-row explode.
    """
    return explode(array(value))
