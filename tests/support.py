"""Test helpers for reading results as Python values and comparing rows in any order."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, datetime
from operator import attrgetter
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq

from masthead.sources.dataset import TABLE_SCHEMAS


def parse_utc(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def plain(value):
    """Normalize to a hashable value: convert lists and structs to tuples and datetimes to UTC, and round floats."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return float(f"{value:.10g}") if isinstance(value, float) else value


def collect_records(df):
    """Collect a DataFrame's rows as objects with one attribute per column."""
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def table(data_dir, name):
    """Read the rows of a Parquet table without Spark."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def group_rows(rows, *key_fields):
    """Group rows by the given attributes. Missing keys map to an empty list."""
    groups = defaultdict(list)
    for row in rows:
        groups[attrgetter(*key_fields)(row)].append(row)
    return groups


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(plain, df.toArrow().to_pylist()))
    expected_counts = Counter(map(plain, expected))
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected rows: {unexpected}\nmissing rows: {missing}"


def run_sql(data_dir, statement):
    """Run a DuckDB statement against a dataset and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, for checking that none changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
