"""Property-based tests comparing column functions with plain Python equivalents."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta, timezone
from email.utils import format_datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from masthead.functions import text, times
from masthead.operators.keywords import KeywordRule
from masthead.sources.landing import read_headlines, write_headlines
from tests.support import assert_rows

# Each example runs a Spark job, so use a few examples with many rows each.
spark_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)

offsets = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
aware_datetimes = st.datetimes(
    datetime(1, 1, 2), datetime(9999, 12, 30), timezones=offsets
)
whitespace_texts = st.text(text.UNICODE_WHITESPACE + "ab.é雨🔴\N{ZERO WIDTH SPACE}")


@pytest.fixture(scope="module")
def column(spark):
    return col("value")


def batches_of(strategy):
    return st.lists(strategy, min_size=40, max_size=80)


def create_values_df(spark, values):
    return spark.createDataFrame(pa.table({"value": values}))


@spark_settings
@given(values=batches_of(whitespace_texts))
def test_text_functions_match_python_and_truncation_is_idempotent(
    spark, column, values
):
    def normalize_and_truncate(value):
        return " ".join(value.split()[:2]) + "..." * (len(value.split()) > 2)

    result = create_values_df(spark, values).select(
        text.strip(column),
        text.truncate_words(text.truncate_words(column, 2), 2),
        text.truncate_words(column, 2, squeeze=True),
        text.truncate_chars(text.truncate_chars(column, 5), 5),
    )
    expected = [
        (
            v.strip(),
            normalize_and_truncate(v) if len(v.split()) > 2 else v,
            normalize_and_truncate(v),
            v[:2] + "..." if len(v) > 5 else v,
        )
        for v in values
    ]
    assert_rows(result, expected)


@spark_settings
@given(values=batches_of(aware_datetimes))
def test_parses_rfc_2822_and_iso_8601_timestamps(spark, column, values):
    formatted = [
        formatter(value)
        for value in values
        for formatter in (format_datetime, datetime.isoformat)
    ]
    parsed = create_values_df(spark, formatted).select(times.parse_publish_time(column))
    assert_rows(parsed, 2 * [(value.replace(microsecond=0),) for value in values])


@spark_settings
@given(values=batches_of(aware_datetimes.map(lambda value: value.astimezone(UTC))))
def test_timestamps_are_formatted_and_bucketed_in_utc(spark, column, values):
    transforms = (
        times.landing_time,
        times.clock_time,
        times.hour_label,
        times.utc_date,
        times.window_start,
    )
    expected = [
        (
            v.isoformat()[:19],
            f"{v:%T}",
            f"{v:%R}",
            v.date(),
            v.replace(minute=0, second=0, microsecond=0),
        )
        for v in values
    ]
    assert_rows(
        create_values_df(spark, values).select(
            [transform(column) for transform in transforms]
        ),
        expected,
    )


@spark_settings
@given(values=batches_of(st.text()))
def test_arbitrary_text_round_trips_through_landing_format(
    spark, column, tmp_path_factory, values
):
    landing = str(tmp_path_factory.mktemp("landing"))
    fields = {"poll_id": lit(0), "source": column, "title": column, "url": column}
    headlines = create_values_df(spark, values).withColumns(
        {**fields, "ts": lit(None).cast("timestamp")}
    )
    write_headlines(headlines, landing)
    assert_rows(
        read_headlines(spark, landing),
        [(0, value, value, value, None) for value in values],
    )


@pytest.mark.parametrize(
    ("rule", "title", "keywords"),
    [
        (KeywordRule(), "Mayor's north-east plan", "mayors northeast plan"),
        (KeywordRule(), "U.K. GDP up 3% in 2024", "gdp"),
        (KeywordRule(), "Café owners win £4bn", "caf owners win"),
        (KeywordRule(), "Rain, rain - and more RAIN", "rain rain rain"),
        (KeywordRule(), "Why the new bridge says no", "why bridge"),
        (KeywordRule(), "tide\N{NO-BREAK SPACE}table", "tidetable"),
        (KeywordRule(), "It's over", ""),
        (KeywordRule(min_length=2), "U.K. GDP up 3% in 2024", "uk gdp up"),
        (KeywordRule(stop_words=[]), "It's over", "its over"),
    ],
)
def test_extracts_keywords_from_title(spark, column, rule, title, keywords):
    assert_rows(
        create_values_df(spark, [title]).select(rule.keywords(column)),
        [(keywords.split(),)],
    )
