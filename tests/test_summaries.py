"""Tests for provider fallback and stored summaries. All providers, responses and API keys are fake."""

from __future__ import annotations

import io
import json
import time
import urllib.error
import urllib.request
from urllib.response import addinfourl

import pytest
from pyspark.sql.functions import left, lit, spark_partition_id

from masthead import schemas
from masthead.jobs.snapshots import (
    BOARD_PAYLOADS,
    PAGE,
    serve_boards,
    serve_page,
    write_snapshot,
)
from masthead.jobs.summaries import (
    LIST_SUMMARIES,
    REQUEST_SUMMARIES,
    summarize_new_lists,
    summarize_requests,
)
from masthead.operators.dashboard import count_headlines, build_dashboard_report
from masthead.operators.summaries import generate_summaries
from masthead.plans import summaries
from masthead.runtime import settings
from masthead.sources.dataset import read_table
from masthead.sources.providers import (
    PROVIDERS_SETTING,
    ChatEndpoint,
    CallLimits,
    LiveProvider,
    configured_providers,
)
from masthead.sources.store import Load
from tests.awkward_tables import START, choice_reply, hours
from tests.support import assert_rows, table


class FakeProviderFactory:
    """Creates providers that return canned responses by prompt keywords and log their calls to a file."""

    def __init__(self, path):
        self.path = path
        path.touch()

    def provider(self, name, **responses):
        path = self.path

        def send(prompt, limits):
            keywords = prompt.rpartition("Keywords: ")[2]
            with path.open("a") as log:
                log.write(
                    f"{name} {keywords} {limits.max_tokens} {limits.timeout_seconds}\n"
                )
            return responses[keywords]

        return LiveProvider(name, send)

    def calls(self):
        return sorted(
            line.removesuffix(" 200 15") for line in self.path.read_text().splitlines()
        )


@pytest.fixture
def switchboard(tmp_path):
    return FakeProviderFactory(tmp_path / "calls")


def ok(text):
    return 200, choice_reply(text)


def requests(spark, *keyword_lists, first_id=0):
    rows = [
        (n, START + hours(n), keywords)
        for n, keywords in enumerate(keyword_lists, first_id)
    ]
    return spark.createDataFrame(rows, schemas.KEYWORD_LISTS)


def test_providers_are_tried_in_order_once_each_and_failures_are_recorded(
    spark, store, switchboard
):
    providers = [
        switchboard.provider(
            "one", rain=ok(" Rain falls. "), vote=(503, ""), goal=(200, "{")
        ),
        switchboard.provider("two", vote=ok("")),
    ]
    load = Load("monday", requests(spark, ["rain"], ["vote"], ["goal"], [None], None))
    assert summarize_requests(store, load, providers)
    assert not summarize_requests(store, load, providers)

    stored_df = store.read(REQUEST_SUMMARIES)
    assert_rows(
        stored_df.select(
            "request_id", "origin", left("summary", lit(11)), "failed_calls.outcome"
        ),
        [
            (0, "one", "Rain falls.", []),
            (1, "two", "", ["http_error"]),
            (2, "fallback", "Top news th", ["bad_body", "no_answer"]),
            (3, "fallback", "No keyword ", []),
            (4, "fallback", "No keyword ", []),
        ],
    )
    assert switchboard.calls() == [
        "one goal",
        "one rain",
        "one vote",
        "two goal",
        "two vote",
    ]


def test_response_after_timeout_is_discarded(spark):
    response_body = choice_reply("too late")
    slow_provider = LiveProvider(
        "slow", lambda prompt, limits: time.sleep(0.1) or (200, response_body)
    )
    result_df = generate_summaries(
        requests(spark, ["rain"]),
        [slow_provider],
        limits=CallLimits(timeout_seconds=0.05),
    )
    assert_rows(
        result_df.select("origin", "failed_calls.outcome"),
        [("fallback", ["no_answer"])],
    )


def test_stored_keyword_list_is_not_resent_even_after_fallback(
    spark, store, switchboard
):
    provider = switchboard.provider("one", rain=ok("Rain."), goal=ok("Goal."))
    summarize_new_lists(
        store, Load("monday", requests(spark, ["rain"], ["rain"], ["vote"])), [provider]
    )
    tuesday_df = requests(spark, ["rain", None], ["vote"], ["goal"], first_id=10)
    summarize_new_lists(store, Load("tuesday", tuesday_df), [provider])
    assert_rows(
        store.read(LIST_SUMMARIES).select(
            "keyword_text", "request_id", "origin", "requests"
        ),
        [("rain", 0, "one", 3), ("vote", 2, "fallback", 2), ("goal", 12, "one", 1)],
    )
    assert switchboard.calls() == ["one goal", "one rain", "one vote"]


def test_only_served_snapshots_are_summarized(spark, store, switchboard):
    bodies = [
        json.dumps({"top_words": [{"word": word}]}) for word in ("old", "new", "cut")
    ]
    rows = [
        (n, "front", START + hours(n), body[:-1] if n == 2 else body, n)
        for n, body in enumerate(bodies)
    ]
    provider = switchboard.provider("one", new=ok("Fresh\n news"))
    serve_boards(store, spark.createDataFrame(rows, schemas.SNAPSHOT_FILES), [provider])
    assert_rows(
        store.read(BOARD_PAYLOADS).select("snapshot_id", "llm_summary"),
        [(1, "Fresh news")],
    )
    assert switchboard.calls() == ["one new"]


def test_page_and_report_each_call_provider_once_after_data_arrives(
    spark, store, switchboard
):
    providers = [switchboard.provider("one", rain=ok("Rain falls."))]
    serve_page(store, providers)
    assert_rows(store.read(PAGE), [([], [], [], "waiting...", "Waiting for data.")])

    counts = count_headlines(
        spark.createDataFrame([("wire", "Rain", "", START)], schemas.HEADLINE)
    )
    write_snapshot(store, counts)
    serve_page(store, providers)
    report_df = build_dashboard_report(counts, providers).filter("panel = 'summary'")
    for _ in range(2):
        assert_rows(store.read(PAGE).select("llm_summary"), [("Rain falls.",)])
        assert_rows(report_df.select("label"), [("Rain falls.",)])
    assert switchboard.calls() == ["one rain", "one rain"]


@pytest.mark.parametrize("status", [200, 429])
def test_chat_endpoint_posts_prompt_with_limits_and_api_key(monkeypatch, status):
    captured_request = {}

    def fake_urlopen(request, timeout):
        captured_request.update(
            json.loads(request.data),
            timeout=timeout,
            key=request.get_header("Authorization"),
        )
        if status >= 400:
            raise urllib.error.HTTPError(
                request.full_url, status, "refused", {}, io.BytesIO(b"reply")
            )
        return addinfourl(io.BytesIO(b"reply"), {}, request.full_url, status)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("CHAT_KEY", "made-up")
    endpoint = ChatEndpoint(
        "https://chat.example/v1", "small", {"Authorization": "Bearer $CHAT_KEY"}
    )
    assert endpoint("Write.", CallLimits()) == (status, "reply")
    assert captured_request == {
        "model": "small",
        "max_tokens": 200,
        "messages": [{"role": "user", "content": "Write."}],
        "timeout": 15,
        "key": "Bearer made-up",
    }


def test_live_summaries_fall_back_when_no_model_is_configured_or_reachable(
    spark, recorded_dir
):
    fallback_rows = summaries.fallback_summaries(spark, recorded_dir).collect()
    expected = [(row.request_id, "fallback", row.summary) for row in fallback_rows]
    assert configured_providers(spark) == []
    assert_rows(summaries.write_live_summaries(spark, recorded_dir), expected)

    unreachable_config = [
        {"name": "house", "url": "unknown-scheme://chat.example", "model": "small"}
    ]
    with settings(spark, {PROVIDERS_SETTING: json.dumps(unreachable_config)}):
        assert [provider.name for provider in configured_providers(spark)] == ["house"]
        assert_rows(summaries.write_live_summaries(spark, recorded_dir), expected)


def test_live_summaries_are_generated_by_the_configured_model(
    spark, recorded_dir, monkeypatch
):
    def fake_post(endpoint, prompt, limits):
        completion = f" {endpoint.model} reports on {prompt.rpartition('Keywords: ')[2].split(',')[0]}. "
        return 200, json.dumps({"output": [{"text": completion}]})

    # The library's classes are pickled by value, so this patched transport also applies on the executors.
    monkeypatch.setattr(ChatEndpoint, "__call__", fake_post)
    provider_config = {
        "name": "house",
        "url": "https://chat.example",
        "model": "small",
        "tasks": 3,
    }
    with settings(
        spark,
        {
            PROVIDERS_SETTING: json.dumps(
                [{**provider_config, "text_path": "$.output[0].text"}]
            )
        },
    ):
        assert configured_providers(spark)[0].tasks == 3
        summaries_df = summaries.write_live_summaries(spark, recorded_dir)
    request_rows = table(recorded_dir, "keyword_lists")
    keywords_by_request = {
        row.request_id: list(filter(None, row.keywords or [])) for row in request_rows
    }
    expected = [
        (n, "house", f"small reports on {words[0]}.")
        for n, words in keywords_by_request.items()
        if words
    ]
    assert_rows(summaries_df.filter("origin != 'fallback'"), expected)


def test_provider_calls_for_a_small_file_are_distributed_across_partitions(
    spark, recorded_dir
):
    provider = LiveProvider("one", lambda prompt, limits: (500, ""), tasks=5)
    summaries_df = generate_summaries(
        read_table(spark, recorded_dir, "keyword_lists"), [provider]
    )
    assert (
        len(
            {
                row[0]
                for row in summaries_df.select(spark_partition_id(), "origin").collect()
            }
        )
        == 5
    )


def test_summarize_requests_sends_custom_prompt(spark, store):
    echo_provider = LiveProvider(
        "echo", lambda prompt, limits: (200, json.dumps([prompt])), "$[0]"
    )
    load = Load(
        "monday",
        spark.createDataFrame([(1, START, ["rain", "vote"])], schemas.KEYWORD_LISTS),
    )
    summarize_requests(store, load, [echo_provider], prompt="Be 100% brief on %s.")
    assert_rows(
        store.read(REQUEST_SUMMARIES).select("summary"),
        [("Be 100% brief on rain, vote.",)],
    )
