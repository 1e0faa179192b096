"""LLM providers for summary prompts, backed by HTTP, a custom function or recorded replies."""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct, when

from masthead import schemas

PRIMARY = "primary"
SECONDARY = "secondary"
PROVIDERS_SETTING = "spark.masthead.providers"

# JSON paths to the generated text in the two common chat response formats.
CONTENT_TEXT_PATH = "$.content[0].text"
CHOICE_TEXT_PATH = "$.choices[0].message.content"

_REPLY_TYPE = pa.struct(
    [("status", pa.int32()), ("elapsed_ms", pa.int32()), ("body", pa.string())]
)


@dataclass(frozen=True)
class CallLimits:
    """Token limit and timeout for a single provider call."""

    max_tokens: int = 200
    timeout_seconds: float = 15


class Provider(Protocol):
    """Generates replies for a DataFrame of prompts. ``text_path`` is the JSON path to the response text."""

    name: str
    text_path: str

    def ask(self, requests: DataFrame, limits: CallLimits) -> DataFrame:
        """Return ``requests`` with an added ``reply`` struct of status, elapsed_ms and body.

        Rows with a null ``prompt`` are not sent and get a null reply. The reply is also null for
        requests for which the provider is not configured.
        """


@dataclass(frozen=True)
class LiveProvider:
    """Calls ``send(prompt, limits) -> (status, body)`` on the executors, up to ``tasks * threads`` at once.

    ``tasks`` defaults to Spark's default parallelism, regardless of input size. A retried task repeats
    all of its calls, so more tasks make retries cheaper. Exceptions become replies with a null status.
    """

    name: str
    send: Callable[[str, CallLimits], tuple[int, str]]
    text_path: str = CHOICE_TEXT_PATH
    threads: int = 4
    tasks: int | None = None

    def ask(self, requests: DataFrame, limits: CallLimits) -> DataFrame:
        """See :class:`Provider`."""

        @arrow_udf(schemas.REPLY)
        def send_prompts(prompts: pa.Array) -> pa.Array:
            with ThreadPoolExecutor(self.threads) as pool:
                replies = pool.map(
                    partial(self._call, limits=limits), prompts.to_pylist()
                )
                return pa.array(list(replies), _REPLY_TYPE)

        repartitioned = requests.repartition(
            self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        )
        # Mark the UDF non-deterministic so the optimizer does not duplicate the calls.
        return repartitioned.withColumn(
            "reply", send_prompts.asNondeterministic()("prompt")
        )

    def _call(self, prompt: str | None, limits: CallLimits) -> tuple | None:
        if prompt is None:
            return None
        start_time = time.monotonic()
        try:
            status, body = self.send(prompt, limits)
        except Exception as exc:
            status, body = None, f"{type(exc).__name__}: {exc}"
        return status, round(1000 * (time.monotonic() - start_time)), body


@dataclass(frozen=True)
class ChatEndpoint:
    """A ``send`` callable that posts the prompt to a chat API as a single user message.

    Header values may reference environment variables, as in ``"Bearer $MY_KEY"``. These are expanded on
    the executors, which keeps API keys out of the Spark config, query plans and logs.
    """

    url: str
    model: str
    headers: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, prompt: str, limits: CallLimits) -> tuple[int, str]:
        message = {"role": "user", "content": prompt}
        payload = {
            "model": self.model,
            "max_tokens": limits.max_tokens,
            "messages": [message],
        }
        request = urllib.request.Request(self.url, json.dumps(payload).encode())
        request.add_header("Content-Type", "application/json")
        for name, value in self.headers.items():
            request.add_unredirected_header(name, os.path.expandvars(value))
        try:
            response = urllib.request.urlopen(request, timeout=limits.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class RecordedProvider:
    """Replays this provider's recorded replies, joined to requests on ``request_id``."""

    name: str
    provider_replies: DataFrame
    text_path: str = CHOICE_TEXT_PATH

    def ask(self, requests: DataFrame, limits: CallLimits) -> DataFrame:
        """See :class:`Provider`."""
        deduplicated = deduplicate_replies(
            self.provider_replies.filter(col("provider") == self.name)
        )
        replies = deduplicated.select(
            "request_id", struct("status", "elapsed_ms", "body").alias("reply")
        )
        joined = requests.join(replies, "request_id", "left")
        return joined.withColumn("reply", when(col("prompt").isNotNull(), col("reply")))


def deduplicate_replies(provider_replies: DataFrame) -> DataFrame:
    """Deduplicate recorded replies by ``request_id`` and ``provider``."""
    return provider_replies.dropDuplicates(["request_id", "provider"])


def recorded_providers(provider_replies: DataFrame) -> list[RecordedProvider]:
    """Return the primary and secondary providers, in that order, backed by recorded replies."""
    return [
        RecordedProvider(PRIMARY, provider_replies, CONTENT_TEXT_PATH),
        RecordedProvider(SECONDARY, provider_replies, CHOICE_TEXT_PATH),
    ]


def configured_providers(spark: SparkSession) -> list[LiveProvider]:
    """Return the chat API providers configured in ``spark.masthead.providers``, in fallback order.

    The setting is a JSON array of objects with ``name``, ``url`` and ``model``, and optionally
    ``headers``, ``text_path``, ``threads`` and ``tasks``. If it is unset, there are no providers and no
    requests are sent.
    """
    return [
        LiveProvider(
            config["name"],
            ChatEndpoint(config["url"], config["model"], config.get("headers", {})),
            **{
                option: config[option]
                for option in ("text_path", "threads", "tasks")
                if option in config
            },
        )
        for config in json.loads(spark.conf.get(PROVIDERS_SETTING, "[]"))
    ]
