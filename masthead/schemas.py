"""Explicit schemas. The library never uses schema inference."""

# One record per article observed in a poll. All fields are nullable and there is no primary key.
HEADLINE = "source string, title string, url string, ts timestamp"
HEADLINE_COLUMNS = ("source", "title", "url", "ts")

FEEDS = "feed_id bigint, source string, feed_url string"
FEED_DOCS = (
    "fetch_id bigint, feed_id bigint, source string, poll_id bigint, fetched_at timestamp, "
    "body string, error string"
)
FEED_ENTRIES = (
    "feed_id bigint, source string, poll_id bigint, fetched_at timestamp, pos int, "
    "title string, link string, published string"
)
POLLED_HEADLINES = f"{HEADLINE}, poll_id bigint"
LANDED_LINES = "poll_id bigint, line string"
STOP_WORDS = "word string, list_name string"

SNAPSHOT_SECTIONS = (
    "by_source array<struct<source string, count bigint>>, "
    "by_window array<struct<window_start string, count bigint>>, "
    "top_words array<struct<word string, count bigint>>"
)
SNAPSHOT = f"{SNAPSHOT_SECTIONS}, updated_at string"
SNAPSHOT_FILES = "snapshot_id bigint, board string, written_at timestamp, body string, request_id bigint"

KEYWORD_LISTS = "request_id bigint, requested_at timestamp, keywords array<string>"
REPLY = "status int, elapsed_ms int, body string"
PROVIDER_REPLIES = f"request_id bigint, provider string, {REPLY}"

DOCUMENTS = "doc_id bigint, text string"
