"""Brute-force, single-process reference implementations of computations that SQL cannot express."""

from __future__ import annotations

import html
import re
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from email.utils import parsedate_to_datetime
from functools import cache
from types import SimpleNamespace
from xml.dom import expatbuilder, minidom
from xml.parsers.expat import ExpatError, ParserCreate

import numpy as np

from tests.support import table


def children(element, name):
    return [
        child for child in element.childNodes if getattr(child, "tagName", None) == name
    ]


def all_text(node):
    return (
        node.data
        if isinstance(node, minidom.Text)
        else "".join(map(all_text, node.childNodes))
    )


def child_text(element, name):
    for child in children(element, name)[:1]:
        return all_text(child).strip() or None
    return None


def atom_link(entry):
    for link in children(entry, "link"):
        if not link.hasAttribute("rel") or link.getAttribute("rel") == "alternate":
            return link.getAttribute("href").strip() or None
    return None


def feed_entries(body):
    """Return (title, link, published) per entry, or None if the body is not a well-formed XML 1.0 feed."""
    try:
        root = expatbuilder.parseString(body or "", namespaces=False).documentElement
    except ExpatError:
        return None
    if root.tagName == "rss":
        items = [
            item
            for channel in children(root, "channel")
            for item in children(channel, "item")
        ]
        return [
            tuple(child_text(item, name) for name in ("title", "link", "pubDate"))
            for item in items
        ]
    if root.tagName == "feed":
        entries = children(root, "entry")
        return [
            (child_text(e, "title"), atom_link(e), child_text(e, "published"))
            for e in entries
        ]
    return None


def parse_entries_leniently(body):
    """Parse entries after repairing ampersands and HTML entities, keeping complete fields of truncated ones."""

    def repair_entity(match):
        return (
            match[0]
            if match[0].startswith("<")
            else html.escape(html.unescape(match[0]))
        )

    def start_element(name, attributes):
        path.append(name)
        text_parts.clear()
        if name in ("item", "entry"):
            entries.append({})
        elif (
            path[-2:] == ["entry", "link"]
            and attributes.get("rel", "alternate") == "alternate"
        ):
            entries[-1].setdefault("href", attributes.get("href", "").strip())

    def end_element(name):
        if path[-2:] in (["item", name], ["entry", name]):
            entries[-1].setdefault(name, "".join(text_parts).strip())
        path.pop()

    entries = []
    path = []
    text_parts = []
    parser = ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start_element, end_element
    parser.CharacterDataHandler = text_parts.append
    with suppress(ExpatError):
        parser.Parse(
            re.sub(r"(?s)<!\[CDATA\[.*?\]\]>|&(?:#?\w+;)?", repair_entity, body or ""),
            True,
        )
    return entries


def parse_lenient_time(text):
    for parse in (datetime.fromisoformat, parsedate_to_datetime):
        with suppress(ValueError):
            parsed = parse(re.sub(r"(?<=[a-z] )(?=[0-8]\d \d\d:)", "20", text or ""))
            return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
    return None


def parse_publish_time(text):
    try:
        if re.match(r"\d{4}-\d\d-\d\dT", text or ""):
            parsed = datetime.fromisoformat(text)
            return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
        if re.search(r" [A-Za-z]{3} \d{4} \d\d:", text or ""):
            parsed = parsedate_to_datetime(text)
            return parsed if parsed.tzinfo else None
    except ValueError:
        pass
    return None


@cache
def documents(data_dir, table_name="feed_docs"):
    """Return fetched documents with their failure ``stage``, parsed ``entries`` and headlines (``kept``)."""
    docs = table(data_dir, table_name)
    for doc in docs:
        parsed = feed_entries(doc.body) if doc.error is None else None
        doc.stage = (
            "fetch" if doc.error is not None else "parse" if parsed is None else None
        )
        doc.entries = parsed or []
        doc.kept = [
            SimpleNamespace(
                fetch_id=doc.fetch_id,
                poll_id=doc.poll_id,
                pos=pos,
                source=doc.source,
                title=title,
                url=link or "",
                ts=(parse_publish_time(published) or doc.fetched_at)
                .astimezone(UTC)
                .replace(microsecond=0),
            )
            for pos, (title, link, published) in enumerate(doc.entries[:20])
            if title
        ]
    return docs


def expected_ingested_headlines(data_dir):
    return [headline for doc in documents(data_dir) for headline in doc.kept]


@cache
def stop_words(data_dir, list_name):
    return {
        row.word for row in table(data_dir, "stop_words") if row.list_name == list_name
    }


@cache
def keywords(data_dir, title):
    words = re.sub(r"[^a-z \t-\r]", "", (title or "").lower()).split()
    return [
        word
        for word in words
        if len(word) > 2 and word not in stop_words(data_dir, "keyword")
    ]


def keyword_counts(data_dir, headlines):
    return Counter(word for row in headlines for word in keywords(data_dir, row.title))


def ranking(counts):
    return sorted(counts.items(), key=lambda pair: (-pair[1], pair[0] is None, pair[0]))


def assign_batch_numbers(rows):
    return {
        poll_id: index // 10
        for index, poll_id in enumerate(sorted({row.poll_id for row in rows}))
    }


def expected_closed_hour_counts(headlines, batch_by_poll=None):
    """Return streaming counts for closed hourly windows after a replay (ten polls per batch by default)."""
    batch_by_poll = batch_by_poll or assign_batch_numbers(headlines)
    max_ts_by_batch = {}
    for row in headlines:
        max_ts_by_batch[batch_by_poll[row.poll_id]] = max(
            row.ts, max_ts_by_batch.get(batch_by_poll[row.poll_id], row.ts)
        )
    counts = Counter()
    for row in headlines:
        hour = row.ts.replace(minute=0, second=0, microsecond=0)
        closing_batches = [
            batch
            for batch, ts in max_ts_by_batch.items()
            if hour + timedelta(hours=3) <= ts
        ]
        if closing_batches and min(closing_batches) > batch_by_poll[row.poll_id] - 2:
            counts[hour] += 1
    return counts


@cache
def bucket(term):
    """Return the term's signed MurmurHash3 (x86, 32-bit, seed 42) modulo 1000."""

    def rotate_left(value, bits):
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    data, state = term.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> bits) * factor % 2**32
    return (state - 2**32 * (state >> 31)) % 1000


def tokens(title):
    parts = re.split(r"[ \t-\r]", title.lower())
    while title and parts and not parts[-1]:
        parts.pop()
    return parts


def terms(data_dir, title):
    return [
        token for token in tokens(title) if token not in stop_words(data_dir, "topic")
    ]


class DenseCorpus:
    """Dense TF-IDF matrix with one row per distinct title."""

    def __init__(self, data_dir, titles, normalize=False):
        title_counts = Counter(title for title in titles if title is not None)
        self.titles = list(title_counts)
        self.sightings = np.array(list(title_counts.values()), dtype=int)
        self.tf = self.term_counts(data_dir, self.titles)
        self.doc_freq = self.sightings @ (self.tf > 0)
        self.idf = np.log((self.sightings.sum() + 1) / (self.doc_freq + 1))
        self.vectors = self.tf * self.idf
        if normalize:
            self.vectors /= np.maximum(
                np.linalg.norm(self.vectors, axis=1, keepdims=True), 1e-300
            )

    @staticmethod
    def term_counts(data_dir, titles):
        counts = np.zeros((len(titles), 1000), dtype=np.int32)
        for row, title in enumerate(titles):
            for term in terms(data_dir, title):
                counts[row, bucket(term)] += 1
        return counts

    def means(self, assignments):
        """Return the IDs and centroids of the non-empty clusters."""
        cluster_ids = np.unique(assignments)
        weights = (cluster_ids[:, None] == assignments) * self.sightings
        return cluster_ids, weights @ self.vectors / weights.sum(axis=1, keepdims=True)


def squared_distances(vectors, centroids):
    return np.array([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids])


@cache
def repeatable_topics(data_dir):
    """Run deterministic k-means and map each title to (occurrence count, cluster ID, distance to centroid)."""
    corpus = DenseCorpus(data_dir, [row.title for row in table(data_dir, "headlines")])
    if not corpus.titles:
        return {}
    assignments = corpus.tf @ np.arange(1000) % 3
    for _ in range(20):
        cluster_ids, centroids = corpus.means(assignments)
        assignments = cluster_ids[
            squared_distances(corpus.vectors, centroids).argmin(axis=0)
        ]
    cluster_ids, centroids = corpus.means(assignments)
    distances = np.linalg.norm(
        corpus.vectors - centroids[np.searchsorted(cluster_ids, assignments)], axis=1
    )
    results = zip(
        corpus.sightings.tolist(), assignments.tolist(), distances.tolist(), strict=True
    )
    return dict(zip(corpus.titles, results, strict=True))
