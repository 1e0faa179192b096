"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from masthead.llm.kneser_ney import POSSIBLE_WORDS, estimate_discounts


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").encode().lower().decode())


def alphanumeric_words(text):
    return words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def window_starts(items, width):
    return range(max(len(items) - width + 1, min(len(items), 1)))


def find_secret_spans(text, rules):
    return sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.value_group]) >= rule.min_value_length
    )


def top_k(queries, corpus, k):
    """Yield the top-k (query_id, rank, vec_id, score) rows per query. Inputs are ``{id: {term: weight}}``."""
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(weight * vector.get(term, 0) for term, weight in query.items())
            for vec_id, vector in corpus.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def find_contamination(rows, items, window, slop=0):
    phrases = defaultdict(list)
    for item_id, text in items:
        item_words = alphanumeric_words(text)
        for start in window_starts(item_words, window):
            phrases[item_words[start]].append(
                (item_id, item_words[start : start + window])
            )
    for doc_id, text in rows:
        doc_words = alphanumeric_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for start, word in enumerate(doc_words):
            for item_id, phrase in phrases.get(word, ()):
                remaining = list(phrase)
                for end, candidate in enumerate(
                    doc_words[start : start + len(phrase) + slop], start + 1
                ):
                    remaining = remaining[candidate == remaining[0] :]
                    if not remaining:
                        matched_positions.update(range(start, end))
                        matched_item_ids.add(item_id)
                        break
        yield doc_id, len(doc_words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def jaccard_join(rows, width, threshold):
    shingles = {}
    for doc_id, text in rows:
        doc_words = words(text)
        shingles[doc_id] = {
            tuple(doc_words[start : start + width])
            for start in window_starts(doc_words, width)
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = Counter()
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update((a, b))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def unigram_scores(rows, is_held_out):
    """Yield (ID, held-out flag, token count, known token count, training token count, log10 probability)."""
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in [*words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        frequencies = [counts[token] for token in [*words(text), None]]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in frequencies
        )
        yield doc_id, is_held_out(doc_id), len(frequencies), sum(
            map(bool, frequencies)
        ), counts.total(), score


class KneserNey:
    """Recursive reference implementation of the interpolated Kneser-Ney model."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = defaultdict(Counter)
        for tokens in map(self.tokens, texts):
            for end in range(1, len(tokens)):
                self.counts[tokens[max(0, end - order + 1) : end]][tokens[end]] += 1
        self.discounts = {}
        for length in reversed(range(order)):
            level = {
                context: counts
                for context, counts in self.counts.items()
                if len(context) == length
            }
            histogram = Counter(
                count for counts in level.values() for count in counts.values()
            )
            self.discounts[length] = estimate_discounts(histogram)
            for context, counts in level.items():
                if context:
                    self.counts[context[1:]].update(counts.keys())

    @staticmethod
    def tokens(text):
        tokens = ["begin"]
        for word in words(text):
            tokens.append((word, tokens[-1][1] + 1 if tokens[-1][:1] == (word,) else 0))
        return (*tokens, "end")

    def probability(self, context, token):
        backoff_prob = (
            self.probability(context[1:], token) if context else 1 / POSSIBLE_WORDS
        )
        if not (counts := self.counts.get(context)):
            return backoff_prob
        discounts = (0, *self.discounts[len(context)])
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            counts[token]
            - discounts[min(counts[token], 3)]
            + backoff_mass * backoff_prob
        ) / counts.total()

    def perplexity(self, text):
        tokens = self.tokens(text)
        ngrams = Counter(
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        )
        log_prob = sum(
            count * math.log(self.probability(ngram[:-1], ngram[-1]))
            for ngram, count in ngrams.items()
        )
        return math.exp(-log_prob / ngrams.total())
