"""Brute-force Python reference implementations that give the operators' exact results."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def hash_bucket(doc_id, n_buckets: int):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_buckets


def ascii_lower(text) -> str:
    return (text or "").encode().lower().decode()


def words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, size: int) -> list[tuple]:
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def contamination(documents, benchmark):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_window = defaultdict(set)
    for item in benchmark:
        if tokens := tokenize(item["text"]):
            for window in sliding_windows(tokens, min(13, len(tokens))):
                item_ids_by_window[window].add(item["item_id"])
    window_sizes = set(map(len, item_ids_by_window))
    for doc in documents:
        tokens = tokenize(doc["text"])
        hit_positions = set()
        item_ids = set()
        for size in window_sizes:
            for start, window in enumerate(sliding_windows(tokens, size)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_window[window] - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))))
        yield doc["doc_id"], len(tokens), len(hit_positions), len(
            item_ids
        ), digest, 0 < len(tokens) <= 20 * len(hit_positions)


def compute_quality_metrics(text) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = sliding_windows(tokens, 5)
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def find_rule_based_pii_spans(text) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


class NgramModel:
    """Dictionary-backed n-gram model with interpolated absolute discounting."""

    def __init__(self, texts, order: int = 3):
        self.order = order
        self.counts = Counter()
        self.totals = Counter()
        self.followers = Counter()
        for text in texts:
            for history in self._histories(text):
                self.counts.update(history[start:] for start in range(len(history)))
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1

    def _histories(self, text) -> list[tuple]:
        tokens = ("", *words(ascii_lower(text)), "")
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def scores(self, text, discounts, quantise=float) -> tuple[int, int, float, float]:
        histories = self._histories(text)
        base_score = 0.0
        score = 0.0
        for history in histories:
            prob = (self.counts[history[-1:]] + 1) / (
                self.totals[()] + self.followers[()] + 1
            )
            base_score += math.log10(prob)
            for length, discount in zip(range(2, len(history) + 1), discounts):
                ngram = history[-length:]
                if context_count := self.totals[ngram[:-1]]:
                    prob *= quantise(
                        discount * self.followers[ngram[:-1]] / context_count
                    )
                    if ngram in self.counts:
                        prob += quantise(
                            (self.counts[ngram] - discount) / context_count
                        )
            score += math.log10(prob)
        return (
            len(histories),
            sum(history[-1:] in self.counts for history in histories),
            base_score,
            score,
        )


def shingle_set(text, size: int) -> frozenset:
    tokens = words(ascii_lower(text))
    return frozenset(sliding_windows(tokens, min(size, len(tokens))) if tokens else ())


def components(n_nodes: int, edges) -> list[int]:
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def cluster_by_similarity(
    texts, shingle_size: int, similarity_percent: int
) -> list[int]:
    """Cluster by all-pairs Jaccard similarity; return the lowest index in each text's cluster."""
    shingle_sets = [set(map(hash, shingle_set(text, shingle_size))) for text in texts]

    def is_similar(a, b):
        if not a or 100 * min(len(a), len(b)) < similarity_percent * max(
            len(a), len(b)
        ):
            return False
        return 100 * (n_shared := len(a & b)) >= similarity_percent * (
            len(a) + len(b) - n_shared
        )

    pairs = combinations(range(len(shingle_sets)), 2)
    return components(
        len(shingle_sets),
        ((a, b) for a, b in pairs if is_similar(shingle_sets[a], shingle_sets[b])),
    )


def compute_mixture_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets, remaining_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped := [
                source for source in weights if allocations[source] > 2 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def remove_repeated_spans(texts, window_size: int):
    """Yield the size in bytes, removed byte ranges and remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]

    def hash_windows(content):
        return (
            hash(content[i : i + window_size])
            for i in range(len(content) - window_size + 1)
        )

    counts = Counter(
        window_hash
        for content in encoded_texts
        for window_hash in hash_windows(content)
    )
    for content in encoded_texts:
        removal_mask = bytearray(len(content))
        for start, window_hash in enumerate(hash_windows(content)):
            if counts[window_hash] > 1:
                removal_mask[start : start + window_size] = b"\1" * window_size
        remaining = b"".join(
            content[slice(*run.span())] for run in re.finditer(b"\0+", removal_mask)
        )
        yield len(content), [
            run.span() for run in re.finditer(b"\1+", removal_mask)
        ], remaining
