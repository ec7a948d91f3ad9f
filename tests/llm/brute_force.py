"""Brute-force, single-machine reference implementations of the operators."""

import base64
import hashlib
import math
import re
import string
from collections import defaultdict
from itertools import combinations, groupby

import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def find_true_runs(mask):
    """Return the half-open ``(start, end)`` range of each maximal run of true values."""
    spans, start = [], 0
    for is_set, run in groupby(mask):
        end = start + len(list(run))
        if is_set:
            spans.append((start, end))
        start = end
    return spans


def repeats(texts, length):
    """Deduplicate substrings, returning the removed spans and remaining bytes per document ID."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                mask[start : start + length] = [True] * length
            seen.add(window)
        result[doc_id] = find_true_runs(mask), bytes(
            b for b, removed in zip(data, mask) if not removed
        )
    return result


def shingle_set(text, size):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))
    return {
        tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))
    } - {()}


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted([find_root(left), find_root(right)])
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicates(texts, shingle_size, threshold_pct=80):
    """Map each document ID to its shingle count and component ID."""
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    return {
        n: (len(shingles[n]), root) for n, root in components(shingles, edges).items()
    }


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
    )


def find_contamination(texts, benchmark_items, ngram_size=10):
    """Map each document ID to its word count, contaminated spans and matched benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        tokens = words(text)
        for start in range(max(len(tokens) - ngram_size + 1, 1) if tokens else 0):
            item_ids_by_ngram[tuple(tokens[start : start + ngram_size])].add(item_id)
    result = {}
    for doc_id, text in texts.items():
        tokens, matched_ids = words(text), set()
        match_mask = [False] * len(tokens)
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(tokens) - length + 1):
                if (
                    ngram := tuple(tokens[start : start + length])
                ) in item_ids_by_ngram:
                    match_mask[start : start + length] = [True] * length
                    matched_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = len(tokens), find_true_runs(match_mask), matched_ids - {None}
    return result


def find_phrase_matches(text, phrase, slop):
    """Return phrase start positions where each word is within ``slop`` of its expected position."""
    tokens = words(text)

    def is_within_slop(word, position):
        return word in tokens[max(position - slop, 0) : position + slop + 1]

    return [
        start
        for start, token in enumerate(tokens)
        if token == phrase[0]
        and all(is_within_slop(word, start + n) for n, word in enumerate(phrase))
    ]


def top_k_dot_products(queries, candidates, k):
    """Return ``(query_id, rank, candidate_id, score)`` for each query's top ``k`` candidates."""
    rows = []
    for query_id, query in queries.items():
        candidate_ids = (n for n in candidates if n != query_id)
        costs = sorted(
            (-sum(a * b for a, b in zip(query, candidates[n])), n)
            for n in candidate_ids
        )
        rows += [
            (query_id, rank, n, -cost) for rank, (cost, n) in enumerate(costs[:k], 1)
        ]
    return sorted(rows)


def quantise_vector(vector):
    return [math.floor(1024 * x) for x in vector]


def load_tiktoken_encoding(path):
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def dice(left, right):
    def get_bigrams(text):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return set(zip(tokens, tokens[1:]))

    return (
        2
        * len(get_bigrams(left) & get_bigrams(right))
        / (len(get_bigrams(left)) + len(get_bigrams(right)))
    )
