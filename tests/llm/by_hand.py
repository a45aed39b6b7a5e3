"""Brute-force reference implementations of the corpus operators in plain Python."""

import base64
import functools
import itertools
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import tiktoken

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def find_repeated_spans(texts, length):
    """Map each document ID to the merged spans of repeated ``length``-byte substrings."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    substring_counts = Counter(
        d[i : i + length] for d in encoded.values() for i in range(len(d) - length + 1)
    )
    spans = {doc_id: [] for doc_id in encoded}
    for doc_id, doc_bytes in encoded.items():
        for start in range(len(doc_bytes) - length + 1):
            if substring_counts[doc_bytes[start : start + length]] > 1:
                should_merge = spans[doc_id] and spans[doc_id][-1][1] >= start
                spans[doc_id].append(
                    (spans[doc_id].pop()[0] if should_merge else start, start + length)
                )
    return spans


def outside(text, spans):
    data = (text or "").encode()
    boundaries = [0, *itertools.chain(*spans), len(data)]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def find_shared_word_spans(texts, length):
    """Map each document ID to the merged spans of ``length``-word n-grams found in other texts."""
    words = {
        doc_id: _WORD_PATTERN.findall(text or "") for doc_id, text in texts.items()
    }
    ngrams = {
        doc_id: [
            " ".join(doc_words[i : i + length])
            for i in range(len(doc_words) - length + 1)
        ]
        for doc_id, doc_words in words.items()
    }
    doc_freq = Counter(
        ngram for doc_ngrams in ngrams.values() for ngram in set(doc_ngrams)
    )
    spans = {doc_id: [] for doc_id in texts}
    for doc_id, doc_ngrams in ngrams.items():
        for start, ngram in enumerate(doc_ngrams):
            if doc_freq[ngram] > 1:
                should_merge = spans[doc_id] and spans[doc_id][-1][1] >= start
                spans[doc_id].append(
                    (spans[doc_id].pop()[0] if should_merge else start, start + length)
                )
    return spans


def secrets(text):
    findings = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, predicate)) in enumerate(_SECRET_RULES.items())
        for match in filter(predicate, re.finditer(pattern, text or ""))
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


@functools.cache
def build_reference_encoding():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    return tiktoken.Encoding(
        "whole texts",
        pat_str=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""",
        mergeable_ranks={
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        },
        special_tokens={},
    )


def compute_base_metrics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    words = _WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if _WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeat_words = len({start + offset for start in starts for offset in range(5)})
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def build_shingles(text, size):
    words = _WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def cluster_near_duplicates(texts, shingle_size):
    """Return rows of (doc ID, shingle count, minimum ID in its cluster, whether the IDs match)."""
    shingles = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index, components = defaultdict(list), {
        doc_id: {doc_id} for doc_id in texts
    }
    for doc_id, doc_shingles in shingles.items():
        for other_id, n_shared in Counter(
            d for shingle in doc_shingles for d in inverted_index[shingle]
        ).items():
            is_similar = 100 * n_shared >= 80 * (
                len(doc_shingles) + len(shingles[other_id]) - n_shared
            )
            if is_similar and other_id not in components[doc_id]:
                merged = components[doc_id] | components[other_id]
                components |= dict.fromkeys(merged, merged)
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingles[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in components.items()
    ]


def brute_force_top_k(queries, items, k, skip_own_id=False):
    rows = []
    for query_id, query_vector in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query_vector, item_vector)), item_id)
            for item_id, item_vector in items.items()
            if not (skip_own_id and item_id == query_id)
        ]
        rows += [
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows
