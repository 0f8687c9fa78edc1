"""Brute-force reference implementations of the operators."""

import re
import string
import struct
from collections import Counter
from itertools import combinations

from tests.llm.corpus import split_words

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def compute_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(windows(words, 3))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text, width=5):
    words = split_words((text or "").translate(_ASCII_LOWERCASE_MAP))
    return frozenset(windows(words, min(width, len(words)))) if words else frozenset()


def meets_jaccard_threshold(a, b, percent=80):
    intersection_size = len(a & b)
    return intersection_size > 0 and 100 * intersection_size >= percent * (
        len(a) + len(b) - intersection_size
    )


def components(rows, width=5, percent=80):
    """Group near duplicates into connected components and return `(doc_id, n_shingles, component_id)` per row."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if groups[a] is not groups[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], percent
        ):
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingle_set), component_id)
        for (doc_id, _), shingle_set, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def remove_duplicate_substrings(rows, width=13):
    """Remove n-grams that occur under a lower `doc_id` and yield `(doc_id, n_words, n_removed, kept words)` per row."""
    ranked_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for _, rank, words in ranked_docs:
        for ngram in windows(words, width):
            min_rank_by_ngram[ngram] = min(min_rank_by_ngram.get(ngram, rank), rank)
    for doc_id, rank, words in ranked_docs:
        duplicate_starts = [
            i
            for i, ngram in enumerate(windows(words, width))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def find_base_secrets(text):
    """Return `(kind, start, end)` for each detected secret, ordered by start and then kind."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    findings = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(findings, key=lambda finding: finding[1])


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(
            (capacity if best_fit is None else best_fit) - length
        )
    return len(remaining_capacities)
