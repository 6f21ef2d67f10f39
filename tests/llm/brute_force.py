"""Brute-force reference implementations of the text operators."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    return set(
        get_ngrams(
            re.findall(
                r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
            ),
            width,
        )
    )


def get_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def find_near_duplicate_groups(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> list[tuple[int, int, int]]:
    """Return (doc ID, shingle count, smallest ID in its connected component) using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        smaller, larger = sorted(
            (shingle_sets[left_id], shingle_sets[right_id]), key=len
        )
        if (
            components[left_id] is not components[right_id]
            and smaller
            and 100 * len(smaller) >= percent * len(larger)
        ):
            n_shared = len(smaller & larger)
            if 100 * n_shared >= percent * (len(smaller) + len(larger) - n_shared):
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id])) for doc_id in texts
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def find_benchmark_matches(
    texts: list[str | None], items: list[tuple], window: int = 10
) -> list[tuple[int, set[int], set]]:
    """Return the word count, matched word positions and matching benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in get_ngrams(plain_words(text), window):
            item_ids_by_ngram[ngram].add(item_id)
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for words in map(plain_words, texts):
        matched_positions, matched_item_ids = set(), set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if (ngram := tuple(words[start : start + width])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results.append((len(words), matched_positions, matched_item_ids - {None}))
    return results
