"""Simple, unoptimized reference implementations for testing the corpus operators."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def lowered(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def phrase_mentions(text: str | None) -> tuple:
    """Return the word count, license phrase count, first and last match positions, and labels."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    matches = {
        start: _LICENSE_PHRASES[phrase]
        for start in range(len(words))
        for size in (2, 3)
        if (phrase := " ".join(words[start : start + size])) in _LICENSE_PHRASES
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def compute_unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's token count, in-vocabulary count and add-one smoothed log10 probability."""
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(lowered(text)), None]
    )
    denominator = counts.total() + len(counts) + 1
    scores = []
    for text in texts:
        token_counts = [counts[token] for token in [*split_words(lowered(text)), None]]
        score = math.fsum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        scores.append((len(token_counts), sum(map(bool, token_counts)), score))
    return scores


def shingles(text: str | None) -> frozenset:
    words = split_words(lowered(text))
    starts = range(max(len(words) - 4, 1) if words else 0)
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def similar_pairs(
    texts: dict[int, str | None], percent: int = 80
) -> dict[tuple[int, int], float]:
    """Return the shingle Jaccard similarity of every id pair at or above the ``percent`` threshold."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    similarities = {}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if 100 * intersection_size >= percent * union_size:
            similarities[a, b] = intersection_size / union_size
    return similarities


def find_duplicate_groups(
    texts: dict[int, str | None], percent: int = 80
) -> list[tuple[int, int, int]]:
    """Return each id with its shingle count and the smallest id in its connected component."""
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for pair in similar_pairs(texts, percent):
        low, high = sorted(map(find_root, pair))
        parent[high] = low
    return [
        (doc_id, len(shingles(text)), find_root(doc_id))
        for doc_id, text in sorted(texts.items())
    ]


def quantize_valid_vectors(rows: list[tuple], labelled: bool) -> dict[int, tuple]:
    """Map each id to its label and quantized vector, skipping invalid rows."""
    valid_rows = [
        (label if labelled else 0, [math.floor(256 * x) for x in vector], vec_id)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label if labelled else 0)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return {
        vec_id: (label, vector)
        for label, vector, vec_id in sorted(valid_rows, reverse=True)
    }


def rank_by_inner_product(
    vectors: dict[int, tuple], query_id: int
) -> list[tuple[int, int]]:
    """Return the id and score of every other vector, by descending inner product with the query."""
    scores = [
        (vec_id, sum(x * y for x, y in zip(vectors[query_id][1], vector)))
        for vec_id, (_, vector) in vectors.items()
        if vec_id != query_id
    ]
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))


def is_one_edit_apart(first: str, second: str) -> bool:
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(first, second)) if a != b), None
    )
    if mismatch_index is None:
        return abs(len(first) - len(second)) == 1
    a = first[mismatch_index:]
    b = second[mismatch_index:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]
