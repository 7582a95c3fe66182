"""Test trie node IDs and spelling variants against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from daybrief.llm import tries
from daybrief.llm.spelling_variants import group_variants, extract_words
from daybrief.sources.scratch import Scratch
from tests.llm.plain import is_one_edit_apart
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    documents,
    create_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def generate_similar_words(count: int, alphabet: str = "aab^ÿ￮😀") -> list[str]:
    """Generate random words short enough that most are one edit away from several others."""
    rng = random.Random(count)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(count)}
    )


def create_word_occurrences(spark, counts: dict[str | None, int]):
    counts_df = create_df(spark, list(counts.items()), "word string, times long")
    return with_conflicting_columns(
        counts_df.selectExpr("word", "explode(sequence(1, times))")
    )


def brute_force_variants(counts: dict[str, int], min_ratio: int) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    preferred_forms = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if any(counts[other] >= min_ratio * counts[word] for other in candidates)
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    )


@pytest.mark.parametrize("range_size", [60, 1 << 20])
def test_node_ids_map_one_to_one_to_shared_prefixes(spark, monkeypatch, range_size):
    monkeypatch.setattr(tries, "RANGE_CODE_POINTS", range_size)
    words = generate_similar_words(200) + [
        "z" * 40 + suffix for suffix in "abcdefghijkl"
    ]
    keys_df = create_df(spark, [(word,) for word in words], "key string")
    trie_rows = collect_sorted_rows(
        tries.assign_node_ids(keys_df, Scratch(spark, "test"))
    )
    assert [key for key, _, _ in sorted(trie_rows, key=lambda row: row[1])] == sorted(
        words
    )

    prefix_counts = Counter(
        word[:length] for word in words for length in range(len(word) + 1)
    )
    for key, _, path in trie_rows:
        assert len(path) == sum(
            prefix_counts[key[:length]] > 1 for length in range(len(key) + 1)
        )
    prefix_nodes = {
        (key[:length], node_id)
        for key, _, path in trie_rows
        for length, node_id in enumerate(path)
    }
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len({node_id for _, node_id in prefix_nodes})
    )


@pytest.mark.parametrize("range_size", [500, 1 << 20])
def test_neighbors_forms_and_roots_match_brute_force(spark, monkeypatch, range_size):
    monkeypatch.setattr(tries, "RANGE_CODE_POINTS", range_size)
    rng = random.Random(3)
    counts = {
        word: 2 ** rng.choice([0, 0, 0, 1, 1, 2, 3, 4, 5])
        for word in generate_similar_words(1200)
    }
    expected = brute_force_variants(counts, 2)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert (
        collect_sorted_rows(
            group_variants(create_word_occurrences(spark, counts), 0, 1, 2)
        )
        == expected
    )


def test_thresholds_ties_and_repeated_letters(spark):
    counts = {"letter": 125, "lettter": 25, "letttter": 5, "better": 125, "setter": 25}
    counts |= {"fetter": 26, "leter": 900, "lettre": 5, "latter": 4, None: 9}
    assert collect_sorted_rows(
        group_variants(create_word_occurrences(spark, counts))
    ) == [
        ("better", None, "better", 125, 3, None),
        ("fetter", None, "fetter", 26, 3, None),
        ("letter", None, "letter", 125, 4, None),
        ("lettre", None, "lettre", 5, 0, None),
        ("lettter", "letter", "letter", 25, 2, 125),
        ("letttter", "lettter", "letter", 5, 1, 25),
        ("setter", "better", "better", 25, 3, 125),
    ]


def test_long_words_are_compared_without_truncation(spark):
    stem = "x" * 70_000
    counts = {stem: 25, stem + "x": 5, stem[1:] + "y": 5, "yy" + stem[2:]: 5}
    assert collect_sorted_rows(
        group_variants(create_word_occurrences(spark, counts))
    ) == brute_force_variants(counts, 5)


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    texts = ["Ünïcödé-HEADING short 12abcdefg3 ÉCOLES×Σabcdef", *EDGE_CASE_TEXTS[:5]]
    words = [
        word
        for _, word in collect_sorted_rows(
            extract_words(with_conflicting_columns(documents(spark, texts)))
        )
    ]
    assert words == ["abcdef", "abcdefg", "heading", "Écoles×", "Ünïcödé"]


def test_duplicate_rows_empty_input_and_invalid_ratio(spark):
    words_df = extract_words(create_edge_case_documents(spark))
    counts_by_doc = Counter(doc_id for doc_id, _ in collect_sorted_rows(words_df))
    assert (
        counts_by_doc[1] == 2 * counts_by_doc[2]
        and counts_by_doc[None]
        and not counts_by_doc[3]
    )
    counts = Counter(word for _, word in collect_sorted_rows(words_df))
    assert collect_sorted_rows(
        group_variants(words_df, min_count=1, min_ratio=3)
    ) == brute_force_variants(counts, 3)
    assert (
        collect_sorted_rows(group_variants(extract_words(documents(spark, [])))) == []
    )
    with pytest.raises(ValueError, match="above 1"):
        group_variants(words_df, min_ratio=1)
