"""Tests for the Kneser-Ney language model and the perplexity bands derived from it."""

import random
from collections import Counter

import numpy as np
import pytest

from daybrief.llm import lookup, queries
from daybrief.llm.corpus import select_id_and_text, read
from daybrief.llm.kneser_ney import fit_kneser_ney, language_hash, probabilities
from daybrief.llm.quality_rules import evaluate_quality_rules, filter_by_quality_rules
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    documents,
    create_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_kneser_ney_probability(counts: Counter, ngram: bytes) -> float:
    """Return the interpolated modified Kneser-Ney probability of ``ngram`` from same-order counts."""
    if not ngram:
        return 1 / 256
    lower_order_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    n = Counter(counts.values())

    def discount(count: int) -> float:
        k = min(count, 3)
        estimate = (
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            if n[1] and n[k]
            else 0
        )
        return estimate if 0 < estimate < k else k / 2

    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    discounted_count = counts[ngram] - discount(counts[ngram])
    return (
        discounted_count + sum(map(discount, context_counts)) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def mixed(spark):
    """Return clean documents in two synthetic languages, plus low-quality and wrong-language ones."""
    rng = random.Random(1)
    rows = [(n, generate_text(n, 500), "xx") for n in range(60)]
    rows += [(n, generate_text(n, 500).upper(), "yy") for n in range(60, 120)]
    random_hex = " ".join(rng.randbytes(4).hex() for _ in range(500))
    random_digits = " ".join(rng.choices("1234", k=500))
    rows += [
        (200, random_hex, "xx"),
        (201, random_digits, "xx"),
        (202, generate_text(500, 150), "yy"),
    ]
    return create_df(spark, rows, "doc_id long, text string, lang string")


def test_probabilities_match_reference_and_sum_to_one(spark):
    texts = [generate_text(seed, 25) for seed in range(4)] + [""]
    docs_df = select_id_and_text(documents(spark, texts), language_hash())
    entries = fit_kneser_ney(docs_df, 4).table.shared.value
    padded = [b"\xff" * 3 + text.encode() + b"\xff" for text in texts]
    counts = Counter(data[i : i + 4] for data in padded for i in range(len(data) - 3))
    for context in (b"sha", b"n k", b"zza", b"zzz", b"\xff" * 3):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        actual = probabilities(docs_df.first().language, 4, ngrams, entries)
        expected = [
            reference_kneser_ney_probability(counts, context + bytes([next_byte]))
            for next_byte in range(256)
        ]
        assert actual == pytest.approx(
            expected, rel=1e-5
        ) and actual.sum() == pytest.approx(1)


def test_rejects_perplexity_outliers_per_language_with_broadcast_or_join(
    mixed, monkeypatch
):
    evaluated_df = evaluate_quality_rules(mixed)
    rejected = {row.doc_id: row for row in evaluated_df.collect() if not row.kept}
    assert set(rejected) == {200, 201, 202}
    assert not any(row.base_failed for row in rejected.values())
    assert rejected[200].perplexity > rejected[200].upper_band
    assert rejected[201].perplexity < rejected[201].lower_band
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ENTRIES", 10)
    monkeypatch.setattr(lookup, "BLOCK_BYTES", 100_000)
    assert_same_rows(
        collect_sorted_rows(evaluate_quality_rules(mixed)),
        collect_sorted_rows(evaluated_df),
    )


def test_counts_and_base_rules_on_edge_cases_and_boundary_values(spark):
    repeated_phrase = generate_text(1, 15)
    boundary_texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        *(
            f"{repeated_phrase} {generate_text(3, n)} {repeated_phrase}"
            for n in (69, 70)
        ),
    ]
    actual = collect_sorted_rows(
        evaluate_quality_rules(documents(spark, boundary_texts + EDGE_CASE_TEXTS))
    )
    assert [row[1:6] for row in actual] == list(
        map(plain.text_counts, boundary_texts + EDGE_CASE_TEXTS)
    )
    assert [row[6] for row in actual[:4]] == [True, False, True, False]
    assert all(row[7] is False for row in actual if row[6])


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = create_edge_case_documents(spark)
    assert collect_sorted_rows(
        filter_by_quality_rules(edge_case_df)
    ) == collect_sorted_rows(edge_case_df.where("text IS NOT NULL"))
    assert evaluate_quality_rules(documents(spark, [])).count() == 0


def test_clean_sample_documents_are_kept(spark, medium_tables):
    evaluated_df = queries.quality_verdicts(spark, medium_tables).where(
        "NOT base_failed"
    )
    labelled_pdf = evaluated_df.join(
        read(spark, medium_tables, "labels"), "doc_id"
    ).toPandas()
    retention_rates = labelled_pdf.groupby("quality").kept.mean()
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.7
