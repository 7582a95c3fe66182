"""Tests that the context-mixing model is normalized and learns, and that unigram scores are exact."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybrief.llm import context_mixing, lookup, queries
from daybrief.llm.arrays import sigmoid
from daybrief.llm.context_mixing import (
    BYTES_PER_UPDATE,
    CONFIDENCE_LEVELS,
    MAX_TEXT_STEP,
    SMOOTHING,
    TEXT_RATE,
    WINDOW,
    Mixer,
    code_lengths,
)
from daybrief.llm.language_model import fit_language_model, score_documents
from daybrief.llm.texts import Texts
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows

TRAINING_TEXTS = [generate_text(seed, 300) for seed in range(80)]
HELD_OUT_TEXTS = [generate_text(seed, 300) for seed in range(100, 110)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_TEXTS))


def bits(model, texts: list[str], mixer: Mixer | None = None) -> np.ndarray:
    context_counts = model.context_counts.shared.value
    return code_lengths(Texts.of(pa.array(texts)), context_counts, mixer or model.mixer)


@pytest.mark.parametrize("context", [b"kalo ", b"zzzzz", b"\xff" * 5])
def test_next_byte_probabilities_sum_to_one(model, context):
    windows = (int.from_bytes(context[: WINDOW - 1]) << 8) + np.arange(256)
    features = context_mixing._mixer_inputs(
        windows, model.context_counts.shared.value, model.mixer
    )
    logits = features @ [0.7, 1.2, 0.1]
    assert sigmoid(logits).prod(axis=1).sum() == pytest.approx(1, abs=1e-4)


def test_trained_mixer_compresses_held_out_text_better_than_baselines(model):
    trained_bits, untrained_bits = (
        bits(model, HELD_OUT_TEXTS, mixer).sum() for mixer in (None, Mixer.untrained())
    )
    assert (
        trained_bits
        < untrained_bits
        < 8 * len(zlib.compress("".join(HELD_OUT_TEXTS).encode(), 9))
    )
    assert trained_bits < bits(model, [text[::-1] for text in HELD_OUT_TEXTS]).sum() / 2


def test_mixer_adapts_within_but_not_across_texts(model):
    out_of_domain_text = generate_text(7, 2000)[::-1]
    single_bits, doubled_bits = bits(
        model, [out_of_domain_text, out_of_domain_text * 2]
    )
    assert doubled_bits - single_bits < single_bits
    assert bits(model, [out_of_domain_text, *HELD_OUT_TEXTS])[1:] == pytest.approx(
        bits(model, HELD_OUT_TEXTS), rel=1e-5
    )


def test_scores_edge_case_and_long_texts(spark, model):
    actual = collect_sorted_rows(
        score_documents(documents(spark, EDGE_CASE_TEXTS), model)
    )
    for row, expected in zip(
        actual,
        plain.compute_unigram_scores(TRAINING_TEXTS, EDGE_CASE_TEXTS),
        strict=True,
    ):
        assert row[1:4] == pytest.approx(expected, rel=1e-12)
        assert -math.inf < row[4] < 0 < row[5]


def test_distributed_lookup_matches_broadcast_scores(spark, model, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ENTRIES", 10)
    monkeypatch.setattr(lookup, "BLOCK_BYTES", 5000)
    distributed_model = fit_language_model(
        documents(spark, TRAINING_TEXTS).repartition(3)
    )
    assert (
        distributed_model.word_counts.shared
        is distributed_model.context_counts.shared
        is None
    )
    df = documents(spark, [*HELD_OUT_TEXTS, None, "???"])
    actual, expected = (
        collect_sorted_rows(score_documents(df, lm))
        for lm in (distributed_model, model)
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-5)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    edge_case_df = create_edge_case_documents(spark)
    actual = collect_sorted_rows(
        score_documents(edge_case_df, fit_language_model(edge_case_df))
    )
    duplicate_rows = [(doc_id, 121, 121) for doc_id in (1, 1, 2)]
    assert [row[:3] for row in actual] == [*duplicate_rows, (3, 1, 1), (None, 121, 121)]
    assert actual[0][3:] == pytest.approx(actual[2][3:])
    assert score_documents(documents(spark, []), model).count() == 0
    untrained_scores_df = score_documents(
        documents(spark, ["ab"]), fit_language_model(documents(spark, []))
    )
    assert collect_sorted_rows(untrained_scores_df)[0][1:] == pytest.approx(
        (2, 0, 0, -24 * math.log10(2), 8), abs=1e-3
    )


def test_sample_corpus_scoring_excludes_held_out_split_from_training(
    spark, small_tables
):
    table = (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in table["doc_id"]]
    training_texts = [
        text for text, is_held_out in zip(table["text"], held_out) if not is_held_out
    ]
    actual = (
        queries.language_model_scores(spark, small_tables)
        .toPandas()
        .sort_values("doc_id")
    )
    assert actual.held_out.tolist() == held_out
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    expected = np.array(plain.compute_unigram_scores(training_texts, table["text"]))
    assert actual[["n_tokens", "n_known", "base_score"]].to_numpy() == pytest.approx(
        expected
    )
    assert actual.bits_per_byte[actual.held_out].median() < 2.6


def compute_mixer_inputs(
    mixer: Mixer, next_byte_counts: list[Counter], byte: int, bit: int
) -> np.ndarray:
    """Compute the final mixer's inputs from the next-byte counts for each context order."""
    inputs, gate = [], 0
    for order, counts in enumerate(next_byte_counts):
        matches, mismatches = (
            sum(
                count
                for next_byte, count in counts.items()
                if (next_byte ^ byte) >> 7 - bit == bit_diff
            )
            for bit_diff in (0, 1)
        )
        inputs.append(math.log((matches + SMOOTHING) / (mismatches + SMOOTHING)))
        if matches + mismatches:
            confidence = min(
                int(math.log(1.5 * (matches + mismatches))), CONFIDENCE_LEVELS - 1
            )
            gate = ((order + 1) * CONFIDENCE_LEVELS + confidence) * 2 + (
                matches * mismatches == 0
            )
    mixed_logit = mixer.weights[gate] @ inputs
    sign = 1 if byte >> 7 - bit & 1 else -1
    knots = mixer.corrections.reshape(8, -1)[bit]
    correction = sign * np.interp(
        sign * mixed_logit + len(knots) // 2, range(len(knots)), knots
    )
    return np.array([mixed_logit, correction, inputs[1]])


def test_score_matches_bit_by_bit_reference(spark, model):
    def pair_bytes_with_contexts(text: str) -> list[tuple[int, list[bytes]]]:
        data = b"\xff" * WINDOW + text.encode() + b"\xff"
        positions = range(WINDOW, len(data))
        return [
            (data[i], [data[i - order : i] for order in range(WINDOW)])
            for i in positions
        ]

    next_byte_counts = defaultdict(Counter)
    for byte, contexts in (
        pair for text in TRAINING_TEXTS for pair in pair_bytes_with_contexts(text)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    text = f"{generate_text(200, 80)} ünseen {generate_text(201, 40)[::-1]}"
    expected_score = 0.0
    weights = np.array([1.0, 1.0, 0.0])
    gradient = 0
    for num_bytes, (byte, contexts) in enumerate(
        pair_bytes_with_contexts(text), start=1
    ):
        for bit in range(8):
            features = compute_mixer_inputs(
                model.mixer, [next_byte_counts[c] for c in contexts], byte, bit
            )
            probability = sigmoid(features @ weights)
            expected_score += math.log10(probability)
            gradient += (1 - probability) * features
        if num_bytes % BYTES_PER_UPDATE == 0:
            weights += np.clip(TEXT_RATE * gradient, -MAX_TEXT_STEP, MAX_TEXT_STEP)
            gradient = 0
    actual = score_documents(documents(spark, [text]), model).first()
    assert actual.score == pytest.approx(expected_score, rel=1e-4)
