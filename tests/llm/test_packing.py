"""Tests for sequence packing: each piece placed once, no gaps, and a near-optimal sequence count."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybrief.llm import packing, queries
from daybrief.llm.packing_plan import (
    linear_groups,
    plan_packing,
    sequences_used,
    find_best_plan,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    documents,
    create_df,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def count_valid_sequences(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Validate (sequence_id, offset, length) placements and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def count_planned_sequences(
    histogram: np.ndarray, small_length: int, groups: int
) -> int:
    return sequences_used(plan_packing(histogram, small_length, groups))


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 60)),
    st.integers(0, 20),
    st.integers(1, 9),
)
@settings(max_examples=300)
def test_plan_places_each_piece_exactly_once(counts, small_length, groups):
    histogram = np.array([counts.get(length, 0) for length in range(41)])
    placements, ranks = [], []
    for entry in plan_packing(histogram, small_length, groups):
        for i in range(entry.pieces):
            sequence_index, slot = divmod(i, entry.per_sequence)
            offset = entry.offset + slot * entry.length
            placements.append(
                (entry.first_sequence + sequence_index, offset, entry.length)
            )
            ranks.append((entry.length, entry.first_rank + i))
    assert count_valid_sequences(placements, 40) == count_planned_sequences(
        histogram, small_length, groups
    )
    assert sorted(ranks) == sorted(
        (length, n) for length in counts for n in range(counts[length])
    )


def test_groups_have_equal_cardinality_and_round_up():
    groups = linear_groups(np.array([0, 0, 3, 1, 4, 0, 1]), 3)
    assert groups == {6: {6: 1, 4: 2}, 4: {4: 2, 3: 1}, 2: {2: 3}}


def test_configuration_packing_outperforms_best_fit_on_its_worst_case():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert count_planned_sequences(histogram, small_length=20, groups=5) == 900
    assert count_planned_sequences(histogram, small_length=100, groups=5) == 1100


def test_small_piece_threshold_adapts_to_length_distribution():
    adversarial_histogram = np.zeros(2049, np.int64)
    adversarial_histogram[[820, 614]] = 600, 1200
    assert count_planned_sequences(adversarial_histogram, 819, 256) == 700
    assert sequences_used(find_best_plan(adversarial_histogram, (819, 512), 256)) == 600

    lengths = np.random.default_rng(1).lognormal(6, 1, 10_000).astype(int) % 2048 + 1
    lognormal_histogram = np.bincount(lengths, minlength=2049)
    num_sequences = sequences_used(find_best_plan(lognormal_histogram, (512, 819), 256))
    assert (
        num_sequences < count_planned_sequences(lognormal_histogram, 512, 256)
        and num_sequences < 1.001 * lengths.sum() / 2048
    )


def test_plan_for_billions_of_pieces_is_within_one_percent_of_lower_bound():
    lengths = np.arange(2049)
    histogram = (1e8 * lengths / 400 * np.exp(-lengths / 400)).astype(np.int64)
    assert (
        count_planned_sequences(histogram, 512, 256)
        < 1.01 * (histogram @ lengths) / 2048
    )


def test_document_tokens_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 7 * seed) for seed in range(60))]
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, texts), get_tokenizer_path(), 512
    )
    packed_df = packing.pack_pieces(pieces_df, 512)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(tokens_by_doc[row.doc_id]) == 512 * row.piece
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert list(tokens_by_doc.values()) == expected
    assert len(sequences) <= math.ceil(sum(map(len, expected)) / 512) + 2


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 30, id % 100 + 1) AS length"
    )
    packed_rows = collect_sorted_rows(packing.pack_pieces(pieces_df, 100))
    assert packed_rows == collect_sorted_rows(
        packing.pack_pieces(pieces_df.repartition(3), 100)
    )
    num_sequences = count_valid_sequences(
        [(row[3], row[4], row[2]) for row in packed_rows], 100
    )
    # The uniformly distributed lengths pair up into 1,010 full sequences; the remaining
    # length-30 pieces pack three per sequence.
    assert (len(packed_rows), num_sequences) == (3000, 1010 + 334)


def test_handles_edge_cases_invalid_lengths_and_empty_input(spark):
    pieces_df = with_conflicting_columns(
        packing.tokenize_into_pieces(
            create_edge_case_documents(spark), get_tokenizer_path()
        )
    )
    packed_rows = packing.pack_pieces(pieces_df).collect()
    assert Counter(row.doc_id for row in packed_rows) == {1: 2, 2: 1, 3: 1, None: 1}
    assert (
        count_valid_sequences(
            [(r.sequence_id, r.offset, r.length) for r in packed_rows], 2048
        )
        == 1
    )
    rows = [(1, 0, 0), (2, 0, 11), (3, 0, None)]
    invalid_df = create_df(spark, rows, "doc_id int, piece int, length int")
    assert [
        row[3:] for row in collect_sorted_rows(packing.pack_pieces(invalid_df, 10))
    ] == [(None, None)] * 3
    assert packing.pack_pieces(
        packing.tokenize_into_pieces(documents(spark, []), get_tokenizer_path())
    ).isEmpty()


def brute_force_min_sequences(
    lengths: list[int], capacity: int, sequence_lengths: tuple[int, ...] = ()
) -> int:
    """Return the minimum sequence count by trying every piece in every sequence."""
    if not lengths:
        return len(sequence_lengths)
    first, *rest = lengths
    next_states = {
        tuple(sorted((*sequence_lengths[:i], used + first, *sequence_lengths[i + 1 :])))
        for i, used in enumerate((*sequence_lengths, 0))
        if used + first <= capacity
    }
    return min(
        brute_force_min_sequences(rest, capacity, state) for state in next_states
    )


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_small_plan_is_within_one_sequence_of_optimal(lengths):
    num_sequences = sequences_used(
        find_best_plan(np.bincount(lengths, minlength=41), (10, 13, 16), 256)
    )
    assert 0 <= num_sequences - brute_force_min_sequences(lengths, 40) <= 1


def test_manifest_contains_checksum_for_each_piece(spark):
    text = generate_text(1, 1500)
    token_ids = [
        *Tokenizer.from_file(get_tokenizer_path())
        .encode(text, add_special_tokens=False)
        .ids,
        0,
    ]
    expected = [
        zlib.crc32(np.array(token_ids[i : i + 2048], "<u4"))
        for i in range(0, len(token_ids), 2048)
    ]
    manifest_df = queries.packing_manifest(documents(spark, [text])).select(
        "piece", "ids_crc32"
    )
    assert len(expected) > 1 and collect_sorted_rows(manifest_df) == list(
        enumerate(expected)
    )
