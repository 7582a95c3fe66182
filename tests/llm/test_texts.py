"""Test the vectorized text helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from daybrief.llm.arrays import sort_and_deduplicate, balanced_slices
from daybrief.llm.text_features import FEATURES, feature_matrix, text_counts
from daybrief.llm.texts import Texts
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS

_TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "#",
    "\x00",
    "abcdefgh",
    " ",
    " ",
    "\n",
    "\t",
    "a a a a a ",
]
texts_strategy = st.lists(
    st.none() | st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=40).map("".join)
)


def make_texts(texts: list) -> Texts:
    return Texts.of(pa.array(texts, pa.string()))


@given(texts_strategy)
def test_counts_match_python_reference(texts):
    assert list(zip(*text_counts(make_texts(texts)).values())) == list(
        map(plain.text_counts, texts)
    )


@given(texts_strategy)
def test_hashes_map_one_to_one_to_words(texts):
    words = [word for text in texts for word in plain.split_words(text)]
    hashes = make_texts(texts).split().hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@given(texts_strategy)
def test_shingle_set_sizes_match_python_reference(texts):
    _, offsets = sort_and_deduplicate(
        *make_texts(texts).lowered().split().grams(5, keep_short=True)
    )
    assert np.diff(offsets).tolist() == [len(plain.shingles(text)) for text in texts]


@given(texts_strategy)
def test_windows_do_not_cross_text_boundaries(texts):
    padded = [b"\xff\xff" + (text or "").encode() + b"\xff" for text in texts]
    expected = [
        int.from_bytes(data[start : start + 3])
        for data in padded
        for start in range(len(data) - 2)
    ]
    assert make_texts(texts).windows(3).tolist() == expected


@given(st.lists(st.integers(1, 50)), st.integers(1, 100))
def test_slices_cover_all_rows_with_bounded_weight(weights, limit):
    batches = [
        weights[row_slice]
        for row_slice in balanced_slices(np.array(weights, np.int64), limit)
    ]
    assert sum(batches, []) == weights and all(
        0 < sum(batch) <= limit + 50 for batch in batches
    )


def test_features_are_finite_and_independent_of_batching():
    batch_features = feature_matrix(make_texts(EDGE_CASE_TEXTS))
    assert (
        batch_features.shape == (len(EDGE_CASE_TEXTS), len(FEATURES))
        and np.isfinite(batch_features).all()
    )
    assert not batch_features[:2].any()
    assert np.allclose(
        batch_features,
        np.vstack([feature_matrix(make_texts([text])) for text in EDGE_CASE_TEXTS]),
    )
