"""NumPy helpers for ragged arrays: many short lists stored as one flat array plus offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list using 64-bit arithmetic. Empty lists sum to zero."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all ``keys``."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def sort_and_deduplicate(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(
        segment_sums(is_first[:-1], offsets)
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance and each element's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and their counts. Sorts ``values`` in place."""
    values.sort()
    offsets = run_offsets(values)
    return values[offsets[:-1]], np.diff(offsets)


def balanced_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices of similar weight, each exceeding ``limit`` by at most one item."""
    offsets = lengths_to_offsets(weights)
    targets = np.linspace(0, offsets[-1], offsets[-1] // limit + 1, endpoint=False)
    boundaries = np.unique(np.append(np.searchsorted(offsets, targets), len(weights)))
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    values = values.view(np.uint64)
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert flat values and offsets to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list column to flat values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(column).fill_null(0)
    return np.asarray(pc.list_flatten(column)), lengths_to_offsets(np.asarray(lengths))


def to_rows(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_rows(column: ArrowColumn, width: int) -> np.ndarray:
    """Convert an Arrow column of lists, all of length ``width``, to a matrix."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), width)
