"""Verify the Jaccard similarity of candidate set pairs inside the task that generates them.

Each set is sent to a batch of candidates once, however many pairs it belongs to. This avoids
shuffling the pairs, or a copy of the shingles per pair.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybrief.llm import arrays
from daybrief.llm.tasks import Columns, map_cogroups
from daybrief.operators.skew import salted_join


def verify_in_batches(
    candidates: DataFrame,
    pairs_of: Callable[[pa.Table], np.ndarray],
    sets: DataFrame,
    percent: int,
    every_link: bool,
) -> DataFrame:
    """Return the candidate pairs at least ``percent`` similar, as ``low``, ``high``, ``jaccard``.

    ``pairs_of`` takes the ``candidates`` rows of one ``batch`` and returns ``set_id`` pairs as a
    2 x n array. Unless ``every_link`` is set, a batch skips pairs that it has already connected.
    """

    def verify_batch(batch: pa.Table, batch_sets: pa.Table) -> Columns:
        batch_sets = batch_sets.sort_by("set_id")
        ids = batch_sets["set_id"].to_numpy()
        left, right = np.searchsorted(ids, pairs_of(batch))
        left, right = np.divmod(
            arrays.value_counts(left * len(ids) + right)[0], len(ids)
        )
        similarity = _similarities(batch_sets, left, right, percent, every_link)
        matches = np.flatnonzero(similarity)
        low, high = np.sort(ids[np.array([left[matches], right[matches]])], axis=0)
        return {"low": low, "high": high, "jaccard": similarity[matches]}

    batch_set_ids = candidates.select("batch", "set_id").distinct()
    batch_sets = salted_join(
        batch_set_ids, sets.select("set_id", "size", "shared"), "set_id"
    )
    schema = "low long, high long, jaccard double"
    return map_cogroups(
        candidates, batch_sets, ["batch"], verify_batch, schema
    ).distinct()


def _similarities(
    sets: pa.Table, left: np.ndarray, right: np.ndarray, percent: int, every_link: bool
) -> np.ndarray:
    """Return the Jaccard similarity of sorted row index pairs, or 0 for pairs not to be linked."""
    shingles, offsets = arrays.from_lists(sets["shared"])
    unique_shingles, shingle_ids = arrays.distinct(shingles)
    lengths = np.diff(offsets)
    sizes = sets["size"].to_numpy()
    in_left_set = np.zeros(len(unique_shingles), bool)
    component = np.arange(len(sets))
    similarity = np.zeros(len(left))
    for start, end in pairwise(arrays.run_offsets(left).tolist()):
        left_row = left[start]
        pairs = start + np.flatnonzero(
            component[right[start:end]] != component[left_row]
        )
        right_rows = right[pairs]
        left_shingles = shingle_ids[offsets[left_row] : offsets[left_row + 1]]
        in_left_set[left_shingles] = True
        in_both = in_left_set[
            shingle_ids[arrays.concat_ranges(offsets[right_rows], lengths[right_rows])]
        ]
        in_left_set[left_shingles] = False
        intersection_sizes = arrays.segment_sums(
            in_both, arrays.lengths_to_offsets(lengths[right_rows])
        )
        union_sizes = sizes[left_row] + sizes[right_rows] - intersection_sizes
        matches = np.flatnonzero(100 * intersection_sizes >= percent * union_sizes)
        if not every_link and len(matches):
            merged_components, first_indices = np.unique(
                component[right_rows[matches]], return_index=True
            )
            component[np.isin(component, merged_components)], matches = (
                component[left_row],
                matches[first_indices],
            )
        similarity[pairs[matches]] = intersection_sizes[matches] / union_sizes[matches]
    return similarity
