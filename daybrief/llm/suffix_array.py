"""Suffix array utilities for finding long substrings shared across token streams."""

import numpy as np

from daybrief.llm.arrays import run_offsets


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling: each round doubles the prefix length used for ranking and re-sorts only
    the suffixes that are still tied (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    size = len(tokens)
    order = np.argsort(tokens)
    ranks = np.full(size + 1, -1)
    tied = np.arange(size)
    keys = tokens[order]
    prefix_length = 1
    while len(tied):
        runs = run_offsets(keys)
        run_lengths = np.diff(runs)
        ranks[order[tied]] = np.repeat(tied[runs[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        starts = order[tied]
        keys = (
            ranks[starts] * (size + 1) + ranks[np.minimum(starts + prefix_length, size)]
        )
        by_key = np.argsort(keys)
        order[tied], keys, prefix_length = (
            starts[by_key],
            keys[by_key],
            2 * prefix_length,
        )
    return order


def assign_substring_ids(tokens: np.ndarray, length: int) -> np.ndarray:
    """Assign each position an ID shared by all positions that start the same ``length`` tokens.

    Every stream must end with a unique sentinel token.
    """
    order = build_suffix_array(tokens)
    # Suffixes with a common prefix form a contiguous interval in the suffix array.
    match_idx = np.arange(1, len(order))
    for step in range(length - 1, -1, -1):
        current = order[match_idx] + step
        previous = order[match_idx - 1] + step
        match_idx = match_idx[
            tokens.take(current, mode="clip") == tokens.take(previous, mode="clip")
        ]
    is_interval_start = np.ones(len(order), np.int64)
    is_interval_start[match_idx] = 0
    substring_ids = np.empty(len(order), np.int64)
    substring_ids[order] = np.cumsum(is_interval_start) - 1
    return substring_ids
