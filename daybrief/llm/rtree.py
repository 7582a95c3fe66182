"""R-trees over the count vectors of sets, used to prune subtrees in set similarity search.

Within each token group, the overlap of two sets is at most the smaller of their counts. The sum of
these minima is an upper bound on their total overlap. Computed against a node's upper corner, it
bounds the overlap with every set in that subtree (Zhang, Li, Wang, Zhang, Xing and Yuan, "An
efficient framework for exact set similarity search using tree structure indexes", 2017).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from daybrief.llm.arrays import concat_ranges, run_offsets

FANOUT = 8
# Maximum number of (query, node) pairs tested per batch.
MAX_FRONTIER_SIZE = 1 << 14


class Boxes(NamedTuple):
    """Search bounds for individual sets or for bounding boxes of several sets.

    ``counts`` is the upper corner, ``size`` the minimum set size, ``reach`` an additional upper
    bound on overlap, and ``rank`` the maximum rank. A query only matches sets of higher rank.
    """

    tree: np.ndarray
    counts: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    rank: np.ndarray

    def take(self, indices: np.ndarray) -> "Boxes":
        return Boxes(*(column[indices] for column in self))

    def enclose(self, starts: np.ndarray) -> "Boxes":
        """Return the bounding box of each run of boxes, given the runs' start offsets."""
        reducers = (np.minimum, np.maximum, np.minimum, np.maximum, np.maximum)
        return Boxes(
            *(
                reducer.reduceat(column, starts)
                for reducer, column in zip(reducers, self)
            )
        )


class RTreeForest:
    """One bulk-loaded R-tree for each value of ``tree``, all built and searched together."""

    def __init__(self, points: Boxes):
        self._order = _packing_order(points)
        self._levels = [points.take(self._order)]
        self._children = [None]
        while (
            len(tree_offsets := run_offsets(self._levels[-1].tree)) <= tree_offsets[-1]
        ):
            starts = np.flatnonzero(
                concat_ranges(0, np.diff(tree_offsets)) % FANOUT == 0
            )
            self._children.append(np.append(starts, tree_offsets[-1]))
            self._levels.append(self._levels[-1].enclose(starts))

    def search(
        self, queries: Boxes, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield same-tree (query, point) indices whose Jaccard similarity may reach ``percent``."""
        roots = self._levels[-1].tree
        active_idx = np.flatnonzero(np.isin(queries.tree, roots))
        stack = [
            (
                len(self._levels) - 1,
                active_idx,
                np.searchsorted(roots, queries.tree[active_idx]),
            )
        ]
        while stack:
            level, query_idx, node_idx = stack.pop()
            if len(query_idx) > MAX_FRONTIER_SIZE:
                stack.append(
                    (level, query_idx[MAX_FRONTIER_SIZE:], node_idx[MAX_FRONTIER_SIZE:])
                )
            query_idx, node_idx = _prune_candidates(
                queries,
                query_idx[:MAX_FRONTIER_SIZE],
                self._levels[level],
                node_idx[:MAX_FRONTIER_SIZE],
                percent,
            )
            if level:
                starts = self._children[level][node_idx]
                ends = self._children[level][node_idx + 1]
                children = concat_ranges(starts, ends - starts)
                stack.append((level - 1, np.repeat(query_idx, ends - starts), children))
            else:
                yield query_idx, self._order[node_idx]


def _packing_order(points: Boxes) -> np.ndarray:
    """Return the sort-tile order: per-tree slabs by size, sorted by the sum of half the counts."""
    by_size = np.lexsort((points.reach, points.size, points.tree))
    tree_sizes = np.diff(run_offsets(points.tree[by_size]))
    slab_size = FANOUT * np.ceil(np.sqrt(tree_sizes / FANOUT)).astype(np.int64)
    slab_ids = concat_ranges(0, tree_sizes) // np.repeat(slab_size, tree_sizes)
    first_half_sums = points.counts[:, : points.counts.shape[1] // 2].sum(axis=1)
    return by_size[
        np.lexsort((first_half_sums[by_size], slab_ids, points.tree[by_size]))
    ]


def _prune_candidates(
    queries: Boxes,
    query_idx: np.ndarray,
    nodes: Boxes,
    node_idx: np.ndarray,
    percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    min_overlap = -(
        -percent * (queries.size[query_idx] + nodes.size[node_idx]) // (100 + percent)
    )
    is_candidate = queries.rank[query_idx] < nodes.rank[node_idx]
    is_candidate &= (
        np.minimum(queries.reach[query_idx], nodes.reach[node_idx]) >= min_overlap
    )
    query_idx = query_idx[is_candidate]
    node_idx = node_idx[is_candidate]
    overlap_bound = np.minimum(queries.counts[query_idx], nodes.counts[node_idx]).sum(
        axis=1, dtype=np.int64
    )
    meets_threshold = overlap_bound >= min_overlap[is_candidate]
    return query_idx[meets_threshold], node_idx[meets_threshold]
