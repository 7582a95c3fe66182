"""Exact top-k inner product search using score-at-a-time traversal of impact-ordered postings.

Each dimension maps to two terms, one per sign, and a component's magnitude is its impact. Impacts
are rounded up to a few levels, and the postings of one term and level form a segment. A query reads
the segments of its own terms in descending order of score contribution (Anh, de Kretser and
Moffat, "Vector-space ranking with effective early termination", 2001).

Terms of the opposite sign can only lower a score, so a vector's accumulator plus the best unread
segment of every term is an upper bound on its score. Exact scores of the top candidates, and those
from earlier shards, give a lower bound on the k-th best score. Traversal terminates early only when
these bounds rule out every unvisited vector. All remaining candidates are then rescored exactly.

A shard's postings are built in the task that reads them. This costs about as much as a few dozen
queries and is cheaper than shuffling them.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybrief.llm import arrays
from daybrief.llm.tasks import Columns
from daybrief.llm.tiles import (
    ScoreThresholds,
    Tiling,
    as_matrix,
    iter_query_vectors,
    top_k_indices,
    quantize_vectors,
)

IMPACT_LEVELS = 64
# Fractions of a query's postings after which to check for early termination.
EARLY_TERMINATION_POINTS = (1 / 16, 1 / 4, 1)
# Number of top candidates rescored per requested result to establish the score threshold.
CANDIDATES_PER_RESULT = 4

# Accumulators are floating point, so bounds are widened by far more than any rounding error.
_ROUNDING_MARGIN = 1 + 1e-6
_NO_THRESHOLD = np.iinfo(np.int64).min


def find_top_matches(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantized to ``floor(scale * x)``, and ``score`` is the inner product of the quantized vectors.
    Ties go to the smaller id. A query never matches its own id, and returns all candidates if
    there are fewer than ``k``.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Zero, empty and
    very long vectors are valid, and the shorter vector of a pair is zero-padded. Rows are
    deduplicated by id, keeping the vector that sorts first. The result is empty if either input has
    no valid rows. Scores that could overflow 64 bits raise an error rather than wrap around.
    """
    if k < 1:
        raise ValueError("count must be at least 1")

    def search_shard(
        shard: pa.Table, block: pa.Table, thresholds: ScoreThresholds
    ) -> Columns:
        vec_ids = shard["vec_id"].to_numpy()
        query_ids = block["vec_id"].to_numpy()
        index = ImpactIndex.of(as_matrix(shard))
        results = [
            index.search(
                query,
                k,
                vec_ids != query_id,
                thresholds.get((query_id,), _NO_THRESHOLD),
            )
            for query_id, query in zip(
                query_ids, iter_query_vectors(block, index.vectors)
            )
        ]
        return {
            "query_id": np.repeat(
                query_ids, [len(matches.rows) for matches in results]
            ),
            "vec_id": vec_ids[np.concatenate([matches.rows for matches in results])],
            "score": np.concatenate([matches.scores for matches in results]),
        }

    quantized_queries = quantize_vectors(queries, scale)
    tiling = Tiling.plan(quantize_vectors(vectors, scale), quantized_queries)
    schema = "query_id long, vec_id long, score long"
    top_matches = tiling.best(quantized_queries, search_shard, schema, ["query_id"], k)
    return top_matches.selectExpr("query_id", "place AS rank", "vec_id", "score")


class Matches(NamedTuple):
    """The top ``rows`` of a shard and their ``scores``, with search cost metrics."""

    rows: np.ndarray
    scores: np.ndarray
    postings_read: int
    rescored: int


@dataclass(frozen=True)
class ImpactIndex:
    """Inverted index of a shard's ``vectors``, with ``postings`` by term, then descending impact.

    ``by_segment`` holds each segment's offset into the postings, and ``by_term`` each term's offset
    into the segments. ``impacts`` holds the maximum magnitude in each segment.
    """

    vectors: np.ndarray
    postings: np.ndarray
    by_segment: np.ndarray
    impacts: np.ndarray
    by_term: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "ImpactIndex":
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions]
        magnitudes = np.abs(values)
        levels = magnitudes // (magnitudes.max(initial=0) // IMPACT_LEVELS + 1)
        keys = (_terms(dimensions, values) + 1) * IMPACT_LEVELS - 1 - levels
        order = np.argsort(keys, kind="stable")
        segment_offsets = arrays.run_offsets(keys[order])
        impacts = np.maximum.reduceat(magnitudes[order], segment_offsets[:-1]).astype(
            np.float64
        )
        terms = keys[order[segment_offsets[:-1]]] // IMPACT_LEVELS
        term_offsets = np.searchsorted(terms, np.arange(2 * vectors.shape[1] + 1))
        return cls(vectors, rows[order], segment_offsets, impacts, term_offsets)

    def search(
        self,
        query: np.ndarray,
        k: int,
        is_candidate: np.ndarray,
        min_score: int = _NO_THRESHOLD,
    ) -> Matches:
        """Return the top ``k`` candidates scoring at least ``min_score``; earlier rows win ties."""
        cursor = _SegmentCursor(self, query)
        accumulators = np.where(is_candidate, 0.0, -np.inf)
        effective_k = min(k, np.count_nonzero(is_candidate))
        candidates = np.flatnonzero(is_candidate)
        for fraction in EARLY_TERMINATION_POINTS if effective_k else ():
            accumulators += cursor.read_up_to(fraction)
            top_rows = top_k_indices(accumulators, CANDIDATES_PER_RESULT * effective_k)
            exact_scores = np.sort(
                self.vectors[top_rows[is_candidate[top_rows]]] @ query
            )
            threshold = max(exact_scores[-effective_k], min_score)
            max_remaining = cursor.most_left_to_add()
            candidates = np.flatnonzero(
                (accumulators + max_remaining) * _ROUNDING_MARGIN >= threshold
            )
            # Even when it is safe to terminate, keep reading while that is cheaper than rescoring.
            if (
                max_remaining < threshold
                and len(candidates) * len(query) <= cursor.postings_left
            ):
                break
        scores = self.vectors[candidates] @ query
        top_idx = top_k_indices(scores, k)
        top_idx = top_idx[scores[top_idx] >= min_score]
        return Matches(
            candidates[top_idx], scores[top_idx], cursor.postings_read, len(candidates)
        )


class _SegmentCursor:
    """Cursor over a query's segments, in descending order of query weight times impact."""

    def __init__(self, index: ImpactIndex, query: np.ndarray):
        dimensions = np.flatnonzero(query)
        terms = _terms(dimensions, query[dimensions])
        counts = index.by_term[terms + 1] - index.by_term[terms]
        segments = arrays.concat_ranges(index.by_term[terms], counts)
        self._index = index
        self._terms = np.repeat(terms, counts)
        self._gains = index.impacts[segments] * np.repeat(
            np.abs(query[dimensions]), counts
        )
        self._starts = index.by_segment[segments]
        self._ends = index.by_segment[segments + 1]
        self._order = np.argsort(-self._gains, kind="stable")
        self._work = arrays.lengths_to_offsets((self._ends - self._starts)[self._order])
        self._is_read = np.zeros(len(segments), bool)
        self._done = 0

    @property
    def postings_read(self) -> int:
        return int(self._work[self._done])

    @property
    def postings_left(self) -> int:
        return int(self._work[-1]) - self.postings_read

    def read_up_to(self, fraction: float) -> np.ndarray:
        """Advance until ``fraction`` of the postings are read; return each vector's score increment."""
        end = np.searchsorted(self._work, fraction * self._work[-1])
        batch, self._done = np.sort(self._order[self._done : end]), end
        self._is_read[batch] = True
        # A term's segments are visited in storage order, so their postings form a contiguous slice.
        offsets = arrays.run_offsets(self._terms[batch])
        slices = map(
            slice, self._starts[batch[offsets[:-1]]], self._ends[batch[offsets[1:] - 1]]
        )
        postings = self._index.postings
        rows = np.concatenate(
            [postings[:0], *(postings[term_slice] for term_slice in slices)]
        )
        contributions = np.repeat(
            self._gains[batch], self._ends[batch] - self._starts[batch]
        )
        return np.bincount(rows, contributions, len(self._index.vectors))

    def most_left_to_add(self) -> float:
        """Return an upper bound on the remaining score, summing each term's first unread segment."""
        unread = np.flatnonzero(~self._is_read)
        return self._gains[unread[arrays.run_offsets(self._terms[unread])[:-1]]].sum()


def _terms(dimensions: np.ndarray, values: np.ndarray) -> np.ndarray:
    return 2 * dimensions + (values < 0)
