"""Hard negative mining for contrastive training, using a columnar scan with bound-based pruning.

Each shard of vectors is stored as one column per dimension. For each anchor, columns are scanned in
descending order of the anchor's component magnitudes. The min and max of each unscanned column
bound the remaining contribution to any score, and candidates that can no longer reach the top k of
any score window are pruned (de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN search on
vertically decomposed data", 2002). The remaining candidates have exact scores.

The scan runs twice over the same shards: first for each anchor's positives, then for the negatives
in the windows derived from the positive scores. Once earlier shards have filled a window, its lower
bound rises to its k-th best score, so later shards prune candidates sooner.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.llm.tasks import Columns
from daybrief.llm.tiles import (
    MAX_PRODUCT,
    ScoreThresholds,
    Tiling,
    as_matrix,
    iter_query_vectors,
    top_k_indices,
    quantize_vectors,
)

# Number of steps in which an anchor's columns are scanned. Candidates are pruned after each step.
STEPS = 8

# A score window is identified by the id and score of the positive it is derived from.
_MATCH_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Settings for the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score: high
    enough to be hard, but not so high that it is likely to be a mislabelled positive.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("positives and negatives must be at least 1")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("the percentages must be in order, from 0 to 100")


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with ``rank`` and scores.

    Both inputs need ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Each
    component x is quantized to ``floor(scale * x)``, and the score is the inner product with the
    anchor. Rows are ordered by descending score, then ascending id. Positives are the top rows with
    the anchor's label, excluding the anchor. Each positive is paired with the top rows of other
    labels in its inclusive score window, ranked from 1. If too few rows qualify, all are returned.
    A positive that scores below zero has no window.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Zero,
    empty and very long vectors are kept, and the shorter of two vectors is zero-padded. Rows are
    deduplicated by id, keeping the label and vector that sort first. The result is empty if there
    are no valid rows. Scores that might overflow 64 bits raise an error rather than wrap around.
    """
    queries = quantize_vectors(anchors, config.scale, "label")
    tiling = Tiling.plan(quantize_vectors(vectors, config.scale, "label"), queries)

    limit = int(MAX_PRODUCT)
    full_range_sql = (
        f"struct(0L AS vec_id, 0L AS score, -{limit}L AS low, {limit}L AS high)"
    )
    unbounded_queries = queries.withColumn("windows", F.array(F.expr(full_range_sql)))
    positives = _top_k_per_window(tiling, unbounded_queries, True, config.positives)

    decimal_score = "CAST(score AS DECIMAL(19))"
    window_sql = f"""struct(vec_id,
                        score,
                        ({config.min_percent} * {decimal_score} + 99) DIV 100 AS low,
                        ({config.max_percent} * {decimal_score}) DIV 100 AS high)"""
    windows = (
        positives.filter("score >= 0")
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.expr(f"collect_list({window_sql}) AS windows"))
    )
    negatives = _top_k_per_window(
        tiling, queries.join(windows, "vec_id"), False, config.negatives
    )
    return negatives.selectExpr(
        "anchor_id",
        "positive_id",
        "place AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _top_k_per_window(
    tiling: Tiling, anchors: DataFrame, same_label: bool, k: int
) -> DataFrame:
    """Return the top ``k`` rows, ranked by ``place``, in each of every anchor's ``windows``."""

    def scan_shard(
        shard: pa.Table, block: pa.Table, thresholds: ScoreThresholds
    ) -> Columns:
        ids = shard["vec_id"].to_numpy()
        matrix = as_matrix(shard)
        store = ColumnStore.of(matrix)
        unique_labels = shard["label"].unique()
        labels, anchor_labels = (
            pc.index_in(rows["label"], unique_labels).fill_null(-1).to_numpy()
            for rows in (shard, block)
        )
        parts = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
        for anchor, anchor_id, label, windows in zip(
            iter_query_vectors(block, matrix),
            block["vec_id"].to_numpy(),
            anchor_labels,
            block["windows"],
        ):
            *keys, lows, highs = (np.array(field) for field in windows.values.flatten())
            lows = np.array(
                [
                    thresholds.get((anchor_id, key), low)
                    for key, low in zip(keys[0], lows)
                ]
            )
            is_candidate = ((labels == label) == same_label) & (ids != anchor_id)
            result = store.scan(anchor, is_candidate, lows, highs, k)
            for *key, top_k in zip(*keys, result.firsts(lows, highs, k)):
                matches = np.broadcast_arrays(
                    anchor_id, *key, ids[result.rows[top_k]], result.scores[top_k]
                )
                parts.append(np.array(matches))
        return dict(zip(_MATCH_COLUMNS, np.hstack(parts)))

    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    return tiling.best(anchors, scan_shard, schema, _MATCH_COLUMNS[:2], k)


class ScanResult(NamedTuple):
    """The ``rows`` left after pruning, their exact ``scores``, and the number of values read."""

    rows: np.ndarray
    scores: np.ndarray
    values_read: int

    def firsts(
        self, lows: np.ndarray, highs: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield the indices into ``rows`` of the top ``k`` candidates in each score window."""
        for low, high in zip(lows, highs):
            in_window = np.flatnonzero((self.scores >= low) & (self.scores <= high))
            yield in_window[top_k_indices(self.scores[in_window], k)]


@dataclass(frozen=True)
class ColumnStore:
    """A shard stored as one array per dimension, with per-dimension min and max in ``extremes``."""

    columns: np.ndarray
    extremes: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "ColumnStore":
        return cls(matrix.T.copy(), np.array([matrix.min(axis=0), matrix.max(axis=0)]))

    def scan(
        self,
        anchor: np.ndarray,
        is_candidate: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
    ) -> ScanResult:
        """Prune the candidates to a superset of the top ``k`` in each score window."""
        scan_order = np.argsort(-np.abs(anchor), kind="stable")[
            : np.count_nonzero(anchor)
        ]
        contributions = np.sort(self.extremes * anchor, axis=0)
        remaining = contributions.sum(axis=1)
        rows = np.flatnonzero(is_candidate)
        scores = np.zeros(len(rows), np.int64)
        values_read = 0
        for dimensions in np.array_split(scan_order, STEPS):
            if not len(rows) or not len(dimensions):
                break
            scores += self._products(anchor, dimensions, rows)
            values_read += len(dimensions) * len(rows)
            lower, upper = remaining = remaining - contributions[:, dimensions].sum(
                axis=1
            )
            # Skip pruning while all score ranges overlap, since it would remove almost nothing.
            if upper - lower <= np.ptp(scores):
                keep_mask = _top_k_candidate_mask(
                    scores + lower, scores + upper, lows, highs, k
                )
                rows, scores = rows[keep_mask], scores[keep_mask]
        return ScanResult(rows, scores, values_read)

    def _products(
        self, anchor: np.ndarray, dimensions: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute partial inner products. Full-column reads are faster until few rows remain."""
        if 4 * len(rows) > self.columns.shape[1]:
            return np.einsum("d,dr->r", anchor[dimensions], self.columns[dimensions])[
                rows
            ]
        return np.einsum(
            "d,dr->r", anchor[dimensions], self.columns[dimensions[:, None], rows]
        )


def _top_k_candidate_mask(
    min_scores: np.ndarray,
    max_scores: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a mask of the candidates whose score bounds could put them in any window's top ``k``.

    Once ``k`` candidates are guaranteed to lie in a window, its lower bound rises to the k-th
    highest of their minimum scores.
    """
    keep_mask = np.zeros(len(min_scores), bool)
    for low, high in zip(lows, highs):
        guaranteed_scores = min_scores[(min_scores >= low) & (max_scores <= high)]
        if len(guaranteed_scores) >= k:
            low = np.partition(guaranteed_scores, -k)[-k]
        keep_mask |= (max_scores >= low) & (min_scores <= high)
    return keep_mask
