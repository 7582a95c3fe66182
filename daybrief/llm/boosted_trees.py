"""Gradient-boosted trees in pure Spark SQL.

Rows are binned and pre-aggregated once. Each tree level then takes one aggregation, which sums the
gradients by node, feature and bin. Only this histogram, whose size is bounded by the settings, is
collected to the driver to choose splits. The fitted model is a SQL expression.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from daybrief.sources.scratch import Scratch

BINS = 32
LEAF_PENALTY = 1.0
MIN_GAIN = 0.01
ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class Tree:
    """A binary tree rooted at node 1, where node n has children 2n (left) and 2n + 1 (right).

    ``splits`` maps each internal node to its split feature and the last bin that goes left.
    ``values`` maps each node to its log odds.
    """

    splits: dict[int, tuple[int, int]]
    values: dict[int, float]

    def sql(
        self,
        predicate: Callable[[int, int], str],
        leaves: dict[int, str],
        node: int = 1,
    ) -> str:
        """Build a SQL expression that returns the ``leaves`` entry for each row's leaf."""
        if node not in self.splits:
            return leaves[node]
        left, right = (
            self.sql(predicate, leaves, child) for child in (2 * node, 2 * node + 1)
        )
        return f"if({predicate(*self.splits[node])}, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    features: tuple[str, ...]
    edges: tuple[list[float], ...]
    intercept: float
    trees: tuple[Tree, ...]

    def probability(self) -> Column:
        """Return the probability of label 1, computed from the columns named in ``features``."""

        def split_predicate(feature: int, last_bin: int) -> str:
            return f"`{self.features[feature]}` <= {self.edges[feature][last_bin]!r}D"

        return F.expr(_probability_sql(self.intercept, self.trees, split_predicate))


def fit_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    max_trees: int,
    max_depth: int,
    lr: float,
) -> BoostedTrees:
    """Train on all ``examples`` to predict ``label`` (0 or 1) from non-null numeric ``features``.

    Rows are weighted by the ``weight`` column.

    Boosting stops early when no split has enough gain. Unless both classes are present, the model
    has no trees and predicts the smoothed positive rate, which is 0.5 for empty input.
    """
    scratch = Scratch(examples.sparkSession, "trees")
    examples = scratch.save(examples.select("label", "weight", *features))
    fractions = [i / BINS for i in range(1, BINS)]
    quantiles = [
        F.percentile_approx(F.col(name).cast("double"), fractions) for name in features
    ]
    totals = F.expr("sum(weight) AS rows"), F.expr("sum(weight * label) AS positives")
    total_weight, positive_weight, *raw_edges = (
        examples.agg(*totals, *quantiles).fillna(0).first()
    )
    intercept = math.log((positive_weight + 1) / (total_weight - positive_weight + 1))
    edges = tuple(sorted(set(values or ())) for values in raw_edges)
    trees: list[Tree] = []
    if positive_weight and positive_weight < total_weight:
        bins = map(_bin_index, features, edges)
        aggregated = examples.groupBy(F.array(*bins).alias("bins")).agg(*totals)
        binned = scratch.advance(examples, aggregated)
        binned = binned.coalesce(math.ceil(binned.count() / ROWS_PER_TASK))
        while len(trees) < max_trees and (not trees or trees[-1].splits):
            prediction = F.expr(_probability_sql(intercept, trees, _bin_predicate))
            trees.append(_grow_tree(binned.withColumn("p", prediction), max_depth, lr))
    return BoostedTrees(tuple(features), edges, intercept, tuple(trees))


def _grow_tree(binned: DataFrame, max_depth: int, lr: float) -> Tree:
    tree, frontier = Tree({}, {1: 0.0}), [1]
    for _ in range(max_depth):
        node_sql = tree.sql(_bin_predicate, {node: str(node) for node in tree.values})
        histogram = (
            binned.selectExpr(
                f"{node_sql} AS node",
                "positives - rows * p AS residual",
                "rows * p * (1 - p) AS curvature",
                "bins",
            )
            .selectExpr(
                "node", "posexplode(bins) AS (feature, bin)", "residual", "curvature"
            )
            .groupBy("node", "feature", "bin")
            .agg(
                F.expr("sum(residual) AS residual"),
                F.expr("sum(curvature) AS curvature"),
            )
        )
        stats = defaultdict(lambda: defaultdict(list))
        for row in sorted(histogram.collect()):
            stats[row.node][row.feature].append(row)
        frontier = [
            child for node in frontier for child in _split(tree, node, stats[node], lr)
        ]
        if not frontier:
            break
    return tree


def _split(
    tree: Tree, node: int, histograms: dict[int, list[Row]], lr: float
) -> list[int]:
    """Apply the best split to ``node`` and return its children. Ties go to the first split."""
    best_gain = MIN_GAIN
    for feature, rows in histograms.items():
        residual = sum(r.residual for r in rows)
        hessian = sum(r.curvature for r in rows)
        parent_score = residual**2 / (hessian + LEAF_PENALTY)
        left_residual = left_hessian = 0.0
        for row in rows[:-1]:
            left_residual += row.residual
            left_hessian += row.curvature
            left = left_residual / (left_hessian + LEAF_PENALTY)
            right = (residual - left_residual) / (hessian - left_hessian + LEAF_PENALTY)
            gain = (
                left * left_residual + right * (residual - left_residual) - parent_score
            )
            if gain > best_gain * (1 + 1e-9):
                best_gain, tree.splits[node] = gain, (feature, row.bin)
                tree.values.update({2 * node: lr * left, 2 * node + 1: lr * right})
    return [2 * node, 2 * node + 1] if node in tree.splits else []


def _bin_index(feature: str, edges: list[float]) -> Column:
    edges_sql = ", ".join(f"{edge!r}D" for edge in edges)
    return F.expr(f"size(filter(array({edges_sql}), edge -> edge < `{feature}`))")


def _bin_predicate(feature: int, last_bin: int) -> str:
    return f"bins[{feature}] <= {last_bin}"


def _probability_sql(
    intercept: float, trees: Sequence[Tree], predicate: Callable[[int, int], str]
) -> str:
    terms = [f"{intercept!r}D"]
    for tree in trees:
        terms.append(
            tree.sql(predicate, {node: f"{v!r}D" for node, v in tree.values.items()})
        )
    return f"1 / (1 + exp(-({' + '.join(terms)})))"
