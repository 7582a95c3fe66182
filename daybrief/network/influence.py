"""PageRank on the directed sender-to-receiver graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.network.edges import filter_valid_messages
from daybrief.operators.skew import Salting
from daybrief.sources.scratch import Scratch

DAMPING = 0.85
# Iterations between two checkpoints form one query plan and reuse a single shuffle of the edges.
STEPS_PER_CHECKPOINT = 6
# By this checkpoint the error lies mostly in closed pairs and triples, where it decays at exactly
# the damping rate and can be subtracted once (power extrapolation, Haveliwala et al., 2003).
EXTRAPOLATION_POINT = 3


def influence(messages: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return each user's in_degree, out_degree and PageRank score, normalised to a mean of 1.

    Iteration stops when every score is provably within the relative ``tolerance``. The same linear
    map takes the uniform base score to the scores and the last iteration's changes to their errors.
    So if no change exceeds a given fraction of the base score, no error exceeds that fraction of
    its score. Normalising to a mean of 1 can double this bound.
    """
    if not 0 < tolerance < 1:
        raise ValueError("the tolerance must lie between 0 and 1")
    scratch = Scratch(messages.sparkSession, "influence")
    links = scratch.save(
        filter_valid_messages(messages).select("user_id", "receiver_id").distinct()
    )
    scores = scratch.save(
        links.selectExpr(
            "stack(2, receiver_id, 1, 0, user_id, 0, 1) AS (user_id, in_degree, out_degree)"
        )
        .groupBy("user_id")
        .agg(*m.sum_columns("in_degree", "out_degree"))
        .selectExpr("*", "1D AS score", "double('infinity') AS change")
    )
    salting = Salting.from_counts(scores, "user_id", "out_degree")
    if salting.rows == 0:
        return scores.drop("change")
    edges = scratch.advance(
        links,
        salting.join(links, scores).selectExpr(
            "user_id", "receiver_id", "1 / out_degree AS share"
        ),
    )

    for checkpoint in count():
        mean, dangling_mass, max_change = _summarise_scores(scores)
        if max_change <= tolerance / (2 + tolerance):
            break
        current = scores
        if checkpoint == EXTRAPOLATION_POINT:
            decayed = DAMPING**STEPS_PER_CHECKPOINT * F.col("start")
            current = scores.withColumn("score", F.col("score") - decayed)
            mean, dangling_mass, _ = _summarise_scores(current)
        base_score = (1 - DAMPING) * mean + DAMPING * dangling_mass
        start_scores = current.withColumn("start", F.col("score") / base_score)
        scores = scratch.advance(
            scores, _run_pagerank_steps(start_scores, edges, salting)
        )
    return scores.withColumn("score", F.col("score") / mean).drop("start", "change")


def _summarise_scores(scores: DataFrame) -> tuple[float, float, float]:
    """Return the mean score, the dangling nodes' contribution to it, and the maximum change."""
    dangling_mass = F.expr("avg(if(out_degree = 0, score, 0))")
    return scores.agg(F.avg("score"), dangling_mass, F.max("change")).first()


def _run_pagerank_steps(
    scores: DataFrame, edges: DataFrame, salting: Salting
) -> DataFrame:
    """Iterate from ``start`` to the next checkpoint; return the scores and their last ``change``.

    Values are in units of the base score, so every iteration reuses the same compiled expression.
    """
    inflow = scores.selectExpr("user_id", "start - 1 AS inflow")
    score_expr = "(1 + coalesce(inflow, 0))"
    for _ in range(STEPS_PER_CHECKPOINT):
        previous_inflow = inflow
        inflow = (
            salting.join(edges, previous_inflow, "left")
            .groupBy(F.expr("receiver_id AS user_id"))
            .agg(F.expr(f"{DAMPING}D * sum({score_expr} * share) AS inflow"))
        )
    return (
        scores.join(inflow, "user_id", "left")
        .join(previous_inflow.withColumnRenamed("inflow", "earlier"), "user_id", "left")
        .selectExpr(
            "user_id",
            "in_degree",
            "out_degree",
            "start",
            f"{score_expr} AS score",
            "abs(coalesce(inflow, 0) - coalesce(earlier, 0)) AS change",
        )
    )
