"""Detection of communities (circles) using weighted label propagation.

Each user repeatedly adopts the label with the highest total edge weight among their neighbours
(Raghavan, Albert and Kumara, 2007). Weights are integers and pseudo-random choices are hash-based,
so results are deterministic across runs and clusters.

Per-user tables use shuffle joins. Only the small sets of users whose labels may still change are
broadcast, which avoids shuffling all edges in later iterations.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.dates import days_before, in_days_before
from daybrief.network.edges import aggregate_conversations
from daybrief.operators.activity import filter_valid_activity, filter_last_days
from daybrief.operators.components import to_bidirectional_edges
from daybrief.operators.skew import Salting, force_shuffle_join
from daybrief.sources.scratch import Scratch

# Accounts with more contacts than this have their edge weights scaled down proportionally,
# so that a hub such as a support desk does not merge all communities into one.
MAX_PERSONAL_CONTACTS = 50
# Iteration limit, far above what convergence needs. Reaching it raises an error.
SAFETY_STEPS = 1000


def circle_members(messages: DataFrame) -> DataFrame:
    """Return each user's circle_id, with intra-community and total contact and message counts.

    Covers senders and receivers. ``circle_id`` is the id of the user the label originated from.
    """
    scratch = Scratch(messages.sparkSession, "circles")
    edges = to_bidirectional_edges(scratch.save(aggregate_conversations(messages)))
    degrees = scratch.save(
        edges.groupBy("neighbour").agg(F.expr("count(*) AS contacts"))
    )
    salting = Salting.from_counts(degrees, "neighbour", "contacts")
    base_weight = "ceil(1000 * if(is_mutual, 2, 1) * log1p(messages))"
    degree_factor = f"ceil(100000 * least(1, {MAX_PERSONAL_CONTACTS} / contacts))"
    weighted_edges = scratch.save(
        salting.join(edges, force_shuffle_join(degrees)).selectExpr(
            "node", "neighbour", "messages", f"{base_weight} * {degree_factor} AS pull"
        )
    )
    labels = _propagate_labels(weighted_edges, salting, scratch)
    by_community = (
        salting.join(
            weighted_edges,
            force_shuffle_join(labels).selectExpr(
                "node AS neighbour", "label AS their_label"
            ),
        )
        .groupBy("node", F.expr("their_label AS label"))
        .agg(
            F.expr("count(*) AS contacts_inside"),
            F.expr("sum(messages) AS messages_inside"),
        )
    )
    totals = weighted_edges.groupBy("node").agg(
        F.expr("count(*) AS contacts"), *m.sum_columns("messages")
    )
    return (
        labels.join(force_shuffle_join(totals), "node")
        .join(force_shuffle_join(by_community), ["node", "label"], "left")
        .fillna(0, ["contacts_inside", "messages_inside"])
        .withColumnsRenamed({"node": "user_id", "label": "circle_id"})
    )


def circle_report(messages: DataFrame, run_date: date) -> DataFrame:
    """Summarise each community's connectivity and its activity in the two weeks before a run.

    ``density`` is the fraction of member pairs with a conversation, and ``cohesion`` is the
    fraction of members' messages that stay within the community. ``retention`` is the fraction of
    the earlier week's senders who also sent a message in the last week.
    """
    in_last_week = in_days_before(run_date, 7)
    in_prior_week = in_days_before(days_before(run_date, 7), 7)
    sent_counts = (
        filter_valid_activity(filter_last_days(messages, run_date, 14))
        .groupBy("user_id")
        .agg(
            F.count_if(in_last_week).alias("sent"),
            F.count_if(in_prior_week).alias("sent_before"),
        )
    )
    return (
        circle_members(messages)
        .join(force_shuffle_join(sent_counts), "user_id", "left")
        .groupBy("circle_id")
        .agg(
            F.expr("count(*) AS members"),
            m.ratio("sum(contacts_inside)", "count(*) * (count(*) - 1D)").alias(
                "density"
            ),
            m.ratio("sum(messages_inside)", "sum(messages)").alias("cohesion"),
            F.expr("coalesce(sum(sent), 0) AS messages_last_week"),
            m.count_where("sent > 0", "writers_last_week"),
            m.count_where("sent_before > 0", "writers_week_before"),
            m.count_where("sent > 0 AND sent_before > 0", "retained"),
        )
        .withColumn("retention", m.ratio("retained", "writers_week_before"))
    )


def _propagate_labels(
    edges: DataFrame, salting: Salting, scratch: Scratch
) -> DataFrame:
    """Run label propagation to convergence and return each node's label.

    A node starts with the smaller of its own id and its highest-weight neighbour's. Each iteration
    evaluates only nodes that are unconverged or whose neighbour changed label, so disconnected
    components do not affect each other. Each update on its own increases the intra-community
    weight, which is bounded. A third of the nodes are skipped in each iteration, as two neighbours
    would otherwise swap labels indefinitely.
    """
    initial_label = F.least(
        "node", F.expr("max_by(neighbour, struct(pull, neighbour))")
    ).alias("label")
    labels = scratch.save(
        edges.groupBy("node").agg(initial_label, F.expr("count(*) AS contacts"))
    )
    active_edges = edges
    for iteration in range(SAFETY_STEPS):
        current = force_shuffle_join(labels.select("node", "label", "contacts"))
        best_labels = (
            salting.join(
                active_edges, current.selectExpr("node AS neighbour", "label AS theirs")
            )
            .groupBy("node", "theirs")
            .agg(*m.sum_columns("pull"))
            .join(current, "node", "right")
            .groupBy("node", "label", "contacts")
            .agg(
                F.expr(
                    "max_by(theirs, struct(pull, theirs = label, xxhash64(theirs))) AS best"
                )
            )
        )
        should_update = f"best <> label AND pmod(xxhash64({iteration}, node), 3) > 0"
        labels = scratch.advance(
            labels,
            best_labels.selectExpr(
                "node",
                "contacts",
                f"if({should_update}, best, label) AS label",
                "best <> label AS was_unsettled",
                f"{should_update} AS has_moved",
            ),
        )
        unconverged = labels.filter("was_unsettled")
        num_unconverged, num_affected = unconverged.selectExpr(
            "count(*)", "sum(if(has_moved, contacts, 0))"
        ).first()
        if not num_unconverged:
            return labels.select("node", "label")
        updated_nodes = unconverged.filter("has_moved").selectExpr("node AS neighbour")
        affected_edges = salting.keep_listed(edges, updated_nodes, num_unconverged)
        frontier = (
            affected_edges.select("node").union(unconverged.select("node")).distinct()
        )
        active_edges = replace(salting, key="node").keep_listed(
            edges, frontier, num_unconverged + num_affected
        )
    raise RuntimeError(f"the circles have not settled after {SAFETY_STEPS} steps")
