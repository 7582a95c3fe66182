"""Referral chains, inferred from messages that users received shortly before their first action."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions.clock import HOUR, to_micros
from daybrief.operators.activity import combine_logs, filter_valid_activity
from daybrief.operators.skew import Salting, salted_join
from daybrief.sources.scratch import Scratch

REFERRAL_WINDOW = 168 * HOUR


def referral_chains(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each user's referrer_id, the root_id of their referral chain, and their depth in it.

    The referrer sent the last message the user received in the week before their first action.
    Roots are resolved by pointer jumping: each iteration replaces a user's known ancestor with that
    ancestor's own, doubling the distance covered, so a chain of length n takes O(log n) iterations.
    """
    scratch = Scratch(feed.sparkSession, "referrals")
    first_activity = scratch.save(
        filter_valid_activity(combine_logs(feed, messages))
        .groupBy("user_id")
        .agg(to_micros("min(time)").alias("start"))
    )
    chains = scratch.advance(
        first_activity,
        first_activity.join(
            _find_referrers(messages, first_activity), "user_id", "left"
        ).selectExpr(
            "user_id",
            "referrer_id",
            "coalesce(referrer_id, user_id) AS root_id",
            "int(referrer_id IS NOT NULL) AS depth",
            "referrer_id IS NULL AS settled",
        ),
    )
    while True:
        unresolved = chains.filter("NOT settled").drop("settled")
        salting = Salting.measure(unresolved, "root_id")
        if salting.rows == 0:
            return chains.drop("settled")
        ancestors = chains.selectExpr(
            "user_id AS root_id",
            "root_id AS further",
            "depth AS further_depth",
            "settled",
        )
        updated = salting.join(unresolved, ancestors).selectExpr(
            "user_id",
            "referrer_id",
            "further AS root_id",
            "depth + further_depth AS depth",
            "settled",
        )
        chains = scratch.advance(chains, chains.filter("settled").unionByName(updated))


def _find_referrers(messages: DataFrame, first_activity: DataFrame) -> DataFrame:
    received = filter_valid_activity(messages).select(
        F.expr("receiver_id AS user_id"),
        F.expr("user_id AS sender"),
        to_micros().alias("at"),
    )
    return (
        salted_join(received, first_activity, "user_id")
        .filter(f"start - at BETWEEN 1 AND {REFERRAL_WINDOW}")
        .groupBy("user_id")
        .agg(F.expr("min_by(sender, struct(-at, sender)) AS referrer_id"))
    )
