"""Named queries that run each messenger analysis on the logs at a location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.defaults import RUN_DATE
from daybrief.network.circles import circle_members, circle_report
from daybrief.network.groups import mutual_groups
from daybrief.network.influence import influence
from daybrief.network.referrals import referral_chains
from daybrief.network.replies import reply_times
from daybrief.sources.tables import Source, read_feed, read_messages


def message_reply_times(spark: SparkSession, location: Source) -> DataFrame:
    """Return daily reply counts with the median and 90th percentile reply time."""
    return reply_times(read_messages(spark, location, "receiver_id"))


def messenger_groups(spark: SparkSession, location: Source) -> DataFrame:
    """Return each user's connected component in the graph of two-way conversations."""
    return mutual_groups(read_messages(spark, location, "receiver_id"))


def messenger_influence_rank(spark: SparkSession, location: Source) -> DataFrame:
    """Return each user's PageRank centrality in the message graph."""
    return influence(read_messages(spark, location, "receiver_id"))


def new_user_referral_chains(spark: SparkSession, location: Source) -> DataFrame:
    """Return each user's referrer and the root of their referral chain."""
    messages = read_messages(spark, location, "receiver_id")
    return referral_chains(read_feed(spark, location), messages)


def messenger_communities(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return connectivity, activity and weekly retention metrics for each community."""
    return circle_report(read_messages(spark, location, "receiver_id"), run_date)


def messenger_community_members(spark: SparkSession, location: Source) -> DataFrame:
    """Return each user's community, with intra-community and total contact and message counts."""
    return circle_members(read_messages(spark, location, "receiver_id"))
