"""Engagement metrics for individual posts and topics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.clock import SECOND, from_micros, to_micros
from daybrief.operators.activity import filter_valid_activity
from daybrief.operators.comparison import with_changes
from daybrief.operators.profiles import UNKNOWN
from daybrief.operators.ranking import top_n_per_group
from daybrief.operators.skew import broadcast_if_small, salted_join
from daybrief.operators.timeline import match_as_of
from daybrief.sources.scratch import materialize


def post_changes(feed: DataFrame) -> DataFrame:
    """Return daily views and likes per post, with day-over-day and week-over-week changes."""
    daily = _post_events(feed).groupBy("post_id", "date").agg(m.views(), m.likes())
    return with_changes(daily, ["views", "likes"], by=["post_id"])


def top_posts(feed: DataFrame, posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most viewed posts for each date.

    Deleted posts keep their rank, with a null topic and title. The ranking is materialized first
    so that details are fetched from ``posts`` only for the top posts.
    """
    viewers = F.expr(f"count(DISTINCT if({m.IS_VIEW}, user_id, NULL)) AS viewers")
    daily = (
        _post_events(feed)
        .groupBy("date", "post_id")
        .agg(m.views(), m.likes(), viewers)
        .filter("views > 0")
    )
    sort_order = [F.desc("views"), F.asc("post_id")]
    top_ranked = materialize(
        top_n_per_group(daily, ["date"], sort_order, top_n), "top-posts"
    )
    details = posts.join(
        broadcast_if_small(top_ranked.select("post_id")), "post_id", "left_semi"
    )
    return (
        top_ranked.withColumn("ctr", m.ctr())
        .join(details, "post_id", "left")
        .select(
            "date",
            "place",
            "post_id",
            "views",
            "likes",
            "viewers",
            "ctr",
            "topic",
            "title",
        )
    )


def views_by_post_age(feed: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute views, likes, CTR and cumulative view share by topic and post age in whole days."""
    events = _post_events(feed).select("user_id", "post_id", "action", "time")
    post_metadata = posts.select("post_id", "published_at", "topic").fillna(
        UNKNOWN, "topic"
    )
    by_age = (
        salted_join(events, post_metadata, "post_id")
        .filter("published_at <= time")
        .groupBy("topic", F.expr("extract(DAY FROM time - published_at) AS age_days"))
        .agg(m.views(), m.likes())
    )
    topic_window = Window.partitionBy("topic")
    share = F.try_divide(
        F.sum("views").over(topic_window.orderBy("age_days")),
        F.sum("views").over(topic_window),
    )
    return by_age.withColumns({"ctr": m.ctr(), "cumulative_view_share": share})


def attribute_likes(feed: DataFrame) -> DataFrame:
    """As-of join each distinct like to the same user's latest view of that post, if any."""
    events = _post_events(feed).withColumn("at", to_micros())
    likes = match_as_of(events, ["user_id", "post_id"], marks=m.IS_VIEW, asks=m.IS_LIKE)
    return likes.select(
        "user_id",
        "post_id",
        from_micros("at").alias("like_time"),
        "copies",
        from_micros("marked_at").alias("view_time"),
        F.expr(f"(at - marked_at) / {SECOND} AS delay_seconds"),
    )


def _post_events(feed: DataFrame) -> DataFrame:
    return filter_valid_activity(feed).filter(
        f"post_id IS NOT NULL AND {m.IS_VIEW_OR_LIKE}"
    )
