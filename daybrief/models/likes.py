"""Prediction of whether a user will like a post they have just viewed.

Like rates are estimated per user, topic and post, and shrunk toward the overall rate when views are
sparse, so unseen keys default to the average. A logistic regression combines the three. It is
trained on a fifth of the history that is held out from the rates, to avoid target leakage.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.dates import WINDOW_DAYS, days_before
from daybrief.models.logistic import fit_probability
from daybrief.operators.activity import filter_valid_activity
from daybrief.operators.profiles import UNKNOWN
from daybrief.operators.skew import Salting, salted_join
from daybrief.sources.scratch import Scratch

# Smoothing pseudo-counts: views at the overall like rate added to each estimate.
PRIOR_VIEWS = {"user": 20, "topic": 200, "post": 100}
FOLDS = 5


def predict_likes(feed: DataFrame, posts: DataFrame, run_date: date) -> DataFrame:
    """Predict the like probability of each user-post pair first viewed in the report window.

    The model uses only rows from before the window. ``liked`` is the outcome up to ``run_date``.
    """
    scratch = Scratch(feed.sparkSession, "likes")
    pairs = scratch.save(_viewed_pairs(feed, run_date))
    by_user, by_post = (
        scratch.save(_count_views_and_likes(pairs, key))
        for key in ("user_id", "post_id")
    )
    (overall_rate,) = by_post.agg(
        F.expr("coalesce((sum(likes) + 1) / (sum(views) + 2), 0.5)")
    ).first()

    topics = posts.selectExpr("post_id", "lower(trim(topic)) AS topic")
    with_topic = by_post.join(topics, "post_id", "left").fillna(UNKNOWN, "topic")
    by_topic = with_topic.groupBy("topic").agg(*m.sum_columns("views", "likes"))
    post_lifts = salted_join(
        with_topic.select("post_id", "topic", _log_odds_lift("post", overall_rate)),
        by_topic.select("topic", _log_odds_lift("topic", overall_rate)),
        "topic",
    ).drop("topic")
    user_lifts = by_user.select("user_id", _log_odds_lift("user", overall_rate))

    examples = pairs.filter("role <> 'rates'")
    for key, counts, lifts in (
        ("user_id", by_user, user_lifts),
        ("post_id", by_post, post_lifts),
    ):
        examples = Salting.from_counts(counts, key, "examples").join(examples, lifts)
    examples = scratch.advance(pairs, examples)

    features = [f"{entity}_lift" for entity in PRIOR_VIEWS]
    probability = fit_probability(examples.filter("role = 'train'"), features, "liked")
    return examples.filter("role = 'predict'").select(
        "user_id", "post_id", "liked", probability.alias("probability")
    )


def _viewed_pairs(feed: DataFrame, run_date: date) -> DataFrame:
    """Return viewed user-post pairs with their split (``role``) and ``liked`` as of its cutoff."""
    window_start = days_before(run_date, WINDOW_DAYS)
    in_window = F.col("first_view") >= window_start
    fold = F.expr(
        f"if(pmod(xxhash64(user_id, post_id), {FOLDS}) = 0, 'train', 'rates')"
    )
    liked_before_cutoff = F.col("first_like") < F.when(in_window, run_date).otherwise(
        window_start
    )
    return (
        filter_valid_activity(feed)
        .filter(F.col("date") < run_date)
        .filter(f"post_id IS NOT NULL AND {m.IS_VIEW_OR_LIKE}")
        .groupBy("user_id", "post_id")
        .agg(
            F.expr(f"min(if({m.IS_VIEW}, date, NULL)) AS first_view"),
            F.expr(f"min(if({m.IS_LIKE}, date, NULL)) AS first_like"),
        )
        .filter("first_view IS NOT NULL")
        .select(
            "user_id",
            "post_id",
            F.when(in_window, "predict").otherwise(fold).alias("role"),
            liked_before_cutoff.eqNullSafe(True).alias("liked"),
        )
    )


def _count_views_and_likes(pairs: DataFrame, key: str) -> DataFrame:
    return pairs.groupBy(key).agg(
        m.count_where("role = 'rates'", "views"),
        m.count_where("role = 'rates' AND liked", "likes"),
        m.count_where("role <> 'rates'", "examples"),
    )


def _log_odds_lift(entity: str, overall_rate: float) -> Column:
    """Return the log odds ratio of the smoothed like rate to ``overall_rate``."""
    likes = F.col("likes") / overall_rate + PRIOR_VIEWS[entity]
    non_likes = F.expr("views - likes") / (1 - overall_rate) + PRIOR_VIEWS[entity]
    return F.log(likes / non_likes).alias(f"{entity}_lift")
