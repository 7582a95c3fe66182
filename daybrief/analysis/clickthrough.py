"""Significance testing and decomposition of changes in click-through rate (CTR)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.operators.activity import filter_valid_activity
from daybrief.operators.comparison import LAG_DAYS, daily_window, lagged_value
from daybrief.operators.profiles import UNKNOWN

# Two-sided 95% critical value of the standard normal distribution.
Z_95 = 1.96
_WEEK_LAG_DAYS = LAG_DAYS["week"]


def ctr_with_error(feed: DataFrame) -> DataFrame:
    """Compute daily CTR with its standard error, and flag significant week-over-week changes.

    The error uses the delta method with users as the sampling units, since one user's views are
    not independent. The sum of squared residuals is computed in one pass from the moments. These
    are integers stored as decimals to avoid catastrophic cancellation when one account dominates
    the day.
    """
    per_user = (
        filter_valid_activity(feed)
        .filter(m.IS_VIEW_OR_LIKE)
        .groupBy("date", "user_id")
        .agg(m.views(), m.likes())
        .selectExpr(
            "*", "CAST(views AS DECIMAL(15)) AS v", "CAST(likes AS DECIMAL(15)) AS l"
        )
    )
    daily = (
        per_user.groupBy("date")
        .agg(
            F.expr("count(*) AS users"),
            *m.sum_columns("views", "likes"),
            F.expr("sum(v * v) AS vv"),
            F.expr("sum(v * l) AS vl"),
            F.expr("sum(l * l) AS ll"),
        )
        .filter("views > 0")
        .selectExpr(
            "date",
            "users",
            "likes / views AS rate",
            "100 * rate AS ctr",
            "double(ll * views - vl * likes) / views AS residuals_by_likes",
            "double(vl * views - vv * likes) / views AS residuals_by_views",
            "greatest(residuals_by_likes - rate * residuals_by_views, 0) AS squared_residuals",
            "100 * sqrt(try_divide(users, users - 1) * squared_residuals) / views AS std_error",
        )
        .withColumn("std_error", m.round_near_zero(F.col("std_error")))
    )
    weekday_window = daily_window(F.weekday("date"))
    abs_change = F.abs(
        F.col("ctr") - lagged_value("ctr", weekday_window, _WEEK_LAG_DAYS)
    )
    change_std_error = F.hypot(
        "std_error", lagged_value("std_error", weekday_window, _WEEK_LAG_DAYS)
    )
    return daily.select(
        "date",
        "users",
        "ctr",
        "std_error",
        (abs_change > Z_95 * change_std_error).alias("week_shift"),
    )


def ctr_effects_by_topic(feed: DataFrame, posts: DataFrame) -> DataFrame:
    """Decompose each date's week-over-week CTR change by topic, in percentage points.

    The mix effect is the change in the topic's share of views multiplied by last week's like rate.
    The rate effect is the remainder of the topic's contribution.
    """
    by_topic = (
        filter_valid_activity(feed)
        .filter(m.IS_VIEW_OR_LIKE)
        .groupBy("date", "post_id")
        .agg(m.views(), m.likes())
        .join(posts.select("post_id", "topic"), "post_id", "left")
        .fillna(UNKNOWN, "topic")
    )
    with_baseline = (
        by_topic.selectExpr("*", f"explode(array(0, {_WEEK_LAG_DAYS})) AS age")
        .groupBy(F.expr("date + age AS date"), "topic")
        .agg(
            F.expr("sum(if(age = 0, views, 0)) AS views"),
            F.expr("sum(if(age = 0, likes, 0)) AS likes"),
            F.expr("sum(if(age > 0, views, 0)) AS base_views"),
            F.expr("sum(if(age > 0, likes, 0)) AS base_likes"),
        )
    )
    date_window = Window.partitionBy("date")
    effects = (
        with_baseline.withColumns(
            {
                "total": F.sum("views").over(date_window),
                "base_total": F.sum("base_views").over(date_window),
            }
        )
        .filter("total > 0 AND base_total > 0")
        .selectExpr(
            "date",
            "topic",
            "100 * (likes / total - base_likes / base_total) AS contribution",
            """coalesce(try_divide(100 * (views / total - base_views / base_total) * base_likes,
                                   base_views), 0) AS mix_effect""",
            "contribution - mix_effect AS rate_effect",
        )
    )
    return effects.withColumns(
        {name: m.round_near_zero(F.col(name)) for name in effects.columns[2:]}
    )
