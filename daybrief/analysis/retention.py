"""Cohort retention, the new user funnel and activity streaks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.dates import report_day, week_start
from daybrief.operators.activity import active_days, filter_valid_activity
from daybrief.operators.profiles import get_earliest_version, with_attributes
from daybrief.operators.skew import Salting
from daybrief.sources.scratch import materialize

RETENTION_DAYS = (1, 7, 30)
FUNNEL_HOURS = 168


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute retention by cohort (the user's first active date) and day offset."""
    return (
        _with_cohort_offsets(activity)
        .groupBy("cohort_date", "day_offset")
        .agg(F.expr("count(*) AS active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_date"))
        )
        .selectExpr(
            "cohort_date",
            "day_offset",
            "cohort_size",
            "active_users",
            "active_users / cohort_size AS retention",
        )
    )


def source_retention(
    activity: DataFrame, profiles: DataFrame, run_date: date
) -> DataFrame:
    """Compute day 1, 7 and 30 retention by cohort week and acquisition source.

    The source comes from the user's earliest profile version. A user is eligible for day N
    retention only once their day N is complete.
    """
    users = (
        _with_cohort_offsets(activity)
        .filter(F.col("day_offset").isin(0, *RETENTION_DAYS))
        .groupBy("user_id", "cohort_date")
        .agg(F.expr("collect_list(day_offset) AS returned_on"))
    )
    return (
        with_attributes(users, get_earliest_version(profiles, "source"))
        .withColumn("day_offset", F.explode(F.lit(list(RETENTION_DAYS))))
        .filter(F.date_add("cohort_date", "day_offset") < run_date)
        .groupBy(week_start("cohort_date").alias("cohort_week"), "source", "day_offset")
        .agg(
            F.expr("count(*) AS eligible"),
            m.count_where("array_contains(returned_on, day_offset)", "retained"),
        )
        .withColumn("retention", m.ratio("retained", "eligible"))
    )


def first_week_funnel(activity: DataFrame) -> DataFrame:
    """Count users at each step of the first-week view -> like -> message funnel, by cohort date.

    One aggregation finds each user's first event and first view. A second pass over likes and
    messages resolves the remaining steps: a user messaged after liking if and only if their last
    message of the week is at or after their first like.
    """
    events = filter_valid_activity(activity)
    is_like_or_message = f"{m.IS_LIKE} OR {m.IS_MESSAGE}"
    funnel_entries = materialize(
        events.groupBy("user_id").agg(
            F.expr("date(min(time)) AS cohort_date"),
            F.expr(f"min(time) + INTERVAL {FUNNEL_HOURS} HOURS AS deadline"),
            F.expr(f"min(if({m.IS_VIEW}, time, NULL)) AS first_view"),
            m.count_where(is_like_or_message, "later_steps"),
        ),
        "funnel",
    )
    step_events = events.filter(is_like_or_message).selectExpr(
        "user_id", "time", f"{m.IS_MESSAGE} AS is_message"
    )
    conversions = (
        Salting.from_counts(funnel_entries, "user_id", "later_steps")
        .join(step_events, funnel_entries)
        .filter("time >= first_view AND time < deadline")
        .groupBy("user_id", "cohort_date")
        .agg(
            F.expr("min(if(is_message, NULL, time)) AS first_like"),
            F.expr("max(if(is_message, time, NULL)) AS last_message"),
        )
        .groupBy("cohort_date")
        .agg(
            F.expr("count(first_like) AS liked"),
            m.count_where("last_message >= first_like", "messaged"),
        )
    )
    cohorts = funnel_entries.groupBy("cohort_date").agg(
        F.expr("count(*) AS users"), m.count_where("first_view < deadline", "viewed")
    )
    return cohorts.join(conversions, "cohort_date", "left").fillna(0)


def streaks(activity: DataFrame, run_date: date) -> DataFrame:
    """Return each user's active day count, longest streak and current streak.

    A streak is current if it ends on the day before ``run_date``.
    """
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("date"))
    user_streaks = (
        active_days(activity.filter(F.col("date") < run_date))
        .withColumn("streak", F.unix_date("date") - row_number)
        .groupBy("user_id", "streak")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("min(date) AS first"),
            F.expr("max(date) AS last"),
        )
    )
    is_current = F.col("last") == report_day(run_date)
    return user_streaks.groupBy("user_id").agg(
        F.expr("sum(days) AS active_days"),
        F.expr("max(days) AS longest_streak"),
        F.expr("min_by(first, struct(-days, first)) AS longest_start"),
        F.max(F.when(is_current, F.col("days")).otherwise(0)).alias("current_streak"),
    )


def _with_cohort_offsets(activity: DataFrame) -> DataFrame:
    return (
        active_days(activity)
        .withColumn("cohort_date", F.min("date").over(Window.partitionBy("user_id")))
        .withColumn("day_offset", F.datediff("date", "cohort_date"))
    )
