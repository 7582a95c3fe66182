"""Identify and count new users.

A user is new on their first active date within a run's lookback window. The window moves with the
run date, so a user who has been inactive long enough counts as new again, and the count for a past
date can increase between runs.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.dates import (
    LOOKBACK_DAYS,
    WINDOW_DAYS,
    days_before,
    in_dates,
    in_days_before,
)
from daybrief.operators.activity import filter_valid_activity, filter_last_days


def first_seen(
    activity: DataFrame,
    run_date: date,
    window_days: int = WINDOW_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each user's first date in the lookback, per log and overall, and an is_new flag."""
    return (
        filter_valid_activity(filter_last_days(activity, run_date, lookback_days))
        .groupBy("user_id")
        .agg(
            F.expr(f"min(if({m.IS_FEED}, date, NULL)) AS first_feed_date"),
            F.expr(f"min(if({m.IS_MESSAGE}, date, NULL)) AS first_message_date"),
            F.expr("min(date) AS first_date"),
        )
        .withColumn("is_new", in_days_before(run_date, window_days, "first_date"))
    )


def new_users_by_run(activity: DataFrame, first_run: date, last_run: date) -> DataFrame:
    """Count the new_users that each run_date reports for each date in its window."""
    lookback_activity = filter_last_days(
        activity, last_run, (last_run - first_run).days + LOOKBACK_DAYS
    )
    return count_new_and_returning_users(lookback_activity, first_run, last_run).drop(
        "first_ever", "returners"
    )


def count_new_and_returning_users(
    activity: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Count new_users per run_date and date, split into first_ever and returners.

    All runs are computed in one pass. The run ``k`` days after a date counts a user as new on that
    date if and only if they had no activity in the preceding ``LOOKBACK_DAYS - k`` days.
    """
    activity_gaps = _find_activity_gaps(
        filter_valid_activity(activity).filter(F.col("date") < last_run),
        LOOKBACK_DAYS - WINDOW_DAYS,
    )
    return (
        activity_gaps.filter(F.col("date") >= days_before(first_run, WINDOW_DAYS))
        .selectExpr("*", f"explode(sequence(1, {WINDOW_DAYS})) AS age")
        .filter(f"gap IS NULL OR gap > {LOOKBACK_DAYS} - age")
        .withColumn("run_date", F.date_add("date", "age"))
        .filter(in_dates(first_run, last_run, "run_date"))
        .groupBy("run_date", "date")
        .agg(
            F.expr("count(*) AS new_users"),
            m.count_where("gap IS NULL", "first_ever"),
            m.count_where("gap IS NOT NULL", "returners"),
        )
    )


def _find_activity_gaps(activity: DataFrame, gap_days: int) -> DataFrame:
    """Return each user's first date (null gap) and every date ending a gap of over ``gap_days``.

    Such a gap cannot fit inside a bucket of ``gap_days`` dates, so only the first and last active
    date of each bucket need to be shuffled.
    """
    buckets = activity.groupBy(
        "user_id", F.expr(f"floor(unix_date(date) / {gap_days})")
    ).agg(F.expr("min(date) AS date"), F.expr("max(date) AS last_date"))
    previous_date = F.lag("last_date").over(
        Window.partitionBy("user_id").orderBy("date")
    )
    gaps = buckets.select("date", F.datediff("date", previous_date).alias("gap"))
    return gaps.filter(f"gap IS NULL OR gap > {gap_days}")
