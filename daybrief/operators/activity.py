"""Combine the feed and message logs into one activity table, then filter and aggregate it."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.clock import timestamp_ntz_literal
from daybrief.functions.dates import in_days_before
from daybrief.operators.portions import repartition_and_aggregate


def with_date(log: DataFrame) -> DataFrame:
    """Add a ``date`` column derived from ``time``, unless the log already has one."""
    return log if "date" in log.columns else log.withColumn("date", F.to_date("time"))


def combine_logs(feed: DataFrame, messages: DataFrame, *shared_cols: str) -> DataFrame:
    """Union both logs as service, user_id, post_id, action, time, date and ``shared_cols``.

    A message counts as activity for its sender only; its post_id and action are null.
    """
    feed_rows = with_date(feed).selectExpr(
        "'feed' AS service",
        "user_id",
        "post_id",
        "action",
        "time",
        "date",
        *shared_cols
    )
    message_rows = with_date(messages).selectExpr(
        "'message' AS service", "user_id", "time", "date", *shared_cols
    )
    return feed_rows.unionByName(message_rows, allowMissingColumns=True)


def filter_last_days(log: DataFrame, run_date: date, days: int) -> DataFrame:
    """Keep rows from the ``days`` full days before ``run_date``."""
    return with_date(log).filter(in_days_before(run_date, days))


def filter_valid_activity(log: DataFrame) -> DataFrame:
    """Keep rows with a non-null user_id and date."""
    return with_date(log).filter("user_id IS NOT NULL AND date IS NOT NULL")


def filter_by_load_time(
    log: DataFrame, since: datetime | None, before: datetime | None
) -> DataFrame:
    """Keep rows loaded at or after ``since`` and before ``before``; None means unbounded.

    Also filters on the ``load_date`` partition column, if present, for partition pruning.
    """
    has_load_date = "load_date" in log.columns
    if since is not None:
        log = log.filter(F.col("loaded_at") >= timestamp_ntz_literal(since))
        log = log.filter(F.col("load_date") >= since.date()) if has_load_date else log
    if before is not None:
        log = log.filter(F.col("loaded_at") < timestamp_ntz_literal(before))
        log = log.filter(F.col("load_date") <= before.date()) if has_load_date else log
    return log


def active_days(activity: DataFrame) -> DataFrame:
    """Return the distinct (user_id, date) pairs.

    Even a high-volume account has only one row per day, so downstream steps can group by user
    without skew and without another shuffle.
    """
    per_user = (
        filter_valid_activity(activity)
        .groupBy("user_id")
        .agg(F.expr("collect_set(date) AS dates"))
    )
    return per_user.selectExpr("user_id", "explode(dates) AS date")


def user_days(activity: DataFrame) -> DataFrame:
    """Count feed_rows, views, likes and messages per user and active date."""
    return (
        filter_valid_activity(activity)
        .groupBy("user_id", "date")
        .agg(m.count_where(m.IS_FEED, "feed_rows"), m.views(), m.likes(), m.messages())
    )


def user_days_with_posts(activity: DataFrame) -> DataFrame:
    """Return the ``user_days`` counts plus a distinct post count, at the cost of one extra pass."""
    return repartition_and_aggregate(
        filter_valid_activity(activity),
        ["user_id", "date"],
        m.count_where(m.IS_FEED, "feed_rows"),
        m.views(),
        m.likes(),
        F.expr("count(DISTINCT post_id) AS posts"),
        m.messages(),
    )
