"""Daily report metrics, updated incrementally from the streaming logs.

Structured Streaming does not support distinct aggregations. These jobs deduplicate by user and date
and then count, which gives exact results at the cost of one state entry per user and day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.clock import DAY
from daybrief.operators.activity import with_date, filter_valid_activity
from daybrief.operators.comparison import compare_metrics
from daybrief.plans.series import MESSAGE_COLUMNS, with_message_ratio
from daybrief.streaming.distinct import (
    deduplicate_within_batches,
    with_optional_watermark,
)
from daybrief.streaming.runtime import LiveTable, start_snapshot_stream
from daybrief.streaming.source import filter_on_time_rows

_SCORECARD_SCHEMA = (
    "date date, metric string, value double, change_day double, change_week double"
)


def keep_feed_summary(
    feed: DataFrame,
    folder: str,
    every: str | None = None,
    disorder_hours: int | None = None,
) -> LiveTable:
    """Start a stream that computes daily users, views, likes and CTR from on-time feed rows."""
    events = with_date(filter_on_time_rows(feed))
    day_start = F.expr(f"unix_date(date) * {DAY}")
    user_days = with_optional_watermark(
        _select_user_days(events), day_start, disorder_hours
    ).dropDuplicates()
    daily = (
        _union_presence_flags(events.select("date", "user_id", "action"), user_days)
        .groupBy("date")
        .agg(F.expr("count(sighted) AS users"), m.views(), m.likes())
        .withColumn("ctr", m.feed_ctr())
    )
    return start_snapshot_stream(
        daily, "complete", daily.schema, _replace_with_batch, folder, every
    )


def start_active_users_stream(
    activity: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Start a stream that counts daily active users, overall and per service.

    Late rows are always counted, so state for old dates is never evicted.
    """
    user_days = (
        _select_user_days(activity, "service")
        .selectExpr("date", "user_id", "explode(array(service, 'app')) AS service")
        .dropDuplicates()
    )
    daily = user_days.groupBy("date").agg(
        m.count_where("service = 'app'", "users"),
        m.count_where(m.IS_FEED, "users_feed"),
        m.count_where(m.IS_MESSAGE, "users_message"),
    )
    return start_snapshot_stream(
        daily, "complete", daily.schema, _replace_with_batch, folder, every
    )


def start_message_scorecard_stream(
    messages: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Start a stream of daily messenger metrics and their changes, with no lateness limit.

    Day-over-day and week-over-week changes are recomputed from the daily counts in each batch, so a
    late row also updates the days that use its date as their baseline.
    """
    events = with_date(messages).filter("date IS NOT NULL").select("date", "user_id")
    daily = (
        _union_presence_flags(events, _select_user_days(events).dropDuplicates())
        .groupBy("date")
        .agg(
            F.expr("count(sighted) AS users_message"),
            F.expr("count(user_id) AS messages"),
        )
    )

    def build_scorecard(
        _previous: DataFrame, daily_counts: DataFrame, _number: int
    ) -> DataFrame:
        return compare_metrics(with_message_ratio(daily_counts), MESSAGE_COLUMNS)

    return start_snapshot_stream(
        daily, "complete", _SCORECARD_SCHEMA, build_scorecard, folder, every
    )


def _select_user_days(events: DataFrame, *extra_cols: str) -> DataFrame:
    return deduplicate_within_batches(
        filter_valid_activity(events).select("date", "user_id", *extra_cols)
    )


def _union_presence_flags(events: DataFrame, user_days: DataFrame) -> DataFrame:
    flags = user_days.selectExpr("date", "true AS sighted")
    return events.unionByName(flags, allowMissingColumns=True)


def _replace_with_batch(
    _previous: DataFrame, batch: DataFrame, _number: int
) -> DataFrame:
    return batch
