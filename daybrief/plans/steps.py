"""The intermediate steps of the reports, each exposed as its own query.

They trace how a published metric was derived: which rows were read, and how they were filtered,
aggregated and formatted. A step without its own date window covers the full log.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.defaults import RUN_DATE
from daybrief.functions import measures as m
from daybrief.functions.dates import LOOKBACK_DAYS, WINDOW_DAYS, report_day
from daybrief.functions.formats import format_change, format_count, format_ratio
from daybrief.operators.activity import filter_valid_activity, filter_last_days
from daybrief.operators.comparison import LAG_DAYS, compare_metrics
from daybrief.operators.newcomers import first_seen
from daybrief.plans import series
from daybrief.plans.catalog import FEED
from daybrief.sources.tables import (
    Source,
    scope_to_run,
    read_activity,
    read_feed,
    read_messages,
)


def scan_feed_actions(spark: SparkSession, location: Source) -> DataFrame:
    """Read the feed log columns used by the reports."""
    return read_feed(spark, location).drop("date")


def scan_message_actions(spark: SparkSession, location: Source) -> DataFrame:
    """Read the message log columns used by the reports."""
    return read_messages(spark, location).drop("date")


def event_dates(spark: SparkSession, location: Source) -> DataFrame:
    """Return each feed row's timestamp and the date it is attributed to."""
    return read_feed(spark, location).select("user_id", "time", "date")


def project_user_days(spark: SparkSession, location: Source) -> DataFrame:
    """Project both logs to date and user ID, the only columns needed for user counts."""
    return read_activity(spark, location).select("date", "user_id")


def anchor_dates(spark: SparkSession, location: Source) -> DataFrame:
    """Return each logged date with the reference dates of the run that reports on it."""
    dates_df = read_activity(spark, location).select("date").dropna().distinct()
    return dates_df.selectExpr(
        "date",
        "date + 1 AS run_date",
        f"date - {LAG_DAYS['day']} AS day_ago",
        f"date - {LAG_DAYS['week']} AS week_ago",
        f"date + 1 - {WINDOW_DAYS} AS window_start",
        f"date + 1 - {LOOKBACK_DAYS} AS lookback_start",
    )


def filter_report_window(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Filter both logs to the run's report window."""
    activity = read_activity(spark, scope_to_run(location, run_date, WINDOW_DAYS))
    return filter_last_days(activity, run_date, WINDOW_DAYS)


def filter_lookback_window(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Filter both logs to the lookback window used to find each user's first-seen date."""
    activity = read_activity(spark, scope_to_run(location, run_date, LOOKBACK_DAYS))
    return filter_last_days(activity, run_date, LOOKBACK_DAYS)


def filter_action(
    spark: SparkSession, location: Source, action: str = "like"
) -> DataFrame:
    """Return the feed rows that match ``action`` exactly."""
    return read_feed(spark, location).filter(F.col("action") == action)


def filter_recent_first_seen(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the run's new users with their first-seen dates."""
    users = first_seen(filter_lookback_window(spark, location, run_date), run_date)
    return users.filter("is_new").select("user_id", "first_date")


def filter_report_day(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Filter the daily feed series to the run's report day."""
    daily = series.feed_summary(read_feed(spark, location))
    return daily.filter(F.col("date") == report_day(run_date))


def report_day_value(
    spark: SparkSession,
    location: Source,
    run_date: date = RUN_DATE,
    metric: str = "users",
) -> DataFrame:
    """Return one feed metric for the report day: at most one row, since dates are unique."""
    return filter_report_day(spark, location, run_date).select(metric)


def distinct_counts(spark: SparkSession, location: Source) -> DataFrame:
    """Return exact distinct counts of feed users and posts per date."""
    return series.compute_feed_engagement(read_feed(spark, location)).select(
        "date", "users_feed", "posts"
    )


def action_counts(spark: SparkSession, location: Source) -> DataFrame:
    """Count views and likes per date."""
    feed = read_feed(spark, location).filter("date IS NOT NULL")
    return feed.groupBy("date").agg(m.views(), m.likes())


def message_counts(spark: SparkSession, location: Source) -> DataFrame:
    """Count messages with a non-null sender per date."""
    messages = read_messages(spark, location).filter("date IS NOT NULL")
    return messages.groupBy("date").agg(F.expr("count(user_id) AS messages"))


def first_date_per_log(spark: SparkSession, location: Source) -> DataFrame:
    """Return each user's earliest date in each log, with no lookback limit."""
    activity = filter_valid_activity(read_activity(spark, location))
    return activity.groupBy("service", "user_id").agg(F.expr("min(date) AS first_date"))


def typed_metrics(spark: SparkSession, location: Source) -> DataFrame:
    """Cast the full feed series to its published schema: date, bigint counts and a double ratio."""
    return series.feed_summary(read_feed(spark, location)).selectExpr(
        "CAST(date AS DATE) AS date",
        *(f"CAST({name} AS BIGINT) AS {name}" for name in ("users", "views", "likes")),
        "CAST(ctr AS DOUBLE) AS ctr",
    )


def sort_by_date(spark: SparkSession, location: Source) -> DataFrame:
    """Return daily active users over the full history, in ascending date order."""
    return series.active_users(read_activity(spark, location)).orderBy("date")


def join_daily_series(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the app report's four series separately and join them on date."""
    activity = read_activity(spark, location)
    window_df = filter_last_days(activity, run_date, WINDOW_DAYS)
    return (
        series.compute_feed_engagement(window_df.filter(m.IS_FEED))
        .join(series.compute_message_engagement(window_df.filter(m.IS_MESSAGE)), "date")
        .join(series.new_users(activity, run_date), "date")
        .join(series.active_users(window_df), "date")
    )


def click_through_rates(spark: SparkSession, location: Source) -> DataFrame:
    """Compute the daily click-through rate using both the app and feed report definitions."""
    rates = {"ctr_app": m.ctr(), "ctr_feed": m.feed_ctr()}
    return action_counts(spark, location).withColumns(rates)


def per_user_ratios(spark: SparkSession, location: Source) -> DataFrame:
    """Compute daily likes per feed user and messages per sender."""
    return series.compute_app_totals(read_activity(spark, location)).select(
        "date", "lpu", "mpu"
    )


def event_totals(spark: SparkSession, location: Source) -> DataFrame:
    """Count feed and app events per date; null where a required log has no rows for the date."""
    totals = series.compute_app_totals(read_activity(spark, location))
    return totals.select("date", "events", "messages", "events_app")


def change_day_over_day(spark: SparkSession, location: Source) -> DataFrame:
    """Compare each daily feed metric with the previous calendar day."""
    return _compute_feed_changes(spark, location).drop("change_week")


def change_week_over_week(spark: SparkSession, location: Source) -> DataFrame:
    """Compare each daily feed metric with the same weekday of the previous week."""
    return _compute_feed_changes(spark, location).drop("change_day")


def printed_changes(spark: SparkSession, location: Source) -> DataFrame:
    """Format each feed metric's day-over-day and week-over-week changes as in a report."""
    formatted_cols = {
        name: format_change(name) for name in ("change_day", "change_week")
    }
    return (
        _compute_feed_changes(spark, location).drop("value").withColumns(formatted_cols)
    )


def printed_values(spark: SparkSession, location: Source) -> DataFrame:
    """Format each date and its views, likes and click-through rate as in a report."""
    daily = action_counts(spark, location).withColumn("ctr", m.feed_ctr())
    return daily.withColumns(
        {
            "date": F.col("date").cast("string"),
            "views": format_count("views"),
            "likes": format_count("likes"),
            "ctr": format_ratio("ctr"),
        }
    )


def _compute_feed_changes(spark: SparkSession, location: Source) -> DataFrame:
    return compare_metrics(
        series.feed_summary(read_feed(spark, location)), FEED.metric_names
    )
