"""Named queries that build the tables for both daily reports from the logs at a location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.defaults import RUN_DATE
from daybrief.functions.dates import LOOKBACK_DAYS, WINDOW_DAYS, compared_days
from daybrief.operators.activity import filter_last_days, user_days_with_posts
from daybrief.operators.newcomers import first_seen
from daybrief.plans import series
from daybrief.plans.catalog import APP, FEED
from daybrief.plans.inputs import app_days, feed_days
from daybrief.plans.presentation import chart_series, render_report_text
from daybrief.plans.readiness import check_readiness
from daybrief.plans.scorecard import scorecard
from daybrief.plans.table_functions import DAILY_TABLES
from daybrief.sources.adhoc import query_logs
from daybrief.sources.tables import (
    Source,
    scope_to_run,
    read_activity,
    read_counted_activity,
    read_counted_feed,
    read_messages,
    read_report_runs,
)

WEEKLY_USAGE_SQL = """
    SELECT weekday(date(time)) + 1 AS weekday,
           hour(time) AS hour,
           count_if(in_feed) AS feed_rows,
           count_if(NOT in_feed) AS message_rows,
           count(DISTINCT user_id) AS users
    FROM (SELECT user_id, time, true AS in_feed FROM feed_actions
          UNION ALL
          SELECT user_id, time, false FROM message_actions)
    WHERE user_id IS NOT NULL AND time IS NOT NULL
    GROUP BY ALL
"""
FOUR_WEEK_GROWTH_SQL = """
    SELECT recent.date,
           recent.users,
           earlier.users AS users_before,
           try_divide(recent.users - earlier.users, earlier.users) AS growth,
           try_divide(recent.new_users, recent.users) AS new_share,
           recent.users_feed + recent.users_message - recent.users AS users_of_both
    FROM app_metrics_daily(:run_date) AS recent
    LEFT JOIN app_active_users_daily(:run_date - 28) AS earlier ON earlier.date = recent.date - 28
"""


def feed_summary_daily(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return feed users, views, likes and click-through rate for the eight days before a run."""
    return feed_days(spark, location, run_date).orderBy("date")


def feed_engagement_daily(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return daily metrics for the feed section of the app report."""
    feed_df = read_counted_feed(spark, scope_to_run(location, run_date, WINDOW_DAYS))
    return series.compute_feed_engagement(
        filter_last_days(feed_df, run_date, WINDOW_DAYS)
    ).orderBy("date")


def message_engagement_daily(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return daily metrics for the messaging section of the app report."""
    messages_df = read_messages(spark, scope_to_run(location, run_date, WINDOW_DAYS))
    return series.compute_message_engagement(
        filter_last_days(messages_df, run_date, WINDOW_DAYS)
    ).orderBy("date")


def app_active_users_daily(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Count daily active users across both services for the eight days before a run."""
    activity_df = read_counted_activity(
        spark, scope_to_run(location, run_date, WINDOW_DAYS)
    )
    return series.active_users(
        filter_last_days(activity_df, run_date, WINDOW_DAYS)
    ).orderBy("date")


def app_new_users_daily(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Count new users by their first-seen date within a run's lookback period."""
    return series.new_users(
        _read_lookback_activity(spark, location, run_date), run_date
    )


def app_metrics_daily(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all app metrics, with one row for each date present in every series."""
    return series.filter_complete_days(app_days(spark, location, run_date), APP)


def feed_scorecard(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return yesterday's four feed metrics with day-over-day and week-over-week changes."""
    daily_df = feed_days(spark, location, run_date, only=compared_days(run_date))
    return scorecard(daily_df, FEED, run_date)


def app_scorecard(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return yesterday's twelve app metrics with day-over-day and week-over-week changes."""
    daily_df = app_days(spark, location, run_date, only=compared_days(run_date))
    return scorecard(daily_df, APP, run_date)


def feed_report_text(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Render the feed report's message text."""
    return render_report_text(feed_scorecard(spark, location, run_date), FEED)


def app_report_text(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Render the app report's message text."""
    return render_report_text(app_scorecard(spark, location, run_date), APP)


def feed_chart_series(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the data points for the feed report's figure."""
    return chart_series(feed_days(spark, location, run_date), FEED)


def app_chart_series(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the data points for the app report's three figures, which share the same dates."""
    return chart_series(app_metrics_daily(spark, location, run_date), APP)


def report_readiness_check(spark: SparkSession, location: Source) -> DataFrame:
    """Check which comparison dates have data for each scheduled run."""
    return check_readiness(
        read_activity(spark, location), read_report_runs(spark, location)
    )


def agg_first_seen(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the per-user first-seen records used for the new-user counts."""
    return first_seen(_read_lookback_activity(spark, location, run_date), run_date)


def distinct_user_days(spark: SparkSession, location: Source) -> DataFrame:
    """Aggregate activity per user and active date."""
    return user_days_with_posts(read_activity(spark, location))


def sql_over_logs(
    spark: SparkSession, location: Source, sql: str = WEEKLY_USAGE_SQL
) -> DataFrame:
    """Run ad hoc SQL over both logs. Defaults to app usage by weekday and hour."""
    return query_logs(spark, location, sql, functions=DAILY_TABLES)


def sql_over_metrics(
    spark: SparkSession,
    location: Source,
    run_date: date = RUN_DATE,
    sql: str = FOUR_WEEK_GROWTH_SQL,
) -> DataFrame:
    """Run ad hoc SQL over the daily tables for ``:run_date``. Defaults to four-week growth."""
    return query_logs(spark, location, sql, {"run_date": run_date}, DAILY_TABLES)


def _read_lookback_activity(
    spark: SparkSession, location: Source, run_date: date
) -> DataFrame:
    return read_counted_activity(spark, scope_to_run(location, run_date, LOOKBACK_DAYS))
